"""Windowed analytics streams: article sentiment means and moving-average forecasts.

Both use a 2-minute event-time watermark and append mode, so a window is
written once, after the watermark passes its end. A finite replay would
never close its last windows; ``close_input`` adds an end-of-input marker on
a control folder unioned with the input, which moves the watermark past
every real window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import windows as W
from marketlens.operators.prices import canonical_pairs
from marketlens.streaming.ingest import accepted
from marketlens.streaming.sinks import file_sink

WATERMARK = "2 minutes"
END_OF_INPUT = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
END_KEY = "__end_of_input__"

ARTICLE_ROWS = ("timestamp TIMESTAMP, cryptocurrencies_mentioned ARRAY<STRING>, sentiment_score DOUBLE, "
                "sentiment_label STRING, website STRING")
TICK_ROWS = "seq BIGINT, timestamp TIMESTAMP, pair STRING, last DOUBLE"
TICK_ROWS_SEQ = TICK_ROWS
ARTICLE_ROWS_SEQ = "seq BIGINT, " + ARTICLE_ROWS


def control_stream(spark: SparkSession, control_dir: str, schema: str) -> DataFrame:
    """A file stream of end-of-input markers (empty until ``close_input`` writes one)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(control_dir)
    return spark.readStream.schema(schema).parquet(control_dir)


def close_input(spark: SparkSession, control_dir: str, marker: DataFrame) -> None:
    """Append the end-of-input marker row to the control folder."""
    marker.write.mode("append").parquet(control_dir)


def sentiment_stream(articles: DataFrame, watermark: str = WATERMARK,
                     size: str = W.SENTIMENT_WINDOW) -> DataFrame:
    """Tumbling sentiment means per mentioned symbol from a stream of scored articles."""
    rows = articles.withColumn("seq", F.lit(0).cast("long")).withWatermark("timestamp", watermark)
    return W.sentiment_windows(W.article_mentions(rows), size)


def forecast_stream(ticks: DataFrame, watermark: str = WATERMARK, size: str = W.PRICE_WINDOW,
                    slide: str = W.PRICE_SLIDE) -> DataFrame:
    """Moving-average forecasts from a stream of ticks; redelivered ticks count once."""
    rows = (ticks.select("seq", "timestamp", "pair", "last")
            .withWatermark("timestamp", watermark)
            .dropDuplicates(["seq", "timestamp"]))
    return W.moving_average_forecast(W.price_windows(canonical_pairs(rows), size, slide))


def accepted_forecasts(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Forecasts from the accepted records of a ticker topic stream; a redelivered record counts once."""
    tickers = accepted(records, "rawticker")
    return forecast_stream(tickers.withColumn("seq", record_number()), watermark)


def accepted_sentiment(records: DataFrame, watermark: str = WATERMARK, size: str = W.SENTIMENT_WINDOW) -> DataFrame:
    """Sentiment means from the accepted records of an article topic stream; a redelivered record counts once.

    Only mentions with a score move the watermark, since only they enter windows.
    """
    mentions = W.article_mentions(accepted(records, "rawarticle").withColumn("seq", record_number()))
    scored = mentions.where(F.col("sentiment_score").isNotNull()).withWatermark("timestamp", watermark)
    return W.sentiment_windows(scored.dropDuplicates(["seq", "pos", "timestamp"]), size)


def record_number() -> Column:
    """One number for a topic's ``(partition, offset)``."""
    return F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")


def start_windowed(result: DataFrame, table_dir: str, checkpoint: str, name: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append closed windows to ``table_dir`` through the exactly-once file sink."""
    return file_sink(result, table_dir, checkpoint, name, available_now)


def article_marker(spark: SparkSession, with_seq: bool = False) -> DataFrame:
    if with_seq:
        return spark.createDataFrame([(-1, END_OF_INPUT, [END_KEY], 0.5, "neutral", END_KEY)], ARTICLE_ROWS_SEQ)
    return spark.createDataFrame([(END_OF_INPUT, [END_KEY], 0.5, "neutral", END_KEY)], ARTICLE_ROWS)


def tick_marker(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(-1, END_OF_INPUT, END_KEY, 0.0)], TICK_ROWS)


def run_closed(spark: SparkSession, build, marker: DataFrame, schema: str, work_dir: str,
               table_dir: str, name: str) -> None:
    """Run a windowed stream over all available input, then close the input and run again.

    ``build(control)`` returns the streaming result given the control stream
    to union with the input.
    """
    control_dir = f"{work_dir}/_control/{name}"
    checkpoint = f"{work_dir}/_checkpoints/{name}"
    for closing in (False, True):
        if closing:
            close_input(spark, control_dir, marker)
        control = control_stream(spark, control_dir, schema)
        q = start_windowed(build(control), table_dir, checkpoint, name)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

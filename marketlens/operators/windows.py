"""Event-time windows: article sentiment means and sliding price statistics.

The same functions serve tables and streams: on a stream, add a watermark
before calling them (see ``marketlens.streaming.windows``). Windows are
half-open and aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.symbols import base_symbol
from marketlens.functions.text import exact_mean, sentiment_label
from marketlens.functions.timeutil import bucket_start, duration_seconds

SENTIMENT_WINDOW = "3 minutes"
PRICE_WINDOW = "3 minutes"
PRICE_SLIDE = "30 seconds"
AGGREGATED_SOURCE = "aggregated_articles"


def article_mentions(articles: DataFrame) -> DataFrame:
    """One row per tag of each article: score, label, ``source = website``, ``confidence = score``.

    Articles with a NULL or empty tag array give no rows.
    """
    return articles.select(
        "seq", "timestamp", F.posexplode("cryptocurrencies_mentioned").alias("pos", "crypto_symbol"),
        "sentiment_score", "sentiment_label", F.col("website").alias("source"),
        F.col("sentiment_score").alias("confidence"))


def sentiment_windows(mentions: DataFrame, size: str = SENTIMENT_WINDOW) -> DataFrame:
    """Tumbling mean score and confidence per symbol, labelled by the window end.

    Mentions without a score are dropped first, so a window never holds only
    NULL scores.
    """
    scored = mentions.where(F.col("sentiment_score").isNotNull())
    agg = (scored.groupBy(F.window("timestamp", size).alias("w"), "crypto_symbol")
           .agg(exact_mean("sentiment_score").alias("sentiment_score"),
                exact_mean("confidence").alias("confidence")))
    return agg.select(
        F.col("w.end").alias("timestamp"), "crypto_symbol", "sentiment_score",
        sentiment_label(F.col("sentiment_score")).alias("sentiment_label"),
        F.lit(AGGREGATED_SOURCE).alias("source"), "confidence")


def price_windows(ticks: DataFrame, size: str = PRICE_WINDOW, slide: str = PRICE_SLIDE) -> DataFrame:
    """Sliding count, mean, sample deviation, min and max of ``last`` per pair.

    Each tick falls in ``size / slide`` windows; the deviation is NULL for a
    window with one tick. In a table, ticks are first reduced to one row for
    each slide, and windows are put together from those.
    """
    if not ticks.isStreaming and duration_seconds(size) % duration_seconds(slide) == 0:
        return _windows_of_slides(ticks, size, slide)
    agg = (ticks.groupBy(F.window("timestamp", size, slide).alias("w"), "pair")
           .agg(F.count(F.lit(1)).alias("ticks"),
                F.avg("last").alias("avg_price"),
                F.stddev_samp("last").alias("price_stddev"),
                F.min("last").alias("min_price"),
                F.max("last").alias("max_price")))
    return agg.select(F.col("w.end").alias("window_end"), "pair",
                      base_symbol("pair").alias("crypto_symbol"), "ticks", "avg_price",
                      "price_stddev", "min_price", "max_price")


def _windows_of_slides(ticks: DataFrame, size: str, slide: str) -> DataFrame:
    step = duration_seconds(slide)
    slides = (ticks.groupBy(bucket_start("timestamp", slide).alias("start"), "pair")
              .agg(F.count(F.lit(1)).alias("ticks"), F.count("last").alias("n"), F.avg("last").alias("mean"), F.var_pop("last").alias("variance"),
                   F.min("last").alias("low"), F.max("last").alias("high")))
    later = F.explode(F.sequence(F.lit(1), F.lit(int(duration_seconds(size) / step))))
    ends = slides.withColumn("later", later).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("start") + F.col("later") * F.lit(int(step * 1_000_000))))
    agg = ends.groupBy("window_end", "pair").agg(
        F.sum("ticks").alias("ticks"), F.sum("n").alias("n"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("avg_price"),
        F.collect_list(F.struct("n", "mean", "variance")).alias("slides"), F.min("low").alias("min_price"), F.max("high").alias("max_price"))
    # Squares about the window's own mean: no digits are lost where prices are high and moves small.
    squares = F.aggregate("slides", F.lit(0.0), lambda total, s: total + F.when(
        s["n"] > 0, s["n"] * (s["variance"] + (s["mean"] - F.col("avg_price")) * (s["mean"] - F.col("avg_price")))).otherwise(0.0))
    return agg.select("window_end", "pair", base_symbol("pair").alias("crypto_symbol"), "ticks", "avg_price",
                      F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).alias("price_stddev"), "min_price", "max_price")


def moving_average_forecast(windows: DataFrame) -> DataFrame:
    """Forecast rows from price windows: mean as the prediction, a one-deviation band."""
    return windows.select(
        F.col("window_end").alias("timestamp"), "crypto_symbol", "pair",
        F.col("avg_price").alias("predicted_price"),
        F.col("avg_price").alias("actual_price"),
        F.lit("moving_average").alias("model_name"),
        (F.col("avg_price") - F.col("price_stddev")).alias("confidence_interval_low"),
        (F.col("avg_price") + F.col("price_stddev")).alias("confidence_interval_high"))

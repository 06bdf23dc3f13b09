"""Broker topics: reading records and decoding their JSON messages.

``read_topic`` subscribes to a Kafka topic, or replays a folder of records
with the same ``(topic, partition, offset, key, value)`` shape. The decoders
turn each record's JSON into typed columns; they work on tables and streams
alike and never drop a record, so a caller can validate and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import schemas
from marketlens.sources.tables import stream_source_path

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, topic: str, *, source: str = "files", path: str | None = None,
               bootstrap_servers: str | None = None, starting_offsets: str = "earliest",
               max_per_trigger: int | None = None, streaming: bool = True) -> DataFrame:
    """Records of one topic, or of several separated by commas, as ``topic, partition, offset, key, value, kafka_ts``.

    ``source='kafka'`` subscribes through the Kafka connector from
    ``starting_offsets``; ``source='files'`` replays Parquet files of
    records under ``path``. ``max_per_trigger`` bounds each micro-batch.
    """
    if source == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "false"))
        if max_per_trigger and streaming:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.load()
        return raw.select("topic", "partition", "offset",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("kafka_ts"))
    if streaming:
        reader = spark.readStream.schema(schemas.TOPIC_RECORD)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        raw = reader.parquet(stream_source_path(path))
    else:
        raw = spark.read.parquet(path)
    return raw.where(F.col("topic").isin(topic.split(","))).select(
        "topic", "partition", "offset", "key", "value", "kafka_ts")


def is_one_json_value(value: Column) -> Column:
    """True when the text is one JSON value with nothing after it; false for NULL."""
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def is_json_object(value: str | Column = "value") -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text)."""
    value = F.col(value) if isinstance(value, str) else value
    return is_one_json_value(value) & F.json_object_keys(value).isNotNull()


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (a decimal) to a timestamp, rounded to the microsecond; NULL out of range."""
    micros = F.round(seconds * F.lit(1_000_000), 0).try_cast("long")
    return F.timestamp_micros(micros)


def decode(records: DataFrame, schema: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``msg`` (the decoded struct) and ``is_object`` to each record."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    return records.select(*keep, "value",
                          is_json_object("value").alias("is_object"),
                          F.from_json("value", schema).alias("msg"))


def decode_tickers(records: DataFrame) -> DataFrame:
    """Ticker messages as ``ticker_data`` columns; ``pct_change`` is dropped."""
    d = decode(records, schemas.TICKER_MESSAGE)
    return d.select("partition", "offset", "is_object",
                    epoch_to_timestamp(F.col("msg.timestamp")).alias("timestamp"),
                    F.col("msg.pair").alias("pair"), F.col("msg.last").alias("last"),
                    F.col("msg.bid").alias("bid"), F.col("msg.ask").alias("ask"),
                    F.col("msg.volume_24h").alias("volume_24h"))


def decode_trades(records: DataFrame) -> DataFrame:
    """Trade messages as ``trade_data`` columns."""
    d = decode(records, schemas.TRADE_MESSAGE)
    return d.select("partition", "offset", "is_object",
                    epoch_to_timestamp(F.col("msg.timestamp")).alias("timestamp"),
                    F.col("msg.pair").alias("pair"), F.col("msg.price").alias("price"),
                    F.col("msg.volume").alias("volume"), F.col("msg.side").alias("side"))


def decode_articles(records: DataFrame) -> DataFrame:
    """Article messages flattened to ``article_data`` columns.

    ``summary`` is the top-level summary, else ``content['text']``; the time
    is the scrape time.
    """
    d = decode(records, schemas.ARTICLE_MESSAGE)
    m = F.col("msg")
    return d.select(
        "partition", "offset", "is_object",
        epoch_to_timestamp(m["scraped_at"]).alias("timestamp"),
        m["id"].alias("article_id"), m["title"].alias("title"), m["url"].alias("url"),
        m["website"].alias("website"),
        F.coalesce(m["summary"], F.try_element_at(m["content"], F.lit("text"))).alias("summary"),
        m["cryptocurrencies_mentioned"].alias("cryptocurrencies_mentioned"),
        m["sentiment"]["score"].alias("sentiment_score"),
        m["sentiment"]["label"].alias("sentiment_label"))


def decode_alerts(records: DataFrame) -> DataFrame:
    """Alert messages of both shapes as ``alert_data`` columns.

    With a ``change`` field (even a null one) the time is epoch milliseconds
    and the move is ``change``; otherwise the time is epoch seconds and the
    move is read from ``value``. ``PRICE_UP`` for a positive
    move, ``PRICE_DOWN`` otherwise.
    """
    d = decode(records, schemas.ALERT_MESSAGE).withColumn(
        "_has_change", F.coalesce(F.array_contains(F.json_object_keys("value"), "change"), F.lit(False)))
    m = F.col("msg")
    has_change = F.col("_has_change")
    seconds = F.when(has_change, m["timestamp"] / F.lit(1000)).otherwise(m["timestamp"])
    change = F.when(has_change, m["change"]).otherwise(m["value"])
    return d.select(
        "partition", "offset", "is_object",
        epoch_to_timestamp(seconds).alias("timestamp"),
        m["pair"].alias("pair"), m["last"].alias("last_price"), change.alias("change_percent"),
        m["threshold"].alias("threshold"),
        F.when(change > 0, "PRICE_UP").otherwise("PRICE_DOWN").alias("alert_type"))


def encode_alerts(alerts: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Price alerts as keyed messages in the shape with ``change`` and epoch milliseconds, as ``decode_alerts`` reads them."""
    millis = (F.unix_micros("timestamp").cast("decimal(20,0)") / F.lit(1000)).cast("decimal(23,3)")
    value = F.to_json(F.struct("pair", F.col("last_price").alias("last"), F.col("change_percent").alias("change"), "threshold",
                               millis.alias("timestamp")), {"ignoreNullFields": "false"})
    return alerts.select(*(carry or []), F.col("pair").alias("key"), value.alias("value"))


def encode_messages(df: DataFrame, fields: list[str], key: str = "pair",
                    epoch_fields: tuple[str, ...] = ("timestamp",),
                    carry: list[str] | None = None) -> DataFrame:
    """Rows as keyed JSON messages ``(key, value)``, NULL fields written as null.

    Timestamps become epoch seconds with the microseconds as the fraction.
    """
    cols = []
    for f in fields:
        if f in epoch_fields:
            cols.append((F.unix_micros(f).cast("decimal(38,6)") / F.lit(1_000_000))
                        .cast("decimal(38,6)").alias(f))
        else:
            cols.append(F.col(f))
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(*(carry or []), F.col(key).alias("key"), value.alias("value"))

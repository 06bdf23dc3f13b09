"""Hourly candles of a live tick stream, stored when their hour is over and corrected by late ticks.

A pair's hour is published once one of its ticks is dated ``WAIT`` or more
after the hour's end. Ticks of the hour that arrive later are late.

The candle table holds parts of candles that merge: one when an hour is
published, and one for each batch with late ticks for it. A correction thus
costs the same however large the table is. Between batches only the hours not
yet published and one row a pair are kept, each batch's in a folder of its own.
A batch that runs again after a failure writes the same parts again, which
``candle_parts`` counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.timeutil import bucket_start, order_key, utc_date
from marketlens.operators.prices import SLICE_TARGET_ROWS, canonical_pairs

WAIT = "2 minutes"
CLOCKS = "pair STRING, last_seq BIGINT, latest TIMESTAMP"
PARTS = ("bucket TIMESTAMP, pair STRING, ticks BIGINT, first_key DECIMAL(38,0), open DOUBLE, high DOUBLE, low DOUBLE, "
         "last_key DECIMAL(38,0), close DOUBLE, volume DOUBLE, volumes BIGINT")
PRICES = ["open", "high", "low", "close"]


def _parts(ticks: DataFrame, *keys: str) -> DataFrame:
    key = order_key("timestamp", "seq")
    return ticks.groupBy("bucket", "pair", *keys).agg(
        F.count(F.lit(1)).alias("ticks"), F.min(key).alias("first_key"), F.min_by("last", key).alias("open"), F.max("last").alias("high"),
        F.min("last").alias("low"), F.max(key).alias("last_key"), F.max_by("last", key).alias("close"),
        F.sum("volume_24h").alias("volume"), F.count("volume_24h").alias("volumes"))


def _merged_prices() -> list:
    return [F.min_by("open", "first_key").alias("open"), F.max("high").alias("high"),
            F.min("low").alias("low"), F.max_by("close", "last_key").alias("close")]


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("bucket", "pair").agg(
        F.sum("ticks").alias("ticks"), F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"),
        *_merged_prices(), F.sum("volume").alias("volume"), F.sum("volumes").alias("volumes"))


def _over(bucket: str, reached: str):
    """Whether a pair whose ticks have reached a time has its hour published."""
    return F.coalesce(F.col(reached) >= F.col(bucket) + F.expr(f"INTERVAL 1 HOUR + INTERVAL {WAIT}"), F.lit(False))


def _marked(ticks: DataFrame, clocks: DataFrame) -> DataFrame:
    """New ticks, each once, with their hour and whether that was published before they arrived.

    The latest time among a pair's earlier ticks comes from a window over
    slices of the pair's ticks, seeded with one row a slice.
    """
    new = ticks.distinct().join(clocks, "pair", "left").where("last_seq IS NULL OR seq > last_seq")
    new = new.withColumn("slice", F.floor(F.col("seq") / SLICE_TARGET_ROWS)).withColumn("bucket", bucket_start("timestamp", "1 hour"))
    slices = new.groupBy("pair", "slice").agg(F.max("timestamp").alias("end"))
    before = lambda order, *keys: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seeds = slices.select("pair", "slice", F.max("end").over(before("slice", "pair")).alias("seed"))
    reached = F.greatest("latest", "seed", F.max("timestamp").over(before("seq", "pair", "slice")))
    return new.join(seeds, ["pair", "slice"], "left").withColumn("reached", reached).withColumn("late", _over("bucket", "reached"))


def correct_batch(ticks: DataFrame, batch_id: int, work: str) -> None:
    """Store the candles that micro-batch ``batch_id`` publishes, its late ticks and their corrections under ``work``."""
    spark = ticks.sparkSession
    carried = lambda name, schema: (spark.read.schema(schema).parquet(f"{work}/{name}/{batch_id - 1}") if batch_id
                                    else spark.createDataFrame([], schema))
    clocks = carried("clocks", CLOCKS).groupBy("pair").agg(F.max("last_seq").alias("last_seq"), F.max("latest").alias("latest"))
    marked = _marked(ticks, clocks).persist()
    try:
        own = marked.groupBy("pair").agg(F.max("seq").alias("last_seq"), F.max("timestamp").alias("latest"))
        clocks.unionByName(own).groupBy("pair").agg(F.max("last_seq").alias("last_seq"), F.max("latest").alias("latest")).write.mode(
            "append").parquet(f"{work}/clocks/{batch_id}")
        late = marked.where("late")
        late.select(*ticks.columns, F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(f"{work}/late_ticks")

        opened = carried("open_hours", PARTS).dropDuplicates(["bucket", "pair"])
        on_time = _merged(opened.unionByName(_parts(marked.where("NOT late"))))
        reached = spark.read.schema(CLOCKS).parquet(f"{work}/clocks/{batch_id}").groupBy("pair").agg(F.max("latest").alias("latest"))
        hours = on_time.join(reached, "pair", "left").withColumn("over", _over("bucket", "latest")).drop("latest").persist()
        hours.where("NOT over").drop("over").write.mode("append").parquet(f"{work}/open_hours/{batch_id}")
        stored = hours.where("over").drop("over").withColumn("late", F.lit(False)).unionByName(_parts(late, "late"))
        (stored.withColumn("batch_id", F.lit(batch_id)).withColumn("date", utc_date("bucket")).repartition("date")
         .write.mode("append").partitionBy("date").parquet(f"{work}/candles"))
        hours.unpersist()
    finally:
        marked.unpersist()


def start_corrections(ticks: DataFrame, work: str, available_now: bool = False) -> StreamingQuery:
    """Keep the candles of a tick stream, which comes in ``seq`` order, under ``work``; goes on from its checkpoint there."""
    rows = canonical_pairs(ticks.select("seq", "timestamp", "pair", "last", "volume_24h"))
    writer = (rows.writeStream.queryName("candle_corrections").option("checkpointLocation", f"{work}/_checkpoint")
              .foreachBatch(lambda batch, batch_id: correct_batch(batch, batch_id, work)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def candle_parts(spark: SparkSession, work: str) -> DataFrame:
    """The stored parts, those of a repeated batch once."""
    columns = f"{PARTS}, late BOOLEAN, batch_id INT, date DATE"
    return spark.read.schema(columns).parquet(f"{work}/candles").dropDuplicates(["bucket", "pair", "late", "batch_id"])


def published_candles(spark: SparkSession, work: str) -> DataFrame:
    """The candles of all published hours with their corrections, as the hourly rollup holds them."""
    return _merged(candle_parts(spark, work)).select("bucket", "pair", *PRICES, F.try_divide("volume", "volumes").alias("avg_volume"))


def corrected_candles(spark: SparkSession, work: str) -> DataFrame:
    """Each candle that received late ticks: their number, the candle without them and with them."""
    old = [F.max(F.when(~F.col("late"), F.col(c))).alias(f"old_{c}") for c in PRICES]  # a candle is published once
    late = F.coalesce(F.sum(F.when(F.col("late"), F.col("ticks"))), F.lit(0)).alias("late_ticks")
    return candle_parts(spark, work).groupBy("bucket", "pair").agg(late, *old, *_merged_prices()).where("late_ticks > 0")

"""Price changes on live streams, with the last price of every pair carried between micro-batches.

Within a micro-batch the previous price comes from the sliced window of
``marketlens.operators.prices``, so a busy pair is spread over many tasks. Only
a pair's first row looks at the prices the batch before left, one row a pair in
a folder of its own: a batch that runs again reads and writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.prices import ALERT_THRESHOLD, SLICE_TARGET_ROWS, percent_change, previous_value

LAST_PRICES = "pair STRING, last_seq BIGINT, last_price DOUBLE"


def _latest(prices: DataFrame) -> DataFrame:
    return prices.groupBy("pair").agg(F.max("last_seq").alias("last_seq"), F.max_by("last_price", "last_seq").alias("last_price"))


def batch_changes(rows: DataFrame, batch_id: int, prices_dir: str) -> DataFrame:
    """Add ``change``: percent change of ``last`` against the pair's row before, by ``seq``.

    ``rows`` is micro-batch ``batch_id`` of a stream in ``seq`` order, with
    pairs in one spelling; repeated rows count once. A row that comes after
    later ones of its pair has no change (NULL) but is kept. ``prices_dir``
    holds the last prices after each batch.
    """
    spark = rows.sparkSession
    before = (_latest(spark.read.schema(LAST_PRICES).parquet(f"{prices_dir}/{batch_id - 1}")) if batch_id
              else spark.createDataFrame([], LAST_PRICES))
    own = rows.select("pair", F.col("seq").alias("last_seq"), F.col("last").alias("last_price"))
    _latest(before.unionByName(_latest(own))).write.mode("append").parquet(f"{prices_dir}/{batch_id}")

    known = rows.join(before, "pair", "left")
    late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
    following = previous_value(known.where(~late), "pair", ["seq"], F.floor(F.col("seq") / SLICE_TARGET_ROWS))
    following = following.withColumn("previous", F.coalesce("previous", "last_price"))
    every = following.unionByName(known.where(late).distinct().withColumn("previous", F.lit(None).cast("double")))
    return every.select(*rows.columns, percent_change(F.col("last"), F.col("previous")).alias("change"))


def alert_rows(changes: DataFrame) -> DataFrame:
    """Alert records for the changes that crossed the threshold (for the alert topic)."""
    return changes.where("is_alert").select(
        "seq", "pair", "timestamp", F.col("last").alias("last_price"),
        F.col("change").alias("change_percent"), F.lit(ALERT_THRESHOLD).alias("threshold"),
        F.when(F.col("change") > 0, "price_spike").otherwise("price_drop").alias("alert_type"))

"""Ranked outputs without a single-task sort of unbounded data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The k first rows in ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its k best, then one merge), so only k rows per task move; the rank is
    numbered over those k rows alone.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within_buckets(df: DataFrame, bucket_col: str, order_col: str,
                        descending_buckets: bool = True) -> DataFrame:
    """Global ``rank`` by bucket (newest first by default), then ``order_col``.

    Rows are numbered inside each bucket in parallel; each bucket's offset
    comes from a running sum over the per-bucket row counts, a table with one
    row per bucket.
    """
    bucket_order = F.col(bucket_col).desc() if descending_buckets else F.col(bucket_col).asc()
    counts = df.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        bucket_col,
        F.coalesce(F.sum("_n").over(Window.orderBy(bucket_order)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(bucket_col).orderBy(order_col))
    return (df.join(offsets, bucket_col)
            .withColumn("rank", (F.col("_offset") + inner).cast("int"))
            .drop("_offset"))

"""When feeds were active: periods of ticks without a longer silence in between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timeutil import bucket_start, duration_seconds


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)


def activity_periods(ticks: DataFrame, gap: str = "1 hour") -> DataFrame:
    """``pair, started, ended, ticks, silent_seconds``: one row for each period of a pair.

    A new period begins after more than ``gap`` without a tick; exactly ``gap``
    continues it. ``silent_seconds`` is the time since the pair's period before,
    NULL for the first. Input rows must be distinct.

    Ticks within one bucket as wide as the gap always belong together, so they
    are first reduced to one row a bucket, on the map side too; only those few
    rows are put in order by pair.
    """
    held = ticks.groupBy("pair", bucket_start("timestamp", gap).alias("bucket")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("ticks"))
    in_order = Window.partitionBy("pair").orderBy("bucket")
    silent = _seconds_between(F.lag("ended").over(in_order), F.col("started"))
    begins = F.coalesce(silent > duration_seconds(gap), F.lit(True))
    numbered = held.withColumn("begins", begins).withColumn("period", F.sum(F.col("begins").cast("int")).over(in_order))
    periods = numbered.groupBy("pair", "period").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("ticks").alias("ticks"))
    before = F.lag("ended").over(Window.partitionBy("pair").orderBy("period"))
    return periods.select("pair", "started", "ended", "ticks", _seconds_between(before, F.col("started")).alias("silent_seconds"))


def activity_stream(ticks: DataFrame, gap: str = "1 hour", watermark: str = "2 minutes") -> DataFrame:
    """``pair, started, ended, ticks`` of a tick stream, each period once it is over.

    Periods are sessions in event time. The silence before a period is the
    difference to the pair's row before, which may still be open when a period
    ends, so it is left to the reader of the table.
    """
    session = F.session_window("timestamp", gap)
    return (ticks.withWatermark("timestamp", watermark).groupBy("pair", session.alias("session"))
            .agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("ticks"))
            .select("pair", "started", "ended", "ticks"))

"""History queries: a time range, a key filter and the newest rows first.

Each history query applies its filters to the scan (so Parquet skips row
groups), counts redelivered rows once, then keeps the ``limit`` newest rows
by ``(timestamp, seq)``. The limit is global, not per key, and the top-k runs
as a distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timeutil import time_range, utc_iso
from marketlens.plans.ranking import top_k


def newest_first():
    return [F.col("timestamp").desc(), F.col("seq").desc()]


def newest(df: DataFrame, limit: int, cols: list[str] | None = None) -> DataFrame:
    """The ``limit`` newest distinct rows with ``rank`` 1 = newest.

    Redelivered copies tie in the order, so the first ``limit`` distinct rows
    of any prefix of the ordered table that holds at least ``limit`` distinct
    rows are the answer. The prefix is taken with a distributed top-n over
    the raw rows (no shuffle of the table), grown fourfold until it holds
    enough distinct rows or the whole table.
    """
    rows = df.select(*cols) if cols else df
    n = max(limit * 2, limit + 64)
    while True:
        prefix = rows.orderBy(*newest_first()).limit(n).persist()
        # One small job: rows taken and distinct rows among them.
        taken, distinct = prefix.agg(F.count(F.lit(1)),
                                     F.count_distinct(F.struct(*prefix.columns))).first()
        candidates = prefix.distinct()
        if taken < n or distinct >= limit:
            break
        prefix.unpersist()
        n *= 4
    ranked = top_k(candidates, newest_first(), limit)
    return ranked.select("rank", *[c for c in ranked.columns if c != "rank"])


def history(df: DataFrame, key_filter=None, *, period: str | None = None, start=None,
            end=None, now, limit: int, cols: list[str] | None = None) -> DataFrame:
    """Time range, optional key filter, then the ``limit`` newest rows."""
    df = time_range(df, period, start, end, now=now)
    if key_filter is not None:
        df = df.where(key_filter)
    return newest(df, limit, cols)


def newest_stored(spark: SparkSession, table: str, limit: int, key_filter: Column | None = None,
                  cols: list[str] | None = None) -> DataFrame:
    """``newest`` over a catalog table partitioned by the UTC ``date`` of its timestamps, read from the newest day back.

    Days are taken in ever longer steps until they hold ``limit`` distinct
    rows, so the cost follows the limit and not the table's age.
    """
    dates = sorted((r[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()), reverse=True)
    rows = spark.table(table) if key_filter is None else spark.table(table).where(key_filter)
    rows = rows.select(*(cols or [c for c in rows.columns if c != "date"]), "date")
    since = lambda n: F.col("date") >= F.lit(dates[n - 1]).cast("date")
    days, step, found = 0, 1, 0
    while days < len(dates) and found < limit:
        before, days, step = days, min(len(dates), days + step), 2 * step
        own = rows.where(since(days) & (~since(before) if before else F.lit(True)))
        found += own.distinct().limit(limit - found).count()
    return newest((rows.where(since(days)) if days else rows).drop("date"), limit)


def export_envelope(ranked: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Pack a ranked history into one row: ``key``, ``count`` and a JSON ``body``.

    ``body`` is ``{"key", "count", "data"}`` with the rows newest first, times
    as ISO 8601 UTC text with microseconds and ``Z``, NULL fields kept. The
    input is a limited result, so one group holds at most ``limit`` rows.
    """
    iso = utc_iso("timestamp")
    row = F.struct(*[(iso if f == "timestamp" else F.col(f)).alias(f) for f in fields])
    packed = (ranked.select(F.struct(F.col("rank"), row.alias("r")).alias("item"))
              .agg(F.count(F.lit(1)).alias("count"),
                   F.array_sort(F.collect_list("item")).alias("items")))
    data = F.transform("items", lambda x: x["r"])
    body = F.to_json(F.struct(F.lit(key).alias("key"), F.col("count"), data.alias("data")),
                     {"ignoreNullFields": "false"})
    return packed.select(F.lit(key).alias("key"), "count", body.alias("body"))

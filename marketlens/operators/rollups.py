"""Table maintenance: hourly rollups with bounded refresh, retention and time-series layout.

Tables are plain Parquet folders partitioned by UTC date, and writes append to
them. Refresh and retention work on the folder's external table in the
session's catalog: rewritten days get new files and their partitions point
there, expired days are dropped from the table. Each such change is also noted
in a small log beside the folder, which ``register_table`` applies again, so it
holds in every later session. Files are never deleted; those that no partition
names are left to the storage's lifecycle rules, so read a maintained table by
its name (``spark.table``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import date, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.symbols import exchange_pair
from marketlens.functions.timeutil import duration_seconds, ts_lit, utc, utc_date
from marketlens.sources.tables import read_existing

BUCKET_PARTITION = "bucket_date"
# Where a changed day's files are now; no location if the day was dropped.
CHANGES = "column STRING, day DATE, location STRING, changed_at BIGINT"


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Append a materialized rollup (with a ``bucket`` column) to what is stored, by UTC date."""
    (rollup.withColumn(BUCKET_PARTITION, utc_date("bucket")).repartition(BUCKET_PARTITION)
     .write.mode("append").partitionBy(BUCKET_PARTITION).parquet(path))


def write_timeseries(df: DataFrame, path: str, key: str = "pair") -> None:
    """Append a table laid out by UTC date, rows within a date sorted by canonical key, time and seq.

    Date partitions prune time ranges; the sort makes Parquet row-group
    statistics on the key and time selective, so key lookups read little. A
    busy day is spread over many tasks by key and time.
    """
    (df.withColumn("date", utc_date("timestamp"))
     .withColumn("_key", exchange_pair(key) if key == "pair" else F.upper(F.col(key)))
     .repartitionByRange("date", "_key", "timestamp")
     .sortWithinPartitions("date", "_key", "timestamp", "seq")
     .drop("_key")
     .write.mode("append").partitionBy("date").parquet(path))


def register_table(spark: SparkSession, path: str, name: str) -> str:
    """Make a partitioned Parquet folder an external table of the catalog; returns its name.

    Days that an earlier refresh or sweep has changed are as it left them.
    """
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    changes = read_existing(spark, _changes_path(_location(spark, name)), CHANGES)
    if changes is not None:  # one row for each day ever changed
        latest = changes.groupBy("column", "day").agg(F.max_by(F.struct("location"), "changed_at").alias("now"))
        _point_days(spark, name, [(r["column"], r["day"], r["now"]["location"]) for r in latest.collect()])
    return name


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _changes_path(location: str) -> str:
    return f"{location}-changes"


def _point_days(spark: SparkSession, table: str, days: list[tuple[str, date, str | None]]) -> None:
    """Let the partition of each day name the given folder, or drop it if there is none."""
    for column, day, path in days:
        partition = f"PARTITION ({column} = DATE '{day}')"
        if path:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{path}'")
    if gone := [f"PARTITION ({column} = DATE '{day}')" for column, day, path in days if not path]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(gone)}")


def _change_days(spark: SparkSession, table: str, days: list[tuple[str, date, str | None]]) -> None:
    """Note the changes beside the table's folder, then make them: a session that stops in between has made them too."""
    rows = spark.createDataFrame([(*d, time.time_ns()) for d in days], CHANGES)
    rows.coalesce(1).write.mode("append").parquet(_changes_path(_location(spark, table)))
    _point_days(spark, table, days)


def replace_days(spark: SparkSession, table: str, column: str, days: list[date], rows: DataFrame) -> None:
    """Let the partitions of ``days`` hold ``rows`` instead; days without rows are dropped.

    ``rows`` may read the table itself: they go to a new folder beside it first.
    """
    path = f"{_location(spark, table)}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(column).parquet(path)
    filled = {r[0] for r in spark.read.schema(rows.schema).parquet(path).select(column).distinct().collect()}
    _change_days(spark, table, [(column, day, f"{path}/{column}={day}" if day in filled else None) for day in days])


def refresh_rollup(spark: SparkSession, base: DataFrame, table: str, aggregate: Callable[[DataFrame], DataFrame],
                   now, start: str = "4 hours", end: str = "1 hour") -> DataFrame:
    """Recompute whole hourly buckets starting in ``[now - start, now - end)``; keep all others.

    Only base rows of that range are aggregated, so late rows for older hours
    are never folded in. The days the range touches (one or two) are rewritten
    with their other hours unchanged. Refreshing twice with the same ``now``
    gives the same rollup.
    """
    now = utc(now)
    lo = now - timedelta(seconds=duration_seconds(start))
    hi = now - timedelta(seconds=duration_seconds(end))
    first_day = lo.astimezone(timezone.utc).date()
    last_day = (hi - timedelta(microseconds=1)).astimezone(timezone.utc).date()
    days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    in_range = (F.col("bucket") >= ts_lit(lo)) & (F.col("bucket") < ts_lit(hi))
    kept = spark.table(table).where(F.col(BUCKET_PARTITION).isin(days) & ~in_range)
    rows = base.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
    fresh = aggregate(rows).where(in_range).withColumn(BUCKET_PARTITION, utc_date("bucket"))
    replace_days(spark, table, BUCKET_PARTITION, days, kept.unionByName(fresh).repartition(BUCKET_PARTITION))
    return spark.table(table).drop(BUCKET_PARTITION)


def apply_retention(spark: SparkSession, table: str, now, keep: str = "90 days") -> dict[str, int]:
    """Remove rows older than ``now - keep`` from a table partitioned by ``date``.

    Wholly expired dates are dropped and the date holding the cut-off is
    rewritten; later dates are not read but for their count. Returns the rows
    kept and removed (repeated rows counted).
    """
    cutoff = utc(now) - timedelta(seconds=duration_seconds(keep))
    cut_date = cutoff.astimezone(timezone.utc).date()
    rows = spark.table(table)
    # One value per day that has expired rows.
    expired = {r["date"]: r["count"] for r in rows.where((F.col("date") <= F.lit(cut_date)) & (F.col("timestamp") < ts_lit(cutoff)))
               .groupBy("date").count().collect()}
    if cut_date in expired:
        edge = rows.where((F.col("date") == F.lit(cut_date)) & (F.col("timestamp") >= ts_lit(cutoff)))
        replace_days(spark, table, "date", [cut_date], edge)
    if old := [("date", day, None) for day in sorted(expired) if day < cut_date]:
        _change_days(spark, table, old)
    return {"kept_rows": spark.table(table).count(), "removed_rows": sum(expired.values())}

"""Stored tables: names, readers and de-duplication of redelivered rows.

Stored time-series tables are append-only and may hold redelivered rows: the
same arrival counter ``seq`` with identical values. Queries count such a row
once. De-duplication hashes the whole row, ``seq`` included, so it spreads
rows evenly whatever the skew of pairs or symbols.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The six stored time-series tables.
TIMESERIES_TABLES = ["ticks", "trades", "articles", "alerts", "sentiment_points", "forecasts"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet folder at ``path``, or None if nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count redelivered rows once.

    Rows with equal ``seq`` are whole copies, so a ``distinct`` over the
    projected columns (which must include ``seq``) removes exactly the
    copies. Unlike keeping the first row per ``seq`` it needs no aggregation
    buffer, so it runs as a hash aggregate with map-side pre-aggregation.
    """
    if cols:
        df = df.select(*cols)
    return df.distinct()


def read_distinct(spark: SparkSession, base_dir: str, name: str,
                  cols: list[str] | None = None) -> DataFrame:
    """Scan a stored table, keep ``cols`` and count redelivered rows once."""
    return distinct_rows(read_table(spark, base_dir, name), cols)


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts.

    The streaming file source lists a folder or a glob; a single file is
    turned into a glob that matches just that file.
    """
    import os

    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path

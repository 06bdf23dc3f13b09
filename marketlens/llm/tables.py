"""Intermediate tables in the shared folder, which cut lineage and outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Storage jobs: time-series layout, message encoding, rollup refresh and retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import rollups as RU
from marketlens.operators.candles import ohlc
from marketlens.operators.prices import canonical_pairs
from marketlens.plans.news import sentiment_hourly
from marketlens.operators.validation import STORED_COLUMNS, stored_rules, write_validated
from marketlens.session import run_dir
from marketlens.sources.messages import encode_messages
from marketlens.sources.tables import TIMESERIES_TABLES, distinct_rows, read_table

# Key column each stored table is sorted by within a date.
LAYOUT_KEYS = {"ticks": "pair", "trades": "pair", "alerts": "pair", "articles": "website",
               "sentiment_points": "crypto_symbol", "forecasts": "crypto_symbol"}

TICKER_FIELDS = ["pair", "last", "bid", "ask", "volume_24h", "timestamp"]


def timeseries_layout_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades written by UTC date, sorted by canonical pair and time within a date, and read back."""
    out = f"{run_dir(spark, 'layout')}/trades"
    RU.write_timeseries(read_table(spark, base_dir, "trades"), out, "pair")
    return spark.read.parquet(out).select("seq", "timestamp", "pair", "price", "volume", "side", "date")


def ticker_messages(ticks: DataFrame) -> DataFrame:
    """Ticks as keyed JSON ticker messages (key = pair), NULL fields kept, with ``seq``."""
    return encode_messages(ticks, TICKER_FIELDS, key="pair", carry=["seq"])


def message_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ticks encoded as keyed ticker messages, written to a folder keyed by pair."""
    messages = ticker_messages(read_table(spark, base_dir, "ticks"))
    out = f"{run_dir(spark, 'ticker-messages')}/rawticker"
    messages.write.parquet(out)
    return spark.read.parquet(out)


def hourly_ohlc(ticks: DataFrame) -> DataFrame:
    """The hourly candle rollup from raw ticks (redeliveries once, pairs canonical)."""
    rows = canonical_pairs(distinct_rows(ticks, ["seq", "timestamp", "pair", "last", "volume_24h"]))
    return ohlc(rows, "1 hour").select("bucket", "pair", "open", "high", "low", "close", "avg_volume")


def hourly_sentiment(points: DataFrame) -> DataFrame:
    """The hourly sentiment rollup from raw sentiment points."""
    rows = distinct_rows(points, ["seq", "timestamp", "crypto_symbol", "sentiment_score"])
    return sentiment_hourly(rows)


def refresh_ohlc_rollup(spark: SparkSession, base_dir: str, rollup: str, now) -> DataFrame:
    """Refresh the stored hourly candle rollup for ``[now - 4 h, now - 1 h)`` only."""
    return RU.refresh_rollup(spark, read_table(spark, base_dir, "ticks"), rollup, hourly_ohlc, now)


def refresh_sentiment_rollup(spark: SparkSession, base_dir: str, rollup: str, now) -> DataFrame:
    """Refresh the stored hourly sentiment rollup for ``[now - 4 h, now - 1 h)`` only."""
    return RU.refresh_rollup(spark, read_table(spark, base_dir, "sentiment_points"), rollup,
                             hourly_sentiment, now)


def layout_tables(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the six stored tables under ``out_dir`` in the date/key layout."""
    for t in TIMESERIES_TABLES:
        RU.write_timeseries(read_table(spark, base_dir, t), f"{out_dir}/{t}", LAYOUT_KEYS[t])


def retention_sweep(spark: SparkSession, tables: dict[str, str], now: str = "2024-03-31 00:00",
                    keep: str = "90 days") -> DataFrame:
    """Remove expired rows from date-partitioned catalog tables, given by the name each is reported under.

    One row per table with the rows kept and removed.
    """
    rows = []
    for t, table in tables.items():
        counts = RU.apply_retention(spark, table, now, keep)
        rows.append((t, counts["kept_rows"], counts["removed_rows"]))
    return spark.createDataFrame(rows, "table_name STRING, kept_rows BIGINT, removed_rows BIGINT")


TIMESERIES_LAYOUT_WRITE_SQL = """
SELECT seq, timestamp, pair, price, volume, side, CAST(timestamp AS DATE) AS date FROM trades
"""


def stored_table_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each stored table that break a required field or length limit, counted per rule.

    Passing rows and rejects with their reasons are written apart, in a folder for each table.
    """
    path, counts = run_dir(spark, "validated"), []
    for table in STORED_COLUMNS:
        rules = stored_rules(table)
        write_validated(read_table(spark, base_dir, table), rules, f"{path}/{table}/valid", f"{path}/{table}/rejects")
        found = (spark.read.parquet(f"{path}/{table}/rejects").select(F.explode("reasons").alias("reason"))
                 .groupBy("reason").agg(F.count("*").alias("failing_rows")))
        every = spark.createDataFrame([(table, column, "null" if limit is None else "too long", reason)
                                       for reason, column, limit in rules],
                                      "table_name string, column_name string, rule string, reason string")
        counts.append(every.join(found, "reason", "left").select(
            "table_name", "column_name", "rule", F.coalesce("failing_rows", F.lit(0)).alias("failing_rows")))
    return reduce(DataFrame.unionByName, counts)


STORED_TABLE_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{'null' if limit is None else 'too long'}' AS rule, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS failing_rows FROM {table}" if limit is None else
    f"SELECT '{table}', '{column}', 'too long', count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}"
    for table in STORED_COLUMNS for _, column, limit in stored_rules(table))

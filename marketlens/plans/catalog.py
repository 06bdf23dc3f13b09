"""Catalog and bookkeeping queries: what data exists, per symbol and per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.symbols import asset_code, standard_pair, strip_blanks
from marketlens.plans.history import STANDARD_PAIR_SQL
from marketlens.sources.tables import TIMESERIES_TABLES, read_distinct, read_table

# Data types of the catalog and the table each one counts.
DATA_TYPES = [("ticker", "ticks"), ("trade", "trades"), ("sentiment", "sentiment_points"),
              ("prediction", "forecasts")]


def _counts(df: DataFrame, data_type: str, symbol) -> DataFrame:
    return (df.select(symbol.alias("symbol"), "timestamp")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("last_update"))
            .select(F.lit(data_type).alias("data_type"), "symbol", "count", "last_update"))


def asset_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and latest time per data type and symbol across the four market tables.

    Pairs are shown in standard spelling and symbols trimmed and upper-cased,
    both before grouping, so one asset is one row whatever its spelling.
    """
    parts = []
    for data_type, table in DATA_TYPES:
        col = "pair" if table in ("ticks", "trades") else "crypto_symbol"
        rows = read_distinct(spark, base_dir, table, ["seq", "timestamp", col])
        symbol = standard_pair(col) if col == "pair" else F.upper(strip_blanks(col))
        parts.append(_counts(rows, data_type, symbol))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ASSET_CATALOG_SQL = f"""
SELECT 'ticker' AS data_type, {STANDARD_PAIR_SQL} AS symbol, count(*) AS count, max(timestamp) AS last_update
FROM (SELECT DISTINCT ON (seq) * FROM ticks) GROUP BY 2
UNION ALL
SELECT 'trade', {STANDARD_PAIR_SQL}, count(*), max(timestamp)
FROM (SELECT DISTINCT ON (seq) * FROM trades) GROUP BY 2
UNION ALL
SELECT 'sentiment', upper(trim(crypto_symbol)), count(*), max(timestamp)
FROM (SELECT DISTINCT ON (seq) * FROM sentiment_points) GROUP BY 2
UNION ALL
SELECT 'prediction', upper(trim(crypto_symbol)), count(*), max(timestamp)
FROM (SELECT DISTINCT ON (seq) * FROM forecasts) GROUP BY 2
"""


def trading_pair_stats(spark: SparkSession, base_dir: str, order: str | None = None) -> DataFrame:
    """Tick count and latest tick time per pair in standard spelling.

    ``order='pair'`` sorts by pair, ``order='ticks'`` by count, descending;
    the default leaves the rows unordered.
    """
    rows = read_distinct(spark, base_dir, "ticks", ["seq", "timestamp", "pair"])
    out = (rows.groupBy(standard_pair("pair").alias("pair"))
           .agg(F.count(F.lit(1)).alias("ticks"), F.max("timestamp").alias("last_update")))
    if order == "pair":
        out = out.orderBy("pair")
    elif order == "ticks":
        out = out.orderBy(F.col("ticks").desc(), "pair")
    return out


TRADING_PAIR_STATS_SQL = f"""
SELECT {STANDARD_PAIR_SQL} AS pair, count(*) AS ticks, max(timestamp) AS last_update
FROM (SELECT DISTINCT ON (seq) * FROM ticks) GROUP BY 1
"""


def summarize_catalog(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """Per data type: sorted distinct symbols and their number; zero for absent types.

    The symbol list of a type is bounded by the symbols the app follows; the
    four types form a fixed dimension joined on the small aggregate.
    """
    types = spark.createDataFrame([(t,) for t, _ in DATA_TYPES], "data_type string")
    grouped = (catalog.groupBy("data_type")
               .agg(F.array_sort(F.collect_set("symbol")).alias("symbols")))
    joined = types.join(grouped, "data_type", "left")
    symbols = F.coalesce(F.col("symbols"), F.array().cast("array<string>"))
    return joined.select("data_type", symbols.alias("symbols"),
                         F.size(symbols).cast("bigint").alias("symbol_count"))


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The asset catalog summarized per data type."""
    return summarize_catalog(spark, asset_catalog(spark, base_dir))


CATALOG_SUMMARY_SQL = f"""
WITH c AS ({ASSET_CATALOG_SQL}),
t AS (SELECT * FROM (VALUES ('ticker'), ('trade'), ('sentiment'), ('prediction')) v(data_type))
SELECT t.data_type, coalesce(list_sort(list(DISTINCT c.symbol) FILTER (WHERE c.symbol IS NOT NULL)), [])
       AS symbols, count(DISTINCT c.symbol) AS symbol_count
FROM t LEFT JOIN c ON t.data_type = c.data_type GROUP BY t.data_type
"""


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical row count of each stored time-series table, repeats included."""
    parts = [read_table(spark, base_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in TIMESERIES_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TIMESERIES_TABLES)


def alert_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade each stored alert by the size of its move; flag moves above 5 %."""
    rows = read_distinct(spark, base_dir, "alerts", ["seq", "change_percent"])
    m = F.abs("change_percent")
    severity = (F.when(m >= 10, "major_move").when(m >= 5, "important")
                .when(m >= 3, "notable").when(m >= 1, "normal").otherwise("minor"))
    return rows.select("seq", severity.alias("severity"), (m > 5).alias("is_major"))


ALERT_SEVERITY_SQL = """
SELECT seq,
       CASE WHEN abs(change_percent) >= 10 THEN 'major_move' WHEN abs(change_percent) >= 5 THEN 'important'
            WHEN abs(change_percent) >= 3 THEN 'notable' WHEN abs(change_percent) >= 1 THEN 'normal'
            ELSE 'minor' END AS severity,
       abs(change_percent) > 5 AS is_major
FROM (SELECT DISTINCT ON (seq) * FROM alerts)
"""


def asset_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct symbol written in sentiment rows, with its exchange asset code."""
    symbols = read_table(spark, base_dir, "sentiment_points").select("crypto_symbol").distinct()
    return symbols.select("crypto_symbol", asset_code("crypto_symbol").alias("code"))


ASSET_RESOLUTION_SQL = """
SELECT crypto_symbol,
       CASE lower(trim(crypto_symbol))
         WHEN 'bitcoin' THEN 'XBT' WHEN 'btc' THEN 'XBT' WHEN 'ethereum' THEN 'ETH' WHEN 'eth' THEN 'ETH'
         WHEN 'solana' THEN 'SOL' WHEN 'sol' THEN 'SOL' WHEN 'cardano' THEN 'ADA' WHEN 'ada' THEN 'ADA'
         WHEN 'polygon' THEN 'MATIC' WHEN 'matic' THEN 'MATIC' WHEN 'polkadot' THEN 'DOT' WHEN 'dot' THEN 'DOT'
         WHEN 'chainlink' THEN 'LINK' WHEN 'link' THEN 'LINK' WHEN 'tether' THEN 'USDT' WHEN 'usdt' THEN 'USDT'
         ELSE upper(lower(trim(crypto_symbol))) END AS code
FROM (SELECT DISTINCT crypto_symbol FROM sentiment_points)
"""

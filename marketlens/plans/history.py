"""The history API's queries: newest rows of a key within a period.

Defaults: ``now`` is 2024-03-31 00:00 UTC and the period ``24h``; the key
parameters default to the values the dashboard asks for most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.symbols import asset_code_value, exchange_pair, exchange_pair_value, standard_pair
from marketlens.functions.timeutil import time_range
from marketlens.operators.history import export_envelope, history, newest
from marketlens.plans.market import EXCHANGE_PAIR_SQL
from marketlens.sources.tables import read_table

NOW = "2024-03-31 00:00"

TICK_COLUMNS = ["seq", "timestamp", "pair", "last", "bid", "ask", "volume_24h"]
TRADE_COLUMNS = ["seq", "timestamp", "pair", "price", "volume", "side"]
ALERT_COLUMNS = ["seq", "timestamp", "pair", "last_price", "change_percent", "threshold", "alert_type"]
SENTIMENT_COLUMNS = ["seq", "timestamp", "crypto_symbol", "sentiment_score", "sentiment_label",
                     "source", "confidence"]
FORECAST_COLUMNS = ["seq", "timestamp", "crypto_symbol", "predicted_price", "actual_price",
                    "model_name", "confidence_interval_low", "confidence_interval_high"]
ARTICLE_COLUMNS = ["seq", "timestamp", "article_id", "title", "url", "website", "summary",
                   "cryptocurrencies_mentioned", "sentiment_score", "sentiment_label"]

STANDARD_PAIR_SQL = (f"array_to_string(list_transform(string_split({EXCHANGE_PAIR_SQL}, '/'), "
                     "lambda t: CASE WHEN t = 'XBT' THEN 'BTC' ELSE t END), '/')")


def _window_sql(table: str, cols: str, where: str = "TRUE", period_start: str = "2024-03-30 00:00:00+00",
                limit: int = 1000) -> str:
    return f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM {table}
           WHERE timestamp >= TIMESTAMPTZ '{period_start}' AND ({where}))
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS rank, {cols}
FROM d ORDER BY timestamp DESC, seq DESC LIMIT {limit}
"""


def ticks_in_period(spark: SparkSession, base_dir: str, now: str = NOW, period: str | None = None,
                    start=None, end=None) -> DataFrame:
    """Ticks inside a named recent period or an explicit range; rows unchanged."""
    return time_range(read_table(spark, base_dir, "ticks"), period, start, end, now=now) \
        .select(*TICK_COLUMNS)


TICKS_IN_PERIOD_SQL = """
SELECT seq, timestamp, pair, last, bid, ask, volume_24h FROM ticks
WHERE timestamp >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
"""


def _pair_filter(pair: str | None):
    return None if pair is None else exchange_pair("pair") == F.lit(exchange_pair_value(pair))


def ticker_history(spark: SparkSession, base_dir: str, pair: str | None = "btc/usd", now: str = NOW,
                   period: str | None = None, start=None, end=None, limit: int = 1000) -> DataFrame:
    """Newest ticks of one pair (or all pairs) in a period, pairs in standard spelling."""
    rows = history(read_table(spark, base_dir, "ticks"), _pair_filter(pair), period=period,
                   start=start, end=end, now=now, limit=limit, cols=TICK_COLUMNS)
    return rows.withColumn("pair", standard_pair("pair"))


TICKER_HISTORY_SQL = _window_sql(
    "ticks", f"seq, timestamp, {STANDARD_PAIR_SQL} AS pair, last, bid, ask, volume_24h",
    f"{EXCHANGE_PAIR_SQL} = 'XBT/USD'")


def trade_history(spark: SparkSession, base_dir: str, pair: str | None = "XBT/USD", now: str = NOW,
                  period: str | None = None, start=None, end=None, limit: int = 5000) -> DataFrame:
    """Newest trades of one pair (or all pairs) in a period, pairs in standard spelling."""
    rows = history(read_table(spark, base_dir, "trades"), _pair_filter(pair), period=period,
                   start=start, end=end, now=now, limit=limit, cols=TRADE_COLUMNS)
    return rows.withColumn("pair", standard_pair("pair"))


TRADE_HISTORY_SQL = _window_sql(
    "trades", f"seq, timestamp, {STANDARD_PAIR_SQL} AS pair, price, volume, side",
    f"{EXCHANGE_PAIR_SQL} = 'XBT/USD'", limit=5000)


def alert_history(spark: SparkSession, base_dir: str, pair: str | None = "BTC/USD", now: str = NOW,
                  period: str | None = None, start=None, end=None, limit: int = 500) -> DataFrame:
    """Newest stored alerts of one pair (or all) in a period, pairs in standard spelling."""
    rows = history(read_table(spark, base_dir, "alerts"), _pair_filter(pair), period=period,
                   start=start, end=end, now=now, limit=limit, cols=ALERT_COLUMNS)
    return rows.withColumn("pair", standard_pair("pair"))


ALERT_HISTORY_SQL = _window_sql(
    "alerts", f"seq, timestamp, {STANDARD_PAIR_SQL} AS pair, last_price, change_percent, threshold, alert_type",
    f"{EXCHANGE_PAIR_SQL} = 'XBT/USD'", limit=500)


def sentiment_history(spark: SparkSession, base_dir: str, symbol: str = "bitcoin", now: str = NOW,
                      period: str | None = None, start=None, end=None, limit: int = 1000) -> DataFrame:
    """Newest sentiment rows of one symbol (case ignored, blanks kept) in a period."""
    key = F.lower("crypto_symbol") == F.lit(symbol.lower())
    return history(read_table(spark, base_dir, "sentiment_points"), key, period=period,
                   start=start, end=end, now=now, limit=limit, cols=SENTIMENT_COLUMNS)


SENTIMENT_HISTORY_SQL = _window_sql(
    "sentiment_points", ", ".join(SENTIMENT_COLUMNS), "lower(crypto_symbol) = 'bitcoin'")


def prediction_history(spark: SparkSession, base_dir: str, symbol: str = "BTC", now: str = NOW,
                       period: str | None = None, start=None, end=None, limit: int = 1000) -> DataFrame:
    """Newest forecasts of one symbol (case ignored) in a period."""
    key = F.lower("crypto_symbol") == F.lit(symbol.lower())
    return history(read_table(spark, base_dir, "forecasts"), key, period=period,
                   start=start, end=end, now=now, limit=limit, cols=FORECAST_COLUMNS)


PREDICTION_HISTORY_SQL = _window_sql(
    "forecasts", ", ".join(FORECAST_COLUMNS), "lower(crypto_symbol) = 'btc'")


def mentions_symbol(symbol: str):
    """Some tag equals ``symbol``, ignoring case."""
    target = F.lit(symbol.lower())
    return F.coalesce(F.exists("cryptocurrencies_mentioned", lambda x: F.lower(x) == target),
                      F.lit(False))


def article_history(spark: SparkSession, base_dir: str, symbol: str | None = "ETH", now: str = NOW,
                    period: str | None = None, start=None, end=None, limit: int = 100) -> DataFrame:
    """Newest stored articles in a period, optionally only those tagged with a symbol."""
    key = None if symbol is None else mentions_symbol(symbol)
    return history(read_table(spark, base_dir, "articles"), key, period=period,
                   start=start, end=end, now=now, limit=limit, cols=ARTICLE_COLUMNS)


ARTICLE_HISTORY_SQL = _window_sql(
    "articles", ", ".join(ARTICLE_COLUMNS),
    "coalesce(len(list_filter(cryptocurrencies_mentioned, lambda x: lower(x) = 'eth')) > 0, false)",
    limit=100)


def history_export(spark: SparkSession, base_dir: str, pair: str | None = "btc/usd", now: str = NOW,
                   period: str | None = None, start=None, end=None, limit: int = 1000) -> DataFrame:
    """A ticker history packed as one JSON envelope ``{key, count, data}``."""
    ranked = ticker_history(spark, base_dir, pair, now, period, start, end, limit)
    key = pair.upper() if pair is not None else "ALL"
    return export_envelope(ranked, key, ["timestamp", "pair", "last", "bid", "ask", "volume_24h"])


def latest_asset_quote(spark: SparkSession, base_dir: str, asset: str = "bitcoin", n: int = 5) -> DataFrame:
    """The n newest ticks of an asset named in words or by ticker.

    The asset's code is matched anywhere in the stored pair, ignoring case.
    """
    code = asset_code_value(asset)
    ticks = read_table(spark, base_dir, "ticks").where(F.upper("pair").contains(code))
    return newest(ticks, n, ["seq", "timestamp", "pair", "last"])


LATEST_ASSET_QUOTE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM ticks WHERE contains(upper(pair), 'XBT'))
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS rank,
       seq, timestamp, pair, last
FROM d ORDER BY timestamp DESC, seq DESC LIMIT 5
"""


def forecast_error(spark: SparkSession, base_dir: str, symbol: str = "BTC", limit: int = 100) -> DataFrame:
    """Newest forecasts of a symbol with band width and percent error against the actual price."""
    limit = min(limit, 1000)
    rows = read_table(spark, base_dir, "forecasts").where(
        F.lower("crypto_symbol") == F.lit(symbol.lower()))
    ranked = newest(rows, limit, FORECAST_COLUMNS)
    error = F.abs(F.try_divide((F.col("actual_price") - F.col("predicted_price")) * 100,
                               F.col("actual_price")))
    return ranked.select(
        "rank", "seq", "timestamp", "predicted_price", "actual_price",
        (F.col("confidence_interval_high") - F.col("confidence_interval_low")).alias("confidence_range"),
        error.alias("error_percent"))


FORECAST_ERROR_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM forecasts WHERE lower(crypto_symbol) = 'btc')
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS rank,
       seq, timestamp, predicted_price, actual_price,
       confidence_interval_high - confidence_interval_low AS confidence_range,
       CASE WHEN actual_price = 0 THEN NULL
            ELSE abs((actual_price - predicted_price) * 100 / actual_price) END AS error_percent
FROM d ORDER BY timestamp DESC, seq DESC LIMIT 100
"""


def recent_alerts(spark: SparkSession, base_dir: str, asset: str | None = "eth", limit: int = 20) -> DataFrame:
    """The newest stored alerts, optionally only pairs containing a text (case ignored)."""
    rows = read_table(spark, base_dir, "alerts")
    if asset is not None:
        rows = rows.where(F.lower("pair").contains(asset.lower()))
    return newest(rows, limit, ["seq", "timestamp", "pair", "change_percent", "alert_type"])


RECENT_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM alerts WHERE contains(lower(pair), 'eth'))
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS rank,
       seq, timestamp, pair, change_percent, alert_type
FROM d ORDER BY timestamp DESC, seq DESC LIMIT 20
"""


def article_search(spark: SparkSession, base_dir: str, term: str = "eth", label: str | None = None,
                   limit: int = 50) -> DataFrame:
    """Newest articles matching a term by tag or as a substring of title or summary."""
    t = term.lower()
    match = (mentions_symbol(term)
             | F.coalesce(F.lower("title").contains(t), F.lit(False))
             | F.coalesce(F.lower("summary").contains(t), F.lit(False)))
    rows = read_table(spark, base_dir, "articles").where(match)
    if label is not None:
        rows = rows.where(F.col("sentiment_label") == label)
    return newest(rows, limit, ["seq", "timestamp", "article_id", "title", "website", "sentiment_label",
                                "cryptocurrencies_mentioned", "summary"]) \
        .select("rank", "seq", "timestamp", "article_id", "title", "website", "sentiment_label")


ARTICLE_SEARCH_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM articles
           WHERE coalesce(len(list_filter(cryptocurrencies_mentioned, lambda x: lower(x) = 'eth')) > 0, false)
              OR coalesce(contains(lower(title), 'eth'), false)
              OR coalesce(contains(lower(summary), 'eth'), false))
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS rank,
       seq, timestamp, article_id, title, website, sentiment_label
FROM d ORDER BY timestamp DESC, seq DESC LIMIT 50
"""

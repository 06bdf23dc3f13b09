"""Market-data queries over the stored ``ticks`` and ``trades`` tables.

Every query takes the session and the folder holding the tables. SQL
constants beside a query state the same result in plain SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.symbols import asset_code_value, exchange_pair, standard_pair
from marketlens.functions.timeutil import ts_lit, utc
from marketlens.operators import candles as C
from marketlens.operators import prices as P
from marketlens.plans.ranking import rank_within_buckets
from marketlens.sources.tables import read_distinct, read_table

# SQL macros shared by the statements below: a pair in exchange spelling and in
# standard spelling.
EXCHANGE_PAIR_SQL = ("array_to_string(list_transform(string_split(upper(trim(pair)), '/'), "
                     "lambda t: CASE WHEN t = 'BTC' THEN 'XBT' ELSE t END), '/')")


# Columns the candle and bucket queries read from ticks.
PRICE_COLUMNS = ["seq", "timestamp", "pair", "last", "volume_24h"]


def _ticks(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    return P.distinct_canonical(read_table(spark, base_dir, "ticks"), cols or PRICE_COLUMNS)


def hourly_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly OHLC and mean 24-hour volume per pair, as the hourly rollup holds them."""
    return C.ohlc(_ticks(spark, base_dir), "1 hour").select(
        "bucket", "pair", "open", "high", "low", "close", "avg_volume")


HOURLY_CANDLES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM ticks),
c AS (SELECT *, {EXCHANGE_PAIR_SQL} AS p FROM t)
SELECT date_trunc('hour', timestamp) AS bucket, p AS pair,
       arg_min(last, (timestamp, seq)) AS open, max(last) AS high, min(last) AS low,
       arg_max(last, (timestamp, seq)) AS close, avg(volume_24h) AS avg_volume
FROM c GROUP BY 1, 2
"""


def tick_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each tick against its pair's previous tick."""
    ticks = P.canonical_pairs(read_table(spark, base_dir, "ticks"))
    return P.price_change(ticks)


TICK_PRICE_CHANGE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) seq, {EXCHANGE_PAIR_SQL} AS pair, timestamp, last FROM ticks),
l AS (SELECT *, lag(last) OVER (PARTITION BY pair ORDER BY timestamp, seq) AS prev FROM t)
SELECT seq, pair, timestamp, last,
       CASE WHEN prev = 0 THEN NULL ELSE (last - prev) * 100.0 / prev END AS change,
       round(CASE WHEN prev = 0 THEN NULL ELSE (last - prev) * 100.0 / prev END, 2) AS pct_change
FROM l
"""


def price_move_alerts(spark: SparkSession, base_dir: str, threshold: float = P.ALERT_THRESHOLD) -> DataFrame:
    """Alerts on ticks that moved at least ``threshold`` percent from the previous tick."""
    return P.price_alerts(tick_price_change(spark, base_dir), threshold)


PRICE_MOVE_ALERTS_SQL = f"""
WITH c AS ({TICK_PRICE_CHANGE_SQL})
SELECT seq, pair, timestamp, last AS last_price, change AS change_percent, 0.5 AS threshold,
       CASE WHEN change > 0 THEN 'price_spike' ELSE 'price_drop' END AS alert_type
FROM c WHERE abs(change) >= 0.5
"""


def pair_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every traded pair as stored, in exchange and in standard spelling."""
    pairs = read_table(spark, base_dir, "trades").select("pair").distinct()
    return pairs.select("pair", exchange_pair("pair").alias("exchange_pair"),
                        standard_pair("pair").alias("standard_pair"))


PAIR_SPELLING_SQL = f"""
SELECT pair, {EXCHANGE_PAIR_SQL} AS exchange_pair,
       array_to_string(list_transform(string_split({EXCHANGE_PAIR_SQL}, '/'),
         lambda t: CASE WHEN t = 'XBT' THEN 'BTC' ELSE t END), '/') AS standard_pair
FROM (SELECT DISTINCT pair FROM trades)
"""


def spread_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid-ask spread of each tick as a share of the mid price, graded by liquidity."""
    return P.spread_liquidity(read_distinct(spark, base_dir, "ticks", ["seq", "bid", "ask"]))


SPREAD_LIQUIDITY_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) * FROM ticks),
s AS (SELECT seq, ask - bid AS spread,
             CASE WHEN bid IS NULL OR ask IS NULL OR (ask + bid) / 2 = 0 THEN NULL
                  ELSE (ask - bid) / ((ask + bid) / 2) * 100 END AS spread_pct
      FROM t)
SELECT seq, CASE WHEN spread_pct IS NULL THEN NULL ELSE spread END AS spread, spread_pct,
       CASE WHEN spread_pct IS NULL THEN NULL WHEN spread_pct < 0.1 THEN 'very_liquid'
            WHEN spread_pct <= 0.5 THEN 'normal' ELSE 'thin' END AS liquidity
FROM s
"""


def trade_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair: buy and sell counts, their ratio, mean volume and price range."""
    return P.trade_flow(P.distinct_canonical(
        read_table(spark, base_dir, "trades"), ["seq", "pair", "price", "volume", "side"]))


TRADE_FLOW_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM trades)
SELECT {EXCHANGE_PAIR_SQL} AS pair,
       count(*) FILTER (WHERE lower(side) = 'b') AS buys,
       count(*) FILTER (WHERE lower(side) = 's') AS sells,
       CASE WHEN count(*) FILTER (WHERE lower(side) = 's') = 0 THEN NULL ELSE
         count(*) FILTER (WHERE lower(side) = 'b') * 1.0 / count(*) FILTER (WHERE lower(side) = 's') END
         AS buy_sell_ratio,
       avg(volume) AS avg_volume, max(price) - min(price) AS price_impact
FROM t GROUP BY 1
"""


def price_buckets(spark: SparkSession, base_dir: str, bucket: str = "5 minutes") -> DataFrame:
    """Mean, lowest and highest price and mean volume per pair in fixed buckets."""
    return P.price_buckets(_ticks(spark, base_dir), bucket)


PRICE_BUCKETS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM ticks)
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp::TIMESTAMP)::TIMESTAMPTZ AS bucket,
       {EXCHANGE_PAIR_SQL} AS pair,
       avg(last) AS avg_price, min(last) AS min_price, max(last) AS max_price,
       avg(volume_24h) AS avg_volume
FROM t GROUP BY 1, 2
"""


def latest_prices(spark: SparkSession, base_dir: str, now: str = "2024-03-31 00:00",
                  period: str = "1 hour") -> DataFrame:
    """Latest price and its time for each pair that ticked within the period before ``now``."""
    from marketlens.functions.timeutil import duration_seconds
    from datetime import timedelta

    end = utc(now)
    start = end - timedelta(seconds=duration_seconds(period))
    ticks = read_table(spark, base_dir, "ticks").where(
        (F.col("timestamp") > ts_lit(start)) & (F.col("timestamp") <= ts_lit(end)))
    return P.latest_prices(P.distinct_canonical(ticks, ["seq", "timestamp", "pair", "last"])).select("pair", "last", "last_time")


LATEST_PRICES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM ticks
           WHERE timestamp > TIMESTAMPTZ '2024-03-30 23:00:00+00'
             AND timestamp <= TIMESTAMPTZ '2024-03-31 00:00:00+00')
SELECT {EXCHANGE_PAIR_SQL} AS pair, arg_max(last, (timestamp, seq)) AS last,
       max(timestamp) AS last_time
FROM t GROUP BY 1
"""


def tick_rate_minutely(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks per pair per UTC minute, to watch feed rates."""
    return P.tick_rate(_ticks(spark, base_dir, ["seq", "timestamp", "pair"]), "1 minute")


TICK_RATE_MINUTELY_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM ticks)
SELECT date_trunc('minute', timestamp) AS bucket, {EXCHANGE_PAIR_SQL} AS pair, count(*) AS ticks
FROM t GROUP BY 1, 2
"""


def flexible_candles(spark: SparkSession, base_dir: str, asset: str = "bitcoin",
                     now: str = "2024-03-31 00:00", period: str = "24 hours",
                     bucket: str = "5 minutes") -> DataFrame:
    """Candles of any width for one asset over a recent period, newest first.

    The asset is named in words or by ticker and matched as a substring of
    the canonical pair. ``rank`` orders by bucket descending, then pair.
    """
    from datetime import timedelta

    from marketlens.functions.timeutil import duration_seconds

    end = utc(now)
    start = end - timedelta(seconds=duration_seconds(period))
    code = asset_code_value(asset)
    ticks = read_table(spark, base_dir, "ticks").where(
        (F.col("timestamp") > ts_lit(start)) & (F.col("timestamp") <= ts_lit(end)))
    ticks = P.distinct_canonical(ticks, PRICE_COLUMNS).where(F.col("pair").contains(code))
    candles = C.ohlc(ticks, bucket, with_count=True)
    ranked = rank_within_buckets(candles, bucket_col="bucket", order_col="pair")
    return ranked.select("rank", "bucket", "pair", "open", "high", "low", "close",
                         "avg_volume", "ticks")


FLEXIBLE_CANDLES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM ticks
           WHERE timestamp > TIMESTAMPTZ '2024-03-30 00:00:00+00'
             AND timestamp <= TIMESTAMPTZ '2024-03-31 00:00:00+00'),
c AS (SELECT *, {EXCHANGE_PAIR_SQL} AS p FROM t WHERE contains({EXCHANGE_PAIR_SQL}, 'XBT')),
g AS (SELECT time_bucket(INTERVAL 5 MINUTE, timestamp::TIMESTAMP)::TIMESTAMPTZ AS bucket, p AS pair,
       arg_min(last, (timestamp, seq)) AS open, max(last) AS high, min(last) AS low,
       arg_max(last, (timestamp, seq)) AS close, avg(volume_24h) AS avg_volume, count(*) AS ticks
      FROM c GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY bucket DESC, pair) AS INTEGER) AS rank, * FROM g
"""


def active_pairs(spark: SparkSession, tracked: DataFrame) -> DataFrame:
    """Pairs the app follows: active tracked symbols in exchange spelling, else the default set."""
    from marketlens.functions.symbols import DEFAULT_PAIRS

    active = tracked.where(F.col("is_active")).select(exchange_pair("symbol").alias("pair")).distinct()
    if active.limit(1).count() == 0:
        return spark.createDataFrame([(p,) for p in DEFAULT_PAIRS], "pair STRING")
    return active


def active_pair_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades of the pairs the app tracks as active, rows unchanged.

    The active set comes from the tracked-symbol dimension (tens of rows); once
    its size is checked it is broadcast into a semi join, so the trades are
    never shuffled.
    """
    from marketlens.operators.joins import broadcast_if_small

    active = active_pairs(spark, read_table(spark, base_dir, "tracked_symbols"))
    trades = read_table(spark, base_dir, "trades")
    keyed = trades.withColumn("_pair", exchange_pair("pair"))
    return (keyed.join(broadcast_if_small(active.withColumnRenamed("pair", "_pair")), "_pair", "left_semi")
            .select("seq", "timestamp", "pair", "price", "volume", "side"))


ACTIVE_PAIR_FILTER_SQL = f"""
WITH a AS (SELECT DISTINCT array_to_string(list_transform(string_split(upper(trim(symbol)), '/'),
             lambda t: CASE WHEN t = 'BTC' THEN 'XBT' ELSE t END), '/') AS p FROM tracked_symbols WHERE is_active),
d AS (SELECT * FROM a UNION ALL SELECT unnest(['XBT/USD', 'ETH/USD', 'USDT/USD', 'SOL/USD', 'ADA/USD',
             'DOT/USD', 'LINK/USD']) WHERE NOT EXISTS (SELECT 1 FROM a))
SELECT seq, timestamp, pair, price, volume, side FROM trades WHERE {EXCHANGE_PAIR_SQL} IN (SELECT p FROM d)
"""

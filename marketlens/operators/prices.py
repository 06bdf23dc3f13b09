"""Tick and trade operators: price changes, alerts, spreads, flows and rates.

Inputs are stored ``ticks`` or ``trades`` rows. Each operator brings pairs to
the exchange spelling before it groups, so differently spelled rows of one
pair meet in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.symbols import exchange_pair
from marketlens.functions.timeutil import bucket_start, order_key
from marketlens.sources.tables import distinct_rows

# Percent move that raises a price alert.
ALERT_THRESHOLD = 0.5


def canonical_pairs(df: DataFrame, col: str = "pair") -> DataFrame:
    """Rewrite ``pair`` in exchange spelling (trimmed, upper-cased, BTC -> XBT)."""
    return df.withColumn(col, exchange_pair(col))


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100; NULL when previous is NULL or 0."""
    return F.try_divide(current - previous, previous) * F.lit(100.0)


def round_half_up(c: Column, places: int) -> Column:
    """Decimal half-up rounding of a double (Spark's ``round``)."""
    return F.round(c, places)


def previous_value(df: DataFrame, key: str, order: list[str], slice_col: Column,
                   value: str = "last") -> DataFrame:
    """Add ``previous``: ``value`` of the row before in ``order`` within ``key``.

    Repeated rows are counted once. A window over a whole key would put the busiest
    key (a third of all rows, say) in one task. Rows are instead cut into
    (key, slice) partitions; the first row of a slice takes the last value
    of the key's previous non-empty slice from a small per-slice summary
    (one row per key and slice). One shuffle on (key, slice) serves the
    de-duplication, the seed join and the window.
    """
    if len(order) == 1:
        rank_key = F.col(order[0])
    else:
        rank_key = order_key(order[0], order[1])
    t = df.withColumn("_slice", slice_col).withColumn("_rk", rank_key)
    tails = t.groupBy(key, "_slice").agg(F.max_by(value, "_rk").alias("_tail"))
    seeds = tails.select(
        key, "_slice",
        F.lag("_tail").over(Window.partitionBy(key).orderBy("_slice")).alias("_seed"))
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    prev = F.when(F.row_number().over(w) == 1, F.col("_seed")).otherwise(F.lag(value).over(w))
    return (t.repartition(key, "_slice").distinct().join(seeds, [key, "_slice"], "left")
            .withColumn("previous", prev).drop("_slice", "_rk", "_seed"))


# Rows the busiest (key, time slice) partition should hold at most.
SLICE_TARGET_ROWS = 2_000_000


def slice_width_for(df: DataFrame, key: str = "pair", target_rows: int = SLICE_TARGET_ROWS) -> float:
    """Seconds per time slice so that the busiest key's slice holds about ``target_rows``.

    One small aggregate (rows per key and day) finds the busiest key-day;
    a day is used whole unless that holds more than ``target_rows``.
    """
    busiest = (df.groupBy(key, F.to_date("timestamp").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.max("_n")).first()[0]) or 0
    if busiest <= target_rows:
        return 86400.0
    return max(60.0, float(int(86400 * target_rows / busiest)))


def price_change(ticks: DataFrame, slice_width: str | float | None = None) -> DataFrame:
    """Each tick's percent change against its pair's previous tick.

    Input: ``seq, pair, timestamp, last`` (pairs already canonical, rows may
    repeat). Ticks are ordered by ``(timestamp, seq)`` within a pair and cut
    into time slices for the window (see :func:`previous_value`); by default
    the slice width is sized from the data so the busiest slice stays small.
    """
    t = ticks.select("seq", "pair", "timestamp", "last")
    if slice_width is None:
        slice_width = slice_width_for(t)
    t = previous_value(t, "pair", ["timestamp", "seq"], bucket_start("timestamp", slice_width))
    change = percent_change(F.col("last"), F.col("previous"))
    return (t.select("seq", "pair", "timestamp", "last", change.alias("change"))
            .withColumn("pct_change", round_half_up(F.col("change"), 2)))


def price_alerts(changes: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts for ticks whose unrounded move is at least ``threshold`` percent.

    ``price_spike`` for a rise, ``price_drop`` otherwise; no cool-down.
    """
    return (changes.where(F.abs("change") >= F.lit(threshold))
            .select("seq", "pair", "timestamp",
                    F.col("last").alias("last_price"),
                    F.col("change").alias("change_percent"),
                    F.lit(float(threshold)).alias("threshold"),
                    F.when(F.col("change") > 0, "price_spike").otherwise("price_drop")
                    .alias("alert_type")))


def spread_liquidity(ticks: DataFrame) -> DataFrame:
    """Spread, spread as a percent of the mid price, and a liquidity grade.

    very_liquid below 0.1 %, normal from 0.1 % to 0.5 %, thin above. A NULL
    bid or ask, or a zero mid, gives NULL in all three.
    """
    mid = (F.col("ask") + F.col("bid")) / 2
    ok = F.col("bid").isNotNull() & F.col("ask").isNotNull() & (mid != 0)
    spread = F.col("ask") - F.col("bid")
    pct = F.try_divide(spread, mid) * 100
    grade = (F.when(pct < 0.1, "very_liquid")
             .when(pct <= 0.5, "normal")
             .otherwise("thin"))
    return ticks.select(
        "seq",
        F.when(ok, spread).alias("spread"),
        F.when(ok, pct).alias("spread_pct"),
        F.when(ok, grade).alias("liquidity"))


def trade_flow(trades: DataFrame, bucket: str | None = None) -> DataFrame:
    """Per pair (and time bucket if given): buy and sell counts, their ratio, mean volume and price range."""
    side = F.lower(F.col("side"))
    keys = ["pair"]
    if bucket is not None:
        trades = trades.withColumn("bucket", bucket_start("timestamp", bucket))
        keys = ["bucket", "pair"]
    return (trades.groupBy(*keys)
            .agg(F.count_if(side == "b").alias("buys"),
                 F.count_if(side == "s").alias("sells"),
                 F.avg("volume").alias("avg_volume"),
                 (F.max("price") - F.min("price")).alias("price_impact"))
            .select(*keys, "buys", "sells",
                    F.try_divide(F.col("buys").cast("double"), F.col("sells"))
                    .alias("buy_sell_ratio"),
                    "avg_volume", "price_impact"))


def price_buckets(ticks: DataFrame, bucket: str = "5 minutes") -> DataFrame:
    """Mean, lowest and highest price and mean volume per pair and bucket."""
    return (ticks.withColumn("bucket", bucket_start("timestamp", bucket))
            .groupBy("bucket", "pair")
            .agg(F.avg("last").alias("avg_price"),
                 F.min("last").alias("min_price"),
                 F.max("last").alias("max_price"),
                 F.avg("volume_24h").alias("avg_volume")))


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Latest price and time of each pair, by (timestamp, seq)."""
    key = order_key("timestamp", "seq")
    return (ticks.groupBy("pair")
            .agg(F.max_by("last", key).alias("last"),
                 F.max("timestamp").alias("last_time")))


def tick_rate(ticks: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Ticks per pair per bucket (a minute by default)."""
    return (ticks.withColumn("bucket", bucket_start("timestamp", bucket))
            .groupBy("bucket", "pair").agg(F.count(F.lit(1)).alias("ticks")))


def distinct_canonical(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Redelivered rows counted once (over ``cols``), pairs in exchange spelling."""
    return canonical_pairs(distinct_rows(df, cols))

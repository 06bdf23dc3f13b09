"""Queries on how regularly and how fast data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.activity import activity_periods
from marketlens.operators.delays import delay_percentiles, delivery_delays, hourly_sketches
from marketlens.operators.prices import distinct_canonical
from marketlens.plans.market import EXCHANGE_PAIR_SQL
from marketlens.session import run_dir
from marketlens.sources.tables import read_table


def feed_activity_periods(spark: SparkSession, base_dir: str, gap: str = "1 hour") -> DataFrame:
    """Periods in which each pair ticked without a silence longer than ``gap``, and the silence before each."""
    return activity_periods(distinct_canonical(read_table(spark, base_dir, "ticks"), ["seq", "timestamp", "pair"]), gap)


FEED_ACTIVITY_PERIODS_SQL = f"""
WITH t AS (SELECT DISTINCT seq, timestamp, {EXCHANGE_PAIR_SQL} AS p FROM ticks),
marked AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY p ORDER BY timestamp, seq) > INTERVAL 1 HOUR, true) AS begins FROM t),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY p ORDER BY timestamp, seq) AS period FROM marked),
periods AS (SELECT p, period, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS ticks FROM numbered GROUP BY 1, 2)
SELECT p AS pair, started, ended, ticks,
       (epoch_us(started) - epoch_us(lag(ended) OVER (PARTITION BY p ORDER BY period))) / 1e6 AS silent_seconds
FROM periods
"""


def delivery_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of the delay from event to broker, per topic, hour and day.

    Hourly summaries are stored; days are made from them.
    """
    path = run_dir(spark, "delay-summaries")
    hourly_sketches(delivery_delays(read_table(spark, base_dir, "topic_records"))).write.parquet(path)
    hours = spark.read.parquet(path)
    return delay_percentiles(hours, "hour", "1 hour").unionByName(delay_percentiles(hours, "day", "1 day"))

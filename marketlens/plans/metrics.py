"""Monitoring queries over the ``metric_samples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import metrics as MT
from marketlens.sources.tables import read_table


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_samples")


def rules_frame(spark: SparkSession, rules=None) -> DataFrame:
    """The alert rule table as a DataFrame (a fixed, small dimension)."""
    return spark.createDataFrame(rules or MT.ALERT_RULES, MT.RULE_SCHEMA)


def counter_rates(spark: SparkSession, base_dir: str, range_: str = "5 minutes") -> DataFrame:
    """Increase, per-second rate and instant rate of every counter sample over a trailing range."""
    return MT.counter_rates(_samples(spark, base_dir), range_)


def metric_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free disk percent and used memory percent per instance on a one-minute grid."""
    return MT.metric_ratios(_samples(spark, base_dir))


def metric_topk_by_label(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per minute, the k topics with the highest consumer lag across consumer groups."""
    return MT.metric_topk_by_label(_samples(spark, base_dir), "consumer_lag", "topic", k)


def sustained_metric_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for rule conditions held without a break for the rule's duration."""
    return MT.sustained_alerts(_samples(spark, base_dir), rules_frame(spark))


def absent_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes at which an expected service had no healthy sample within its grace period."""
    return MT.absent_series(spark, _samples(spark, base_dir))


def failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health checks that are exactly the third failure in a row of their service."""
    return MT.failure_streaks(_samples(spark, base_dir))


def metric_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All monitoring alerts: sustained rule conditions, failure streaks and absent services.

    Columns: ``alert, labels_key, fired_at, severity``. An absent service
    fires at the first minute of each absence.
    """
    samples = _samples(spark, base_dir)
    sustained = MT.sustained_alerts(samples, rules_frame(spark)).select(
        F.col("rule").alias("alert"), "labels_key", "fired_at", "severity")
    streaks = MT.failure_streaks(samples).select(
        F.concat(F.col("name"), F.lit("_failing")).alias("alert"), "labels_key",
        F.col("timestamp").alias("fired_at"), F.lit("critical").alias("severity"))
    absent = MT.absent_series(spark, samples)
    prev = F.lag("t").over(Window.partitionBy("job").orderBy("t"))
    starts = absent.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("t") - F.col("_prev") > F.expr("INTERVAL 1 MINUTE")))
    absent_alerts = starts.select(F.lit("series_absent").alias("alert"),
                                  F.concat(F.lit("job="), F.col("job")).alias("labels_key"),
                                  F.col("t").alias("fired_at"), F.lit("critical").alias("severity"))
    return sustained.unionByName(streaks).unionByName(absent_alerts)


def cpu_usage_by_instance(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU use of each host on a 30-second grid, averaged across its cores."""
    return MT.cpu_usage(read_table(spark, base_dir, "host_metrics"))


def derived_metric_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host and broker alerts on rates, ratios and averages: replication, leader elections, disk, memory and CPU."""
    return MT.host_alerts(read_table(spark, base_dir, "host_metrics"))


def _series_sql(where: str, extra: str = "") -> str:
    return f"""
s AS (SELECT name, array_to_string(list_transform(list_sort(map_entries(labels)),
               lambda e: e.key || '=' || e.value), ',') AS labels_key, timestamp,
             {extra} max(value) AS value
      FROM metric_samples WHERE {where} GROUP BY ALL)"""


FAILURE_STREAKS_SQL = "WITH" + _series_sql("name IN ('up', 'producer_up')") + """,
r AS (SELECT *, sum(CASE WHEN value <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY name, labels_key
        ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run FROM s),
c AS (SELECT *, sum(CASE WHEN value = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY name, labels_key, run
        ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS n FROM r)
SELECT name, labels_key, timestamp FROM c WHERE value = 0 AND n = 3
"""

SUSTAINED_METRIC_ALERTS_SQL = "WITH" + _series_sql(
    "name IN ('up', 'producer_up', 'consumer_lag', 'controller_offline_partitions', 'db_numbackends')") + """,
rules AS (SELECT * FROM (VALUES ('service_down', 'up', '==', 0.0, 60, 'critical'),
            ('producer_down', 'producer_up', '==', 0.0, 120, 'critical'),
            ('high_consumer_lag', 'consumer_lag', '>', 10000.0, 600, 'warning'),
            ('offline_partitions', 'controller_offline_partitions', '>', 0.0, 60, 'critical'),
            ('too_many_connections', 'db_numbackends', '>', 80.0, 300, 'warning'))
          v(rule, metric, op, threshold, for_seconds, severity)),
j AS (SELECT s.*, rule, for_seconds, severity,
             CASE op WHEN '==' THEN value = threshold ELSE value > threshold END AS ok
      FROM s JOIN rules ON s.name = rules.metric),
r AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY rule, name, labels_key
        ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run FROM j),
k AS (SELECT *, min(timestamp) OVER (PARTITION BY rule, name, labels_key, run) AS start FROM r WHERE ok)
SELECT rule, labels_key, min(timestamp) AS fired_at, any_value(severity) AS severity
FROM k WHERE epoch_us(timestamp) - epoch_us(start) >= for_seconds * 1000000
GROUP BY rule, name, labels_key, run
"""

COUNTER_RATES_SQL = "WITH" + _series_sql("name LIKE '%\\_total' ESCAPE '\\'") + """,
d AS (SELECT *, lag(value) OVER w AS pv, lag(timestamp) OVER w AS pt FROM s
      WINDOW w AS (PARTITION BY name, labels_key ORDER BY timestamp)),
e AS (SELECT *, CASE WHEN pv IS NULL THEN NULL WHEN value >= pv THEN value - pv ELSE value END AS delta,
             epoch_us(timestamp) AS us FROM d),
f AS (SELECT *, count(*) OVER r AS n, min(us) OVER r AS first_us, sum(delta) OVER r AS total,
             first_value(delta) OVER r AS fd FROM e
      WINDOW r AS (PARTITION BY name, labels_key ORDER BY us RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW))
SELECT name, labels_key, timestamp,
       CASE WHEN n >= 2 THEN coalesce(total, 0) - coalesce(fd, 0) END AS increase,
       CASE WHEN n >= 2 THEN (coalesce(total, 0) - coalesce(fd, 0)) / ((us - first_us) / 1000000.0) END AS rate,
       CASE WHEN n >= 2 THEN delta / ((us - epoch_us(pt)) / 1000000.0) END AS irate
FROM f
"""

ABSENT_SERIES_SQL = """
WITH b AS (SELECT min(timestamp) AS lo, max(timestamp) AS hi FROM metric_samples),
jobs AS (SELECT * FROM (VALUES ('tick-producer', 120), ('news-scraper', 300)) v(job, grace)),
g AS (SELECT job, grace, unnest(generate_series(
        CASE WHEN lo = date_trunc('minute', lo) THEN lo ELSE date_trunc('minute', lo) + INTERVAL 1 MINUTE END,
        date_trunc('minute', hi), INTERVAL 1 MINUTE)) AS t FROM b, jobs),
u AS (SELECT labels['job'] AS job, timestamp FROM metric_samples WHERE name = 'up' AND value > 0)
SELECT job, t FROM g
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.job = g.job AND epoch_us(u.timestamp) > epoch_us(g.t) - g.grace * 1000000
                  AND u.timestamp <= g.t)
"""

METRIC_TOPK_BY_LABEL_SQL = "WITH" + _series_sql("name = 'consumer_lag'", "labels['topic'] AS topic,") + """,
x AS (SELECT *, unnest(generate_series(
        CASE WHEN timestamp = date_trunc('minute', timestamp) THEN timestamp
             ELSE date_trunc('minute', timestamp) + INTERVAL 1 MINUTE END,
        timestamp + INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS t FROM s),
v AS (SELECT name, labels_key, topic, t, arg_max(value, timestamp) AS value FROM x GROUP BY ALL),
p AS (SELECT t, topic, max(value) AS lag FROM v GROUP BY t, topic),
q AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY lag DESC, topic) AS rank FROM p)
SELECT t, CAST(rank AS INTEGER) AS rank, topic, lag FROM q WHERE rank <= 3
"""

# Samples of all host series beside the 30-second marks (numbers since the epoch) whose trailing 5 minutes hold them.
_HOST_MARKS_SQL = """
WITH s AS (SELECT name, labels, labels['instance'] AS instance, epoch_us(timestamp) AS us, max(value) AS value
           FROM host_metrics GROUP BY ALL),
d AS (SELECT *, lag(value) OVER (PARTITION BY name, labels ORDER BY us) AS before FROM s),
x AS (SELECT name, labels, instance, us, value, CASE WHEN value >= before THEN value - before ELSE value END AS grown,
             unnest(range((us + 29999999) // 30000000, (us + 299999999) // 30000000 + 1)) AS m FROM d),
w AS (SELECT name, labels, instance, m, arg_max(value, us) AS value, list(grown ORDER BY us) AS grown, list(us ORDER BY us) AS us
      FROM x GROUP BY ALL),
cpu AS (SELECT m, instance, count(*) AS cores, 100 - 100 * avg(grown[-1] / ((us[-1] - us[-2]) / 1000000)) AS value
        FROM w WHERE name = 'node_cpu_seconds_total' AND labels['mode'] = 'idle' AND len(us) > 1 GROUP BY 1, 2)
"""

CPU_USAGE_BY_INSTANCE_SQL = _HOST_MARKS_SQL + """
SELECT make_timestamp(m * 30000000)::TIMESTAMPTZ AS t, instance, cores, value AS cpu_used_pct FROM cpu
"""

DERIVED_METRIC_ALERTS_SQL = _HOST_MARKS_SQL + """
, r AS (SELECT name, instance, m, max(list_sum(grown[2:]) / ((us[-1] - us[1]) / 1000000)) AS value
        FROM w WHERE len(us) > 1 GROUP BY ALL),
g AS (SELECT instance, m, max(value) FILTER (WHERE name = 'node_filesystem_avail_bytes' AND labels['mountpoint'] = '/') AS free,
             max(value) FILTER (WHERE name = 'node_filesystem_size_bytes' AND labels['mountpoint'] = '/') AS size,
             max(value) FILTER (WHERE name = 'node_memory_MemAvailable_bytes') AS available,
             max(value) FILTER (WHERE name = 'node_memory_MemTotal_bytes') AS total,
             max(value) FILTER (WHERE name = 'replica_underreplicated_partitions') AS behind
      FROM w GROUP BY ALL),
met AS (SELECT 'under_replicated' AS rule, instance, m, 10 AS marks FROM g WHERE behind > 0
        UNION ALL SELECT 'isr_shrinks', instance, m, 10 FROM r WHERE name = 'replica_isr_shrinks_total' AND value > 0
        UNION ALL SELECT 'leader_elections', instance, m, 10 FROM r WHERE name = 'controller_leader_elections_total' AND value > 0.1
        UNION ALL SELECT 'disk_usage', instance, m, 10 FROM g WHERE size <> 0 AND free / size * 100 < 10
        UNION ALL SELECT 'memory_usage', instance, m, 10 FROM g WHERE total <> 0 AND (1 - available / total) * 100 > 90
        UNION ALL SELECT 'cpu_usage', instance, m, 20 FROM cpu WHERE value > 80),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY rule, instance ORDER BY m) AS run FROM met)
SELECT rule, instance, make_timestamp((min(m) + any_value(marks)) * 30000000)::TIMESTAMPTZ AS fired_at, 'warning' AS severity
FROM runs GROUP BY rule, instance, run HAVING max(m) - min(m) >= any_value(marks)
"""

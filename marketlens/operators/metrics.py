"""Monitoring analytics over a long metric table ``(timestamp, name, labels, value)``.

These are the calculations behind the monitoring alert rules: counter
growth, ratios of paired gauges, top-k by label, conditions sustained for a
duration, absent series and consecutive health-check failures. A series is
``(name, labels)``; ``labels_key`` writes the labels as ``k=v`` pairs sorted
by key and joined by ``,``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timeutil import duration_seconds

# Alert rules: (rule, metric, comparison, threshold, duration in seconds, severity).
ALERT_RULES = [
    ("service_down", "up", "==", 0.0, 60, "critical"),
    ("producer_down", "producer_up", "==", 0.0, 120, "critical"),
    ("high_consumer_lag", "consumer_lag", ">", 10000.0, 600, "warning"),
    ("offline_partitions", "controller_offline_partitions", ">", 0.0, 60, "critical"),
    ("too_many_connections", "db_numbackends", ">", 80.0, 300, "warning"),
]
RULE_SCHEMA = "rule STRING, metric STRING, op STRING, threshold DOUBLE, for_seconds INT, severity STRING"

# Services expected to report a healthy ``up`` sample, with their grace period.
EXPECTED_JOBS = [("tick-producer", 120), ("news-scraper", 300)]

MICROS = 1_000_000


def labels_key(labels: str | Column = "labels") -> Column:
    """Labels as ``k=v`` pairs sorted by key, joined by ``,``."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    entries = F.array_sort(F.map_entries(labels))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def series(metrics: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Samples with ``labels_key``; equal (series, timestamp) samples count once (larger value).

    ``keep`` names labels to carry as columns of their own; they are part of
    the series, so grouping on them changes nothing, and the aggregate stays
    a hash aggregate (a map column in the buffer would force a sort).
    """
    extra = [F.try_element_at("labels", F.lit(k)).alias(k) for k in keep]
    return (metrics.select("name", labels_key("labels").alias("labels_key"), *extra, "timestamp", "value")
            .groupBy("name", "labels_key", *keep, "timestamp")
            .agg(F.max("value").alias("value")))


def counter_rates(metrics: DataFrame, range_: str = "5 minutes") -> DataFrame:
    """``increase``, ``rate`` and ``irate`` of every ``*_total`` counter sample over a trailing range.

    The range is ``(t - range, t]``. A fall is a reset and counts the new value
    as the delta. Fewer than two samples in range give NULLs; no extrapolation.
    """
    s = series(metrics.where(F.col("name").endswith("_total")))
    s = s.withColumn("_us", F.unix_micros("timestamp"))
    by_time = Window.partitionBy("name", "labels_key").orderBy("_us")
    prev_v = F.lag("value").over(by_time)
    prev_t = F.lag("_us").over(by_time)
    s = s.withColumn("_delta", F.when(prev_v.isNull(), None)
                     .when(F.col("value") >= prev_v, F.col("value") - prev_v)
                     .otherwise(F.col("value"))) \
        .withColumn("_gap", (F.col("_us") - prev_t) / MICROS)
    span = int(duration_seconds(range_) * MICROS)
    frame = by_time.rangeBetween(-(span - 1), 0)
    n = F.count(F.lit(1)).over(frame)
    first_us = F.min("_us").over(frame)
    first_delta = F.coalesce(F.first("_delta").over(frame), F.lit(0.0))
    total = F.coalesce(F.sum("_delta").over(frame), F.lit(0.0)) - first_delta
    seconds = (F.col("_us") - first_us) / MICROS
    enough = n >= 2
    return s.select(
        "name", "labels_key", "timestamp",
        F.when(enough, total).alias("increase"),
        F.when(enough, F.try_divide(total, seconds)).alias("rate"),
        F.when(enough, F.try_divide(F.col("_delta"), F.col("_gap"))).alias("irate"))


def values_on_grid(samples: DataFrame, lookback: str = "5 minutes", step: str = "1 minute",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Each series' value at every grid time ``t``: its latest sample in ``(t - lookback, t]``.

    Every sample is copied to the few grid times it can serve (lookback / step
    of them), so the grid is never materialized on its own. Ties on timestamp
    take the larger value.
    """
    lb = int(duration_seconds(lookback) * MICROS)
    st = int(duration_seconds(step) * MICROS)
    us = F.unix_micros("timestamp")
    first = F.ceil(us / F.lit(st)).cast("long")
    last = F.floor((us + F.lit(lb - 1)) / F.lit(st)).cast("long")
    cand = samples.select("*", F.explode(F.sequence(first, last)).alias("_slot"))
    # Samples of a series have distinct timestamps (see ``series``).
    return (cand.groupBy("name", "labels_key", *keep, "_slot")
            .agg(F.max_by("value", F.unix_micros("timestamp")).alias("value"))
            .select("name", "labels_key", *keep,
                    F.timestamp_micros(F.col("_slot") * F.lit(st)).alias("t"), "value"))


def metric_ratios(metrics: DataFrame, step: str = "1 minute") -> DataFrame:
    """Free disk percent (mountpoint ``/``) and used memory percent per instance, per minute (or ``step``)."""
    names = ["node_filesystem_avail_bytes", "node_filesystem_size_bytes",
             "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"]
    keep = ("instance", "mountpoint")
    s = series(metrics.where(F.col("name").isin(names)), keep)
    s = s.where(~F.col("name").startswith("node_filesystem") | (F.col("mountpoint") == "/"))
    g = values_on_grid(s, step=step, keep=keep)

    def pick(n):
        return F.max(F.when(F.col("name") == n, F.col("value")))
    wide = g.groupBy("t", "instance").agg(*[pick(n).alias(n) for n in names])
    disk = F.try_divide(F.col(names[0]), F.col(names[1])) * 100
    mem = (F.lit(1.0) - F.try_divide(F.col(names[2]), F.col(names[3]))) * 100
    out = wide.select("t", "instance", F.explode(F.array(
        F.struct(F.lit("free_disk_pct").alias("metric"), disk.alias("value")),
        F.struct(F.lit("mem_used_pct").alias("metric"), mem.alias("value")))).alias("m"))
    return out.select("t", "instance", "m.metric", "m.value").where(F.col("value").isNotNull())


def rates_on_grid(samples: DataFrame, lookback: str = "5 minutes", step: str = "30 seconds",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-second ``rate`` of each counter series at every grid time ``t``, over its samples in ``(t - lookback, t]``.

    A fall is a reset and counts the new value. Growth is first summed along
    the series, so that a range needs only its smallest and largest sum.
    Fewer than two samples in range give no row.
    """
    lb, st = int(duration_seconds(lookback) * MICROS), int(duration_seconds(step) * MICROS)
    by_time = Window.partitionBy("name", "labels_key").orderBy("timestamp")
    before = F.lag("value").over(by_time)
    grown = F.when(before.isNull(), 0.0).when(F.col("value") >= before, F.col("value") - before).otherwise(F.col("value"))
    s = samples.withColumn("_grown", grown).withColumn("_us", F.unix_micros("timestamp"))
    s = s.withColumn("_sum", F.sum("_grown").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    slots = F.sequence(F.ceil(F.col("_us") / st).cast("long"), F.floor((F.col("_us") + (lb - 1)) / st).cast("long"))
    seconds = (F.max("_us") - F.min("_us")) / MICROS
    return (s.withColumn("_slot", F.explode(slots)).groupBy("name", "labels_key", *keep, "_slot")
            .agg(F.try_divide(F.max("_sum") - F.min("_sum"), seconds).alias("rate"))
            .where("rate IS NOT NULL")
            .select("name", "labels_key", *keep, F.timestamp_micros(F.col("_slot") * F.lit(st)).alias("t"), "rate"))


def cpu_usage(metrics: DataFrame, lookback: str = "5 minutes", step: str = "30 seconds") -> DataFrame:
    """CPU use per instance on a grid: ``t, instance, cores, cpu_used_pct``, averaged across the cores' idle counters.

    A core's idle rate at ``t`` is that between its last two samples in
    ``(t - lookback, t]``; a fall counts the new value. Each sample serves the
    grid times up to the next one, so a core has one value per time.
    """
    lb, st = int(duration_seconds(lookback) * MICROS), int(duration_seconds(step) * MICROS)
    idle = metrics.where((F.col("name") == "node_cpu_seconds_total") & (F.try_element_at("labels", F.lit("mode")) == "idle"))
    s = series(idle, ("instance",)).withColumn("_us", F.unix_micros("timestamp"))
    by_time = Window.partitionBy("name", "labels_key").orderBy("_us")
    s = s.select("instance", "value", "_us", F.lag("value").over(by_time).alias("_value"),
                 F.lag("_us").over(by_time).alias("_before"), F.lead("_us").over(by_time).alias("_next"))
    grown = F.when(F.col("value") >= F.col("_value"), F.col("value") - F.col("_value")).otherwise(F.col("value"))
    first = F.ceil(F.col("_us") / st).cast("long")
    last = F.floor((F.least(F.col("_before") + lb, "_next") - 1) / st).cast("long")
    s = s.where("_before IS NOT NULL").withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    return (s.select("instance", F.explode(F.sequence("_first", "_last")).alias("_slot"),
                     (grown / ((F.col("_us") - F.col("_before")) / MICROS)).alias("_idle"))
            .groupBy("_slot", "instance").agg(F.count("*").alias("cores"), (100 - 100 * F.avg("_idle")).alias("cpu_used_pct"))
            .select(F.timestamp_micros(F.col("_slot") * F.lit(st)).alias("t"), "instance", "cores", "cpu_used_pct"))


# Rules on values worked out from several samples: (rule, comparison, threshold, duration in seconds).
HOST_RULES = [
    ("under_replicated", ">", 0.0, 300),
    ("isr_shrinks", ">", 0.0, 300),
    ("leader_elections", ">", 0.1, 300),
    ("disk_usage", "<", 10.0, 300),
    ("memory_usage", ">", 90.0, 300),
    ("cpu_usage", ">", 80.0, 600),
]


def host_values(metrics: DataFrame, step: str = "30 seconds") -> DataFrame:
    """What the host rules judge: ``rule, instance, t, value``, the largest of an instance's series."""
    def largest(rows: DataFrame, value: str, rules: dict[str, str]) -> DataFrame:
        names = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
        return rows.groupBy(names[F.col("name")].alias("rule"), "instance", "t").agg(F.max(value).alias("value"))

    gauges = {"replica_underreplicated_partitions": "under_replicated"}
    counters = {"replica_isr_shrinks_total": "isr_shrinks", "controller_leader_elections_total": "leader_elections"}
    ratios = {"free_disk_pct": "disk_usage", "mem_used_pct": "memory_usage"}
    keep = ("instance",)
    return (largest(values_on_grid(series(metrics.where(F.col("name").isin(*gauges)), keep), step=step, keep=keep), "value", gauges)
            .unionByName(largest(rates_on_grid(series(metrics.where(F.col("name").isin(*counters)), keep), step=step, keep=keep),
                                 "rate", counters))
            .unionByName(largest(metric_ratios(metrics, step).withColumnRenamed("metric", "name"), "value", ratios))
            .unionByName(cpu_usage(metrics, step=step).select(F.lit("cpu_usage").alias("rule"), "instance", "t",
                                                              F.col("cpu_used_pct").alias("value"))))


def host_alerts(metrics: DataFrame, step: str = "30 seconds") -> DataFrame:
    """Alerts of the host rules: ``rule, instance, fired_at, severity``.

    A run of consecutive grid times that meet a rule fires once, when it has
    lasted for the rule's duration; a time without a value ends it.
    """
    values, st = host_values(metrics, step), int(duration_seconds(step) * MICROS)
    met, lasts = F.lit(False), F.lit(None).cast("long")
    for rule, op, threshold, seconds in HOST_RULES:
        value, mine = F.col("value"), F.col("rule") == rule
        met = F.when(mine, value > threshold if op == ">" else value < threshold).otherwise(met)
        lasts = F.when(mine, F.lit(seconds * MICROS)).otherwise(lasts)
    slot = F.unix_micros("t") / st
    run = slot.cast("long") - F.row_number().over(Window.partitionBy("rule", "instance").orderBy("t"))
    runs = values.where(met).withColumn("_run", run).groupBy("rule", "instance", "_run").agg(
        F.unix_micros(F.min("t")).alias("_from"), F.unix_micros(F.max("t")).alias("_to"))
    fires = F.col("_from") + F.ceil(lasts / st) * st
    return runs.where(fires <= F.col("_to")).select(
        "rule", "instance", F.timestamp_micros(fires.cast("long")).alias("fired_at"), F.lit("warning").alias("severity"))


def metric_topk_by_label(metrics: DataFrame, name: str = "consumer_lag", by: str = "topic",
                         k: int = 3) -> DataFrame:
    """Per minute, the k label values with the highest series value (max across other labels)."""
    g = values_on_grid(series(metrics.where(F.col("name") == name), (by,)), keep=(by,))
    per = g.groupBy("t", by).agg(F.max("value").alias("lag"))
    rank = F.row_number().over(Window.partitionBy("t").orderBy(F.col("lag").desc(), F.col(by).asc()))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k) \
        .select("t", "rank", by, "lag")


def sustained_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Fire once per unbroken run of samples meeting a rule, when the run reaches the rule's duration.

    The rule table is small and broadcast; runs are numbered with a running
    count of breaking samples per series.
    """
    from marketlens.operators.joins import broadcast_if_small

    s = series(metrics.join(broadcast_if_small(rules.select(F.col("metric").alias("name")).distinct()),
                            "name", "left_semi"))
    s = s.join(broadcast_if_small(rules.withColumnRenamed("metric", "name")), "name")
    v, th = F.col("value"), F.col("threshold")
    cond = (F.when(F.col("op") == "==", v == th).when(F.col("op") == ">", v > th)
            .when(F.col("op") == "<", v < th).when(F.col("op") == ">=", v >= th)
            .when(F.col("op") == "<=", v <= th).when(F.col("op") == "!=", v != th)
            .otherwise(F.lit(False)))
    w = Window.partitionBy("rule", "name", "labels_key").orderBy("timestamp")
    s = s.withColumn("_ok", cond).withColumn(
        "_run", F.sum(F.when(~F.col("_ok"), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = s.where("_ok")
    start = F.min("timestamp").over(Window.partitionBy("rule", "name", "labels_key", "_run"))
    held = (F.unix_micros("timestamp") - F.unix_micros(start)) >= F.col("for_seconds") * F.lit(MICROS)
    return (runs.withColumn("_held", held).where("_held")
            .groupBy("rule", "labels_key", "severity", "_run", "name")
            .agg(F.min("timestamp").alias("fired_at"))
            .select("rule", "labels_key", "fired_at", "severity"))


def failure_streaks(metrics: DataFrame, names: tuple[str, ...] = ("up", "producer_up"), n: int = 3) -> DataFrame:
    """Checks that are exactly the n-th consecutive failure (value 0) of their series."""
    s = series(metrics.where(F.col("name").isin(list(names))))
    w = Window.partitionBy("name", "labels_key").orderBy("timestamp")
    fail = F.col("value") == 0
    s = s.withColumn("_run", F.sum(F.when(~fail, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    count = F.sum(F.when(fail, 1).otherwise(0)).over(
        Window.partitionBy("name", "labels_key", "_run").orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0))
    return s.withColumn("_n", count).where(fail & (F.col("_n") == n)) \
        .select("name", "labels_key", "timestamp")


def absent_series(spark: SparkSession, metrics: DataFrame,
                  expected: list[tuple[str, int]] | None = None) -> DataFrame:
    """Grid minutes at which an expected job had no healthy ``up`` sample within its grace.

    The grid spans the first to the last sample minute. Healthy samples are
    spread to the minutes they cover, and the grid (generated in parallel
    with ``range``) is anti-joined against them.
    """
    expected = expected or EXPECTED_JOBS
    jobs = [j for j, _ in expected]
    bounds = metrics.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                         F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], "job STRING, t TIMESTAMP")
    lo_min = (bounds.lo + 60 * MICROS - 1) // (60 * MICROS)
    hi_min = bounds.hi // (60 * MICROS)
    n = max(hi_min - lo_min + 1, 0)
    grid = spark.range(n * len(jobs)).select(
        F.element_at(F.array(*[F.lit(j) for j in jobs]), (F.col("id") % len(jobs) + 1).cast("int")).alias("job"),
        (F.lit(lo_min) + F.floor(F.col("id") / len(jobs))).cast("long").alias("_m"))
    graces = F.create_map(*[F.lit(x) for kv in expected for x in kv])
    up = (metrics.where((F.col("name") == "up") & (F.col("value") > 0))
          .select(F.try_element_at("labels", F.lit("job")).alias("job"), "timestamp")
          .where(F.col("job").isin(jobs)))
    us = F.unix_micros("timestamp")
    grace_us = F.try_element_at(graces, F.col("job")).cast("long") * F.lit(MICROS)
    first = F.ceil(us / F.lit(60 * MICROS)).cast("long")
    last = F.floor((us + grace_us - 1) / F.lit(60 * MICROS)).cast("long")
    covered = up.select("job", F.explode(F.sequence(first, last)).alias("_m")).distinct()
    return (grid.join(covered, ["job", "_m"], "left_anti")
            .select("job", F.timestamp_micros(F.col("_m") * F.lit(60 * MICROS)).alias("t")))

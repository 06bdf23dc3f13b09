"""Custom stateful streams with ``applyInPandasWithState``.

* Feed entry de-duplication: per entry identity, the first sighting is kept
  in state until a horizon after it, so repeats across fetch cycles and
  restarts are dropped.
* Failure streaks: per health-check series, the running count of failures.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.functions.timeutil import duration_seconds
from marketlens.operators.news import entry_identity

ENTRY_SCHEMA = ("source STRING, fetched_at TIMESTAMP, pos INT, title STRING, link STRING, "
                "published STRING, summary STRING")
SEEN_SCHEMA = "first_seen TIMESTAMP"


def _first_entries(horizon_ms: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            return
        first = pdf.sort_values(["fetched_at", "source", "pos"], kind="stable").head(1)
        seen = first["fetched_at"].iloc[0]
        state.update((seen,))
        state.setTimeoutTimestamp(int(pd.Timestamp(seen).value // 1_000_000) + horizon_ms)
        yield first[["source", "fetched_at", "pos", "title", "link", "published", "summary"]]
    return fn


def first_entries_stream(entries: DataFrame, horizon: str = "7 days") -> DataFrame:
    """First sighting of each feed entry (by link, else source and title) on a stream of entries.

    The identity is remembered in checkpointed state until ``horizon`` after
    its first sighting; the watermark on ``fetched_at`` uses the same delay.
    """
    horizon_ms = int(duration_seconds(horizon) * 1000)
    keyed = entries.withWatermark("fetched_at", horizon).withColumn("_id", entry_identity())
    return keyed.groupBy("_id").applyInPandasWithState(
        _first_entries(horizon_ms), ENTRY_SCHEMA, SEEN_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


STREAK_SCHEMA = "name STRING, labels_key STRING, timestamp TIMESTAMP"
STREAK_STATE = "failures INT, last_ts TIMESTAMP"


def _streaks(n: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        name, labels = key
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("timestamp", kind="stable")
        failures, last_ts = state.get if state.exists else (0, None)
        fired = []
        for ts, value in zip(pdf["timestamp"], pdf["value"]):
            if last_ts is not None and ts <= last_ts:
                continue
            failures = failures + 1 if value == 0 else 0
            if failures == n:
                fired.append(ts)
            last_ts = ts
        if last_ts is not None:
            state.update((int(failures), last_ts))
        if fired:
            yield pd.DataFrame({"name": name, "labels_key": labels, "timestamp": fired})
    return fn


def failure_streaks_stream(checks: DataFrame, n: int = 3) -> DataFrame:
    """Exactly the n-th consecutive failure of each health-check series, with the count in state."""
    from marketlens.operators.metrics import labels_key

    rows = checks.select("name", labels_key("labels").alias("labels_key"), "timestamp", "value")
    return rows.groupBy("name", "labels_key").applyInPandasWithState(
        _streaks(n), STREAK_SCHEMA, STREAK_STATE, "append", GroupStateTimeout.NoTimeout)


SUSTAINED_SCHEMA = "rule STRING, labels_key STRING, fired_at TIMESTAMP, severity STRING"
SUSTAINED_STATE = "run_start TIMESTAMP, fired BOOLEAN, last_ts TIMESTAMP"


def _sustained(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rule, labels = key
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("timestamp", kind="stable")
    run_start, fired, last_ts = state.get if state.exists else (None, False, None)
    out = []
    severity = pdf["severity"].iloc[0]
    for ts, ok, secs in zip(pdf["timestamp"], pdf["_ok"], pdf["for_seconds"]):
        if last_ts is not None and ts <= last_ts:
            continue
        if ok:
            if run_start is None:
                run_start, fired = ts, False
            if not fired and (ts - run_start).total_seconds() >= secs:
                out.append(ts)
                fired = True
        else:
            run_start, fired = None, False
        last_ts = ts
    if last_ts is not None:
        state.update((run_start, bool(fired), last_ts))
    if out:
        yield pd.DataFrame({"rule": rule, "labels_key": labels, "fired_at": out, "severity": severity})


def sustained_alerts_stream(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule conditions held for their duration, per series, with the open run kept in state.

    Samples must arrive in time order per series; a sample not newer than
    the last one seen is skipped.
    """
    from marketlens.operators.joins import broadcast_if_small
    from marketlens.operators.metrics import labels_key

    r = broadcast_if_small(rules.withColumnRenamed("metric", "name"))
    rows = metrics.join(r, "name").select(
        "rule", labels_key("labels").alias("labels_key"), "timestamp", "severity", "for_seconds",
        F.expr("""CASE op WHEN '==' THEN value = threshold WHEN '>' THEN value > threshold
                  WHEN '<' THEN value < threshold WHEN '>=' THEN value >= threshold
                  WHEN '<=' THEN value <= threshold WHEN '!=' THEN value != threshold ELSE false END""")
        .alias("_ok"))
    return rows.groupBy("rule", "labels_key").applyInPandasWithState(
        _sustained, SUSTAINED_SCHEMA, SUSTAINED_STATE, "append", GroupStateTimeout.NoTimeout)

from collections import defaultdict
from datetime import timedelta

import pytest

from marketlens.plans import metrics as Q


def _series(con, where="TRUE"):
    rows = con.execute(f"""SELECT name, labels, timestamp, max(value) FROM metric_samples WHERE {where}
                           GROUP BY ALL ORDER BY timestamp""").fetchall()
    out = defaultdict(list)
    for name, labels, ts, v in rows:
        key = ",".join(f"{k}={labels[k]}" for k in sorted(labels))
        out[(name, key)].append((ts, v))
    return out


def test_counter_rates_brute_force(spark, sf_dir, con):
    got = {(r.name, r.labels_key, r.timestamp.replace(tzinfo=None)): (r.increase, r.rate, r.irate)
           for r in Q.counter_rates(spark, sf_dir).collect()}
    expected = {}
    for (name, key), samples in _series(con, "name LIKE '%\\_total' ESCAPE '\\'").items():
        for i, (t, _) in enumerate(samples):
            win = [(ts, v) for ts, v in samples[: i + 1] if ts > t - timedelta(minutes=5)]
            if len(win) < 2:
                expected[(name, key, t.replace(tzinfo=None))] = (None, None, None)
                continue
            deltas = [b[1] - a[1] if b[1] >= a[1] else b[1] for a, b in zip(win, win[1:])]
            inc = sum(deltas)
            rate = inc / (win[-1][0] - win[0][0]).total_seconds()
            irate = deltas[-1] / (win[-1][0] - win[-2][0]).total_seconds()
            expected[(name, key, t.replace(tzinfo=None))] = (inc, rate, irate)
    assert set(got) == set(expected)
    for k, e in expected.items():
        for a, b in zip(got[k], e):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_failure_streaks_brute_force(spark, sf_dir, con):
    got = {(r.name, r.labels_key, r.timestamp.replace(tzinfo=None)) for r in Q.failure_streaks(spark, sf_dir).collect()}
    expected = set()
    for (name, key), samples in _series(con, "name IN ('up', 'producer_up')").items():
        n = 0
        for t, v in samples:
            n = n + 1 if v == 0 else 0
            if n == 3:
                expected.add((name, key, t.replace(tzinfo=None)))
    assert got == expected


def test_sustained_alerts_brute_force(spark, sf_dir, con):
    from marketlens.operators.metrics import ALERT_RULES

    got = {(r.rule, r.labels_key, r.fired_at.replace(tzinfo=None))
           for r in Q.sustained_metric_alerts(spark, sf_dir).collect()}
    expected = set()
    ops = {"==": lambda a, b: a == b, ">": lambda a, b: a > b}
    for rule, metric, op, th, secs, sev in ALERT_RULES:
        for (name, key), samples in _series(con, f"name = '{metric}'").items():
            start, fired = None, False
            for t, v in samples:
                if ops[op](v, th):
                    if start is None:
                        start, fired = t, False
                    if not fired and (t - start).total_seconds() >= secs:
                        expected.add((rule, key, t.replace(tzinfo=None)))
                        fired = True
                else:
                    start = None
    assert got == expected


def test_metric_grid_queries_run(spark, sf_dir):
    ratios = Q.metric_ratios(spark, sf_dir).collect()
    assert all(r.metric in ("free_disk_pct", "mem_used_pct") and r.value is not None for r in ratios)
    top = Q.metric_topk_by_label(spark, sf_dir).collect()
    assert top and max(r.rank for r in top) <= 3
    absent = Q.absent_series(spark, sf_dir)
    assert absent.count() > 0
    assert Q.metric_alert_job(spark, sf_dir).count() > 0


def test_topk_by_label_brute_force(spark, sf_dir, con):
    import math
    from datetime import timedelta

    got = {(r.t.replace(tzinfo=None), r.rank): (r.topic, r.lag) for r in Q.metric_topk_by_label(spark, sf_dir).collect()}
    rows = con.execute("""SELECT labels['topic'] AS topic, labels, timestamp, max(value) FROM metric_samples
                          WHERE name = 'consumer_lag' GROUP BY ALL ORDER BY timestamp""").fetchall()
    per = {}
    for topic, labels, ts, v in rows:
        per.setdefault((topic, tuple(sorted(labels.items()))), []).append((ts.replace(tzinfo=None), v))
    lag = {}
    for (topic, _), samples in per.items():
        for ts, v in samples:
            first = ts + timedelta(microseconds=-1)
            m = first.replace(second=0, microsecond=0) + timedelta(minutes=1)
            while m < ts + timedelta(minutes=5):
                if m >= ts:
                    cur = [(t, x) for t, x in samples if m - timedelta(minutes=5) < t <= m]
                    val = max(cur)[1]
                    lag[(m, topic)] = max(lag.get((m, topic), -math.inf), val)
                m += timedelta(minutes=1)
    expected = {}
    by_t = {}
    for (m, topic), v in lag.items():
        by_t.setdefault(m, []).append((-v, topic))
    for m, items in by_t.items():
        for rank, (nv, topic) in enumerate(sorted(items)[:3], start=1):
            expected[(m, rank)] = (topic, -nv)
    assert got == expected


@pytest.mark.parametrize("query,sql", [(Q.failure_streaks, Q.FAILURE_STREAKS_SQL),
                                       (Q.sustained_metric_alerts, Q.SUSTAINED_METRIC_ALERTS_SQL),
                                       (Q.counter_rates, Q.COUNTER_RATES_SQL),
                                       (Q.absent_series, Q.ABSENT_SERIES_SQL),
                                       (Q.metric_topk_by_label, Q.METRIC_TOPK_BY_LABEL_SQL)],
                         ids=["failure_streaks", "sustained", "counter_rates", "absent", "topk"])
def test_metric_queries_match_sql(spark, sf_dir, con, query, sql):
    from support import check_against_sql

    check_against_sql(query(spark, sf_dir), con, sql)

"""Activity periods and delivery delays against SQL, brute force and the same input as a stream."""

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.operators.activity import activity_periods, activity_stream
from marketlens.operators.delays import delivery_delays
from marketlens.operators.prices import distinct_canonical
from marketlens.plans import timeliness as T
from marketlens.streaming.sinks import file_sink, run_available
from support import check_against_sql

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_feed_activity_periods(spark, sf_dir, con):
    assert check_against_sql(T.feed_activity_periods(spark, sf_dir), con, T.FEED_ACTIVITY_PERIODS_SQL) > 100
    hours = [T.feed_activity_periods(spark, sf_dir, f"{h} hours").count() for h in (1, 6, 48)]
    assert hours == sorted(hours, reverse=True)


def test_a_silence_of_exactly_the_gap_continues_a_period(spark, tmp_path):
    minute = dt.timedelta(minutes=1)
    times = [START, START + 60 * minute, START + 120 * minute + dt.timedelta(microseconds=1), START + 121 * minute]
    ticks = spark.createDataFrame([("A", t) for t in times] + [("B", START)], "pair string, timestamp timestamp")
    found = [(r.pair, r.ticks, r.silent_seconds) for r in activity_periods(ticks).orderBy("pair", "started").collect()]
    assert found == [("A", 2, None), ("A", 2, 3600.000001), ("B", 1, None)]
    ticks.union(spark.createDataFrame([("end", START + dt.timedelta(days=9))], ticks.schema)).write.parquet(str(tmp_path / "in"))
    streamed = activity_stream(spark.readStream.schema(ticks.schema).parquet(str(tmp_path / "in")))
    run_available(file_sink(streamed, str(tmp_path / "out"), str(tmp_path / "cp"), "periods"))
    assert sorted((r.pair, r.ticks) for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [("A", 2), ("A", 2), ("B", 1)]


def test_activity_of_a_stream_equals_that_of_the_table(spark, sf_dir, tmp_path):
    ticks = distinct_canonical(spark.read.parquet(f"{sf_dir}/ticks.parquet"), ["seq", "timestamp", "pair"]).select("pair", "timestamp")
    ticks.union(spark.createDataFrame([("end", START + dt.timedelta(days=90))], ticks.schema)).write.parquet(str(tmp_path / "in"))
    streamed = activity_stream(spark.readStream.schema(ticks.schema).parquet(str(tmp_path / "in")))
    run_available(file_sink(streamed, str(tmp_path / "out"), str(tmp_path / "cp"), "activity"))
    rows = lambda df: sorted(map(str, df.select("pair", "started", "ended", "ticks").collect()))
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(activity_periods(ticks))


def told_delays(records):
    """Delays by topic and hour of arrival, read from the messages with Python's own JSON parser."""
    out = defaultdict(list)
    for r in {(r.topic, r.partition, r.offset): r for r in records}.values():
        try:
            message = json.loads(r.value or "")
            own = message["scraped_at" if r.topic == "rawarticle" else "timestamp"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(own, (int, float)):
            own = own / 1000 if r.topic == "rawalert" and "change" in message else own
            at = r.kafka_ts.astimezone(dt.timezone.utc)
            out[r.topic, at.replace(minute=0, second=0, microsecond=0)].append((at - dt.datetime.fromtimestamp(0, dt.timezone.utc)).total_seconds() - own)
    return out


def test_delivery_delay_percentiles(spark, sf_dir):
    hours = told_delays(spark.read.parquet(f"{sf_dir}/topic_records.parquet").collect())
    days = defaultdict(list)
    for (topic, hour), delays in hours.items():
        days[topic, hour.replace(hour=0)] += delays
    expected = {(t, p, s): d for p, held in (("hour", hours), ("day", days)) for (t, s), d in held.items()}
    found = {(r.topic, r.period, r.start.astimezone(dt.timezone.utc)): r for r in T.delivery_delay_percentiles(spark, sf_dir).collect()}
    assert set(found) == set(expected)
    for key, delays in expected.items():
        assert found[key].records == len(delays)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            d = found[key][name]
            assert min(abs(d - x) for x in delays) < 2e-6
            assert sum(x < d - 2e-6 for x in delays) <= (q + 0.01) * len(delays) and sum(x <= d + 2e-6 for x in delays) >= (q - 0.01) * len(delays)


def test_delays_of_odd_messages(spark):
    # Made-up records: text, missing and broken times, alerts in both units, a repeated record.
    values = [("rawticker", '{"timestamp": 1709251200.5}', 0.5), ("rawticker", '{"timestamp": "soon"}', None), ("rawticker", "{broken", None),
              ("rawticker", None, None), ("rawalert", '{"timestamp": 1709251200000, "change": null}', 1.0), ("rawalert", '{"timestamp": 1709251201}', 0.0),
              ("rawarticle", '{"timestamp": 1, "scraped_at": 1709251203}', -2.0)]
    rows = [(t, 0, k, v, START + dt.timedelta(seconds=1)) for k, (t, v, _) in enumerate(values)]
    records = spark.createDataFrame(rows + rows[:1], "topic string, partition int, offset long, value string, kafka_ts timestamp")
    assert sorted(r.delay for r in delivery_delays(records).collect()) == sorted(d for _, _, d in values if d is not None)

"""Delivery to clients that come and go: against SQL, over instalments with stops, and event by event."""

import datetime as dt

from marketlens.operators.routing import deliver_present, presence
from marketlens.plans import live
from marketlens.sources.tables import read_table
from support import check_against_sql

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_subscriber_delivery(spark, sf_dir, con):
    assert check_against_sql(live.subscriber_delivery(spark, sf_dir), con, live.SUBSCRIBER_DELIVERY_SQL) > 100


def test_instalments_deliver_the_same(spark, sf_dir, con, tmp_path):
    records, connections, work = read_table(spark, sf_dir, "topic_records"), read_table(spark, sf_dir, "channel_connections"), str(tmp_path / "work")
    times = ["2024-01-01", "2024-03-09 07:13:11", "2024-03-20 19:31:00", "2025-01-01"]
    for i, (start, end) in enumerate(zip(times, times[1:])):
        # Events of the last seconds arrive with the next instalment, some records are sent again.
        records.where(f"kafka_ts >= timestamp '{start}' - INTERVAL 1 HOUR AND kafka_ts < '{end}'").coalesce(1).write.mode("append").parquet(f"{tmp_path}/records")
        lag = "INTERVAL 20 SECONDS"
        connections.where(f"timestamp >= timestamp '{start}' - {lag} AND timestamp < timestamp '{end}' - {lag}").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/connections")
        live.run_subscriber_delivery(spark, f"{tmp_path}/records", f"{tmp_path}/connections", work, last=i == 2)
    found = spark.read.parquet(f"{work}/delivered").select("connection_id", "topic", "partition", "offset", "pos", "channel")
    check_against_sql(found, con, live.SUBSCRIBER_DELIVERY_SQL)


def test_who_is_present(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    events = [(1, 10, "connect"), (2, 20, "disconnect"), (3, 30, "connect"), (4, 40, "disconnect"), (5, 40, "connect"), (6, 50, "disconnect"), (6, 50, "disconnect")]
    rows = [(seq, at(m), 7, "Alert_all", event) for seq, m, event in events] + [(9, at(0), 8, "alert_all", "disconnect"), (10, at(45), 8, "alert_all", "connect")]
    present = presence(spark.createDataFrame(rows, "seq long, timestamp timestamp, connection_id long, channel string, event string"))
    messages = spark.createDataFrame([(m, "ALERT_ALL", at(m)) for m in range(0, 61, 5)], "sent int, channel string, kafka_ts timestamp")
    found = sorted((r.connection_id, r.sent) for r in deliver_present(messages, present).collect())
    assert found == [(7, m) for m in (10, 15, 30, 35, 40, 45)] + [(8, m) for m in (45, 50, 55, 60)]

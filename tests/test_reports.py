"""Reports, host metric rules, validation and live delivery."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.functions.timeutil import utc_iso
from marketlens.operators.cooldown import cool_down
from marketlens.plans import exchange, live
from marketlens.sources.messages import decode_alerts, encode_alerts, read_topic
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming.delivery import TOPICS, start_delivery
from marketlens.streaming.sinks import run_available


@pytest.mark.parametrize("cooldown,width", [("1 hour", "1 day"), ("3 hours", "1 hour"), ("7 minutes", "10 minutes"), ("0 hours", "1 day")])
def test_cool_down_matches_a_plain_loop(spark, cooldown, width):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "AB"[i % 7 == 0], start + dt.timedelta(minutes=i * i % 4001)) for i in range(600)]
    wait = dt.timedelta(hours=float(cooldown.split()[0])) if "hour" in cooldown else dt.timedelta(minutes=7)
    raised, last = [], {}
    for seq, pair, at in sorted(rows, key=lambda r: (r[2], r[0])):
        if pair not in last or at - last[pair] >= wait:
            raised.append(seq)
            last[pair] = at
    found = cool_down(spark.createDataFrame(rows, "seq long, pair string, timestamp timestamp"), cooldown, width)
    assert sorted(r.seq for r in found.collect()) == sorted(raised)


def test_published_alerts_read_back(spark):
    at = dt.datetime(2024, 3, 1, 1, 2, 3, 456789)
    alert = spark.createDataFrame([("XBT/USD", 5.5, -0.75, 0.5, at)],
                                  "pair string, last_price double, change_percent double, threshold double, timestamp timestamp")
    sent = encode_alerts(alert).select(F.lit("rawalert").alias("topic"), F.lit(0).alias("partition"), F.lit(1).alias("offset"), "value")
    read = decode_alerts(sent).first()
    assert (read.pair, read.last_price, read.change_percent, read.threshold) == ("XBT/USD", 5.5, -0.75, 0.5)
    assert read.timestamp == alert.first().timestamp and read.alert_type == "PRICE_DOWN"


def test_feed_alerts_are_complete(spark, sf_dir):
    sent = exchange.encode_feed_messages(exchange.feed_messages(read_table(spark, sf_dir, "market_frames")))
    alerts = [json.loads(r.value) for r in sent.where("topic = 'rawalert'").collect()]
    assert alerts and all(None not in (a["pair"], a["last"], a["change"], a["threshold"], a["timestamp"]) for a in alerts)


def test_delivery_goes_on_without_repeats(spark, sf_dir, tmp_path):
    records = read_table(spark, sf_dir, "topic_records")
    path, out = str(tmp_path / "records"), str(tmp_path / "delivered")
    for part in (records.where("offset < 300"), records.where("offset >= 200")):  # some records are sent again
        part.coalesce(1).write.mode("append").parquet(path)
        run_available(start_delivery(read_topic(spark, TOPICS, path=path), out, str(tmp_path / "checkpoint"), available_now=True))
    key = live.ROUTED_COLUMNS
    found, wanted = spark.read.parquet(out).select(key), live.live_routing_job(spark, sf_dir).select(key)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_payload_keeps_the_fields_as_sent(spark, tmp_path):
    # A made-up ticker, article and alert.
    rows = [("rawticker", 0, 1, '{"pair": "xbt/usd", "last": 1.5, "bid": null, "note": [" A "]}'),
            ("rawarticle", 0, 1, '{"title": " T ", "cryptocurrencies_mentioned": ["btc"], "sentiment": {"score": 0.5, "label": "neutral"}}'),
            ("rawalert", 0, 1, '{"pair": "XBT/USD", "value": 2}')]
    spark.createDataFrame(rows, "topic string, partition int, offset long, value string").select(
        "topic", "partition", "offset", F.lit(None).cast("string").alias("key"), "value",
        F.lit(None).cast("timestamp").alias("kafka_ts")).write.parquet(table_path(str(tmp_path), "topic_records"))
    sent = {r.topic: r for r in live.live_delivery_stream(spark, str(tmp_path)).collect()}
    assert json.loads(sent["rawticker"].payload) == {"pair": "BTC/USD", "last": 1.5, "bid": None, "note": [" A "]}
    assert json.loads(sent["rawarticle"].payload) == {"crypto_symbol": "btc", "sentiment_score": 0.5, "sentiment_label": "neutral",
                                                      "title": " T ", "website": None}
    assert json.loads(sent["rawalert"].payload) == {"pair": "XBT/USD", "value": 2}
    assert sent["rawarticle"].title == " T " and sent["rawticker"].last == 1.5 and sent["rawalert"].pair == "XBT/USD"


def test_iso_text_is_utc_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(timestamp_micros(1710037800000001), NULL)) AS t")
        assert [r[0] for r in times.select(utc_iso("t")).collect()] == ["2024-03-10T02:30:00.000001Z", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""Edge cases of thresholds, limits and parsing rules, on small rows built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.symbols import exchange_pair, standard_pair
from marketlens.functions.timeutil import time_range
from marketlens.operators import metrics as MT
from marketlens.operators import prices as P
from marketlens.operators import windows as W
from marketlens.sources import frames as FR
from marketlens.sources import messages as M
from marketlens.streaming.ingest import TICKER_RULES, checked_records

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=t), p, v) for s, t, p, v in rows],
        "seq long, timestamp timestamp, pair string, last double")


def test_price_change_examples(spark):
    df = _ticks(spark, [(1, 0, "XBT/USD", 97500.0), (2, 60, "XBT/USD", 99950.5),
                        (3, 0, "ETH/USD", 0.0), (4, 60, "ETH/USD", 10.0), (5, 120, "ETH/USD", 11.0)])
    got = {r.seq: r for r in P.price_change(df).collect()}
    assert got[1].change is None and got[2].pct_change == 2.51
    assert got[3].change is None and got[4].change is None and got[5].change == pytest.approx(10.0)


def test_alert_threshold_uses_unrounded_change(spark):
    df = _ticks(spark, [(1, 0, "A/USD", 200.0), (2, 1, "A/USD", 201.0),
                        (3, 0, "B/USD", 200.0), (4, 1, "B/USD", 200.999)])
    alerts = P.price_alerts(P.price_change(df)).collect()
    assert [(a.seq, a.alert_type) for a in alerts] == [(2, "price_spike")]


def test_price_change_across_slices_equals_plain_lag(spark):
    rows = [(i, i * 137, "XBT/USD" if i % 3 else "ETH/USD", 100.0 + (i * 7919) % 97) for i in range(1, 400)]
    rows += [(400, 137, "XBT/USD", 50.0), (400, 137, "XBT/USD", 50.0)]  # a redelivered tick
    df = _ticks(spark, rows)
    sliced = {r.seq: r.change for r in P.price_change(df, slice_width="10 minutes").collect()}
    d = df.distinct()
    prev = F.lag("last").over(Window.partitionBy("pair").orderBy("timestamp", "seq"))
    plain = {r.seq: r.c for r in d.select("seq", P.percent_change(F.col("last"), prev).alias("c")).collect()}
    assert sliced == plain


def test_pair_spellings(spark):
    df = spark.createDataFrame([("btc/usd",), ("ETH/BTC",), ("WBTC/USD",), (None,), (" xbt/eur ",)], "p string")
    got = [(r.e, r.s) for r in df.select(exchange_pair("p").alias("e"), standard_pair("p").alias("s")).collect()]
    assert got == [("XBT/USD", "BTC/USD"), ("ETH/XBT", "ETH/BTC"), ("WBTC/USD", "WBTC/USD"), (None, None),
                   ("XBT/EUR", "BTC/EUR")]


def test_time_range_bounds(spark):
    df = _ticks(spark, [(1, 0, "A", 1.0), (2, 3600, "A", 1.0), (3, 7200, "A", 1.0)])
    start, end = T0, T0 + dt.timedelta(seconds=3600)
    assert [r.seq for r in time_range(df, start=start, end=end, now=T0).orderBy("seq").collect()] == [1, 2]
    now = T0 + dt.timedelta(hours=25)
    assert sorted(r.seq for r in time_range(df, "2y", now=now).collect()) == [2, 3]


def test_frames_heartbeat_and_trade_order(spark):
    frames = spark.createDataFrame([
        (1, T0, '{"event": "heartbeat"}'),
        (2, T0, '[8, [["100.5", "0.2", "1704067200.25", "b", "l", ""], ["100.4", "", "1704067200.5", "s", "m", ""]], "trade", "XBT/USD"]'),
        (3, T0, '[7, {"a": ["101.0"], "b": ["100.0"], "c": ["x"], "v": ["10"]}, "ticker", "XBT/USD"]'),
        (4, T0, '[1, 2, 3'),
    ], "seq long, received_at timestamp, value string")
    c = FR.classify_frames(frames)
    assert sorted(r.seq for r in c.collect()) == [2, 3]
    trades = FR.trade_frames(c).orderBy("pos").collect()
    assert [(t.pos, t.price, t.volume, t.side) for t in trades] == [(0, 100.5, 0.2, "b"), (1, 100.4, None, "s")]
    assert trades[0].timestamp == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)
    tick = FR.ticker_frames(c).first()
    assert (tick.last, tick.bid, tick.ask, tick.volume_24h) == (None, 100.0, 101.0, None)


def test_alert_shapes_and_rejects(spark):
    recs = spark.createDataFrame([
        ("rawalert", 0, 1, '{"pair": "XBT/USD", "last": 102.0, "change": 0, "threshold": 0.5, "timestamp": 1704067260000}'),
        ("rawalert", 0, 2, '{"pair": "XBT/USD", "type": "price_spike", "value": 2.0, "timestamp": 1704067260.5}'),
        ("rawticker", 0, 3, '{"pair": "XBT/USD", "last": null, "timestamp": 1.0}'),
        ("rawticker", 0, 4, '{"pair": "ABCDEFGHIJKLMNOPQRSTU", "last": 1.0, "timestamp": 1.0}'),
        ("rawticker", 0, 5, '{"pair": "XBT/USD", "last": 1.0'),
    ], "topic string, partition int, offset long, value string")
    a = M.decode_alerts(recs.where("topic = 'rawalert'")).orderBy("offset").collect()
    assert a[0].alert_type == "PRICE_DOWN" and a[0].timestamp == dt.datetime(2024, 1, 1, 0, 1)
    assert a[1].change_percent == 2.0 and a[1].threshold is None
    assert a[1].timestamp == dt.datetime(2024, 1, 1, 0, 1, 0, 500000)
    checked = {r.offset: r.reasons for r in checked_records(recs, "rawticker").collect()}
    assert checked == {3: ["last null"], 4: ["pair too long"], 5: ["not a json object"]}
    assert TICKER_RULES


def test_single_tick_window_has_no_band(spark):
    df = _ticks(spark, [(1, 10, "XBT/USD", 5.0)])
    rows = W.moving_average_forecast(W.price_windows(df)).collect()
    assert len(rows) == 6 and all(r.confidence_interval_low is None for r in rows)
    assert {r.crypto_symbol for r in rows} == {"BTC"}


def test_trade_flow_without_sells(spark):
    df = spark.createDataFrame([("XBT/USD", 1.0, 2.0, "B"), ("XBT/USD", 3.0, 4.0, "b")],
                               "pair string, price double, volume double, side string")
    r = P.trade_flow(df).first()
    assert (r.buys, r.sells, r.buy_sell_ratio, r.price_impact) == (2, 0, None, 2.0)


def _metric(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=15 * i), n, {"job": "x"}, float(v)) for i, (n, v) in enumerate(rows)],
        "timestamp timestamp, name string, labels map<string,string>, value double")


def test_counter_reset_and_failure_streaks(spark):
    c = MT.counter_rates(_metric(spark, [("m_total", 10), ("m_total", 15), ("m_total", 3)]))
    last = c.orderBy(F.col("timestamp").desc()).first()
    assert last.increase == 8.0 and last.rate == pytest.approx(8 / 30) and last.irate == pytest.approx(3 / 15)
    checks = [("up", v) for v in (0, 0, 0, 0, 1, 0, 0, 0)]
    fired = MT.failure_streaks(_metric(spark, checks)).orderBy("timestamp").collect()
    assert [int((f.timestamp.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 15) for f in fired] == [2, 7]


def test_dominant_label_ties_go_to_lowest(spark):
    df = spark.createDataFrame([("positive",), ("negative",), ("positive",), ("negative",)], "l string")
    assert df.agg(F.mode("l", deterministic=True)).first()[0] == "negative"


def test_newest_skips_many_copies(spark):
    from marketlens.operators.history import newest

    rows = [(s, T0 + dt.timedelta(seconds=s), "XBT/USD", float(s)) for s in range(1, 6) for _ in range(200)]
    df = spark.createDataFrame(rows, "seq long, timestamp timestamp, pair string, last double")
    got = [(r.rank, r.seq) for r in newest(df, 3).orderBy("rank").collect()]
    assert got == [(1, 5), (2, 4), (3, 3)]
    assert [r.seq for r in newest(df, 10).orderBy("rank").collect()] == [5, 4, 3, 2, 1]


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    from marketlens.plans import history as H
    from marketlens.plans import market as MK
    from marketlens.plans import news as N

    def run():
        return (sorted(MK.hourly_candles(spark, sf_dir).select("bucket", "pair", "open").collect()),
                sorted(N.approx_keyword_reach(spark, sf_dir).collect()),
                H.history_export(spark, sf_dir).first().body)

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_newest_counts_rows_with_nulls(spark):
    from marketlens.operators.history import newest

    rows = [(s, T0 + dt.timedelta(seconds=s), "XBT/USD", None) for s in range(1, 300)]
    df = spark.createDataFrame(rows, "seq long, timestamp timestamp, pair string, last double")
    assert [r.seq for r in newest(df, 3).orderBy("rank").collect()] == [299, 298, 297]

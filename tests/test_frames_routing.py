import json

import pytest

from marketlens.plans import exchange as X
from marketlens.plans import live as L
from support import check_against_sql

CASES = [
    (X.frame_classify, X.FRAME_CLASSIFY_SQL),
    (X.ticker_frame_decode, X.TICKER_FRAME_DECODE_SQL),
    (X.trade_frame_decode, X.TRADE_FRAME_DECODE_SQL),
    (L.live_routing_job, L.LIVE_ROUTING_JOB_SQL),
    (X.exchange_feed_job, X.EXCHANGE_FEED_JOB_SQL),
    (L.market_channel_routing, L.MARKET_CHANNEL_ROUTING_SQL),
    (L.sentiment_channel_routing, L.SENTIMENT_CHANNEL_ROUTING_SQL),
    (L.alert_channel_routing, L.ALERT_CHANNEL_ROUTING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf_dir, con, query, sql):
    check_against_sql(query(spark, sf_dir), con, sql)


def _num(x):
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def test_frame_decoders_match_python(spark, sf_dir, con):
    frames = con.execute("SELECT seq, received_at, value FROM market_frames").fetchall()
    tick_expected, trade_expected = {}, {}
    for seq, received_at, value in frames:
        try:
            items = json.loads(value)
        except ValueError:
            continue
        if not isinstance(items, list) or len(items) < 4:
            continue
        kind, pair = items[-2], items[-1]
        if kind == "ticker":
            p = items[1]

            def first(k, i):
                v = p.get(k) if isinstance(p, dict) else None
                return _num(v[i]) if isinstance(v, list) and len(v) > i else None
            tick_expected[seq] = (pair, first("c", 0), first("b", 0), first("a", 0), first("v", 1))
        elif kind == "trade":
            for pos, t in enumerate(items[1]):
                trade_expected[(seq, pos)] = (pair, _num(t[0]), _num(t[1]), t[3])
    got = {r.seq: (r.pair, r.last, r.bid, r.ask, r.volume_24h)
           for r in X.ticker_frame_decode(spark, sf_dir).collect()}
    assert got == tick_expected
    got = {(r.seq, r.pos): (r.pair, r.price, r.volume, r.side)
           for r in X.trade_frame_decode(spark, sf_dir).collect()}
    assert got == trade_expected


def test_exchange_feed_alerts_follow_ticker_changes(spark, sf_dir):
    rows = X.exchange_feed_job(spark, sf_dir).collect()
    tickers = sorted((r for r in rows if r.topic == "rawticker"), key=lambda r: r.seq)
    last = {}
    expected_alerts = set()
    for r in tickers:
        prev = last.get(r.pair)
        ch = None if prev in (None, 0) else (r.last - prev) / prev * 100
        if ch is None:
            assert r.pct_change is None
        else:
            assert r.pct_change == pytest.approx(round(ch, 2), abs=0.0051)
            if abs(ch) >= 0.5:
                expected_alerts.add(r.seq)
        last[r.pair] = r.last
    assert {r.seq for r in rows if r.topic == "rawalert"} == expected_alerts

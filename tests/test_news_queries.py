import math
import re
from marketlens.plans import history as H
from marketlens.plans import news as N
from support import check_against_sql


def test_keyword_tagging_matches_sql(spark, sf_dir, con):
    check_against_sql(N.keyword_tagging(spark, sf_dir), con, N.KEYWORD_TAGGING_SQL)


def test_lexicon_sentiment_matches_sql(spark, sf_dir, con):
    check_against_sql(N.lexicon_sentiment(spark, sf_dir), con, N.LEXICON_SENTIMENT_SQL)


def test_price_sliding_windows_matches_sql(spark, sf_dir, con):
    check_against_sql(N.price_sliding_windows(spark, sf_dir), con, N.PRICE_SLIDING_WINDOWS_SQL,
                      rel=1e-7, abs_tol=1e-7)


def test_each_tick_in_six_windows(spark, sf_dir, con):
    total = N.price_sliding_windows(spark, sf_dir).agg({"ticks": "sum"}).collect()[0][0]
    distinct = con.execute("SELECT count(DISTINCT seq) FROM ticks").fetchone()[0]
    assert total == 6 * distinct


def test_history_export_envelope(spark, sf_dir):
    import json

    row = H.history_export(spark, sf_dir).collect()
    assert len(row) == 1
    body = json.loads(row[0].body)
    ranked = H.ticker_history(spark, sf_dir).orderBy("rank").collect()
    assert row[0].key == "BTC/USD" and body["key"] == "BTC/USD"
    assert body["count"] == row[0]["count"] == len(ranked) == len(body["data"])
    for item, r in zip(body["data"], ranked):
        assert item["pair"] == r.pair and item["last"] == r.last
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z", item["timestamp"])
        assert set(item) == {"timestamp", "pair", "last", "bid", "ask", "volume_24h"}

import pytest

from marketlens.plans import market as M
from support import check_against_sql

CASES = [
    (M.hourly_candles, M.HOURLY_CANDLES_SQL),
    (M.tick_price_change, M.TICK_PRICE_CHANGE_SQL),
    (M.price_move_alerts, M.PRICE_MOVE_ALERTS_SQL),
    (M.spread_liquidity, M.SPREAD_LIQUIDITY_SQL),
    (M.trade_flow, M.TRADE_FLOW_SQL),
    (M.price_buckets, M.PRICE_BUCKETS_SQL),
    (M.latest_prices, M.LATEST_PRICES_SQL),
    (M.tick_rate_minutely, M.TICK_RATE_MINUTELY_SQL),
    (M.flexible_candles, M.FLEXIBLE_CANDLES_SQL),
    (M.active_pair_filter, M.ACTIVE_PAIR_FILTER_SQL),
    (M.pair_spelling, M.PAIR_SPELLING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_market_query_matches_sql(spark, sf_dir, con, query, sql):
    n = check_against_sql(query(spark, sf_dir), con, sql)
    assert n > 0


def test_pair_spelling(spark, sf_dir):
    rows = {r.pair: r for r in M.pair_spelling(spark, sf_dir).collect()}
    for pair, r in rows.items():
        assert r.exchange_pair == r.exchange_pair.upper()
        assert "BTC" not in r.exchange_pair.split("/")
        assert "XBT" not in r.standard_pair.split("/")
    if "WBTC/USD" in rows:
        assert rows["WBTC/USD"].exchange_pair == "WBTC/USD"

import pytest

from marketlens.plans import catalog as K
from marketlens.plans import history as H
from marketlens.plans import news as N
from support import check_against_sql

CASES = [
    (H.ticks_in_period, H.TICKS_IN_PERIOD_SQL),
    (H.ticker_history, H.TICKER_HISTORY_SQL),
    (H.trade_history, H.TRADE_HISTORY_SQL),
    (H.alert_history, H.ALERT_HISTORY_SQL),
    (H.sentiment_history, H.SENTIMENT_HISTORY_SQL),
    (H.prediction_history, H.PREDICTION_HISTORY_SQL),
    (H.article_history, H.ARTICLE_HISTORY_SQL),
    (H.latest_asset_quote, H.LATEST_ASSET_QUOTE_SQL),
    (H.forecast_error, H.FORECAST_ERROR_SQL),
    (H.recent_alerts, H.RECENT_ALERTS_SQL),
    (H.article_search, H.ARTICLE_SEARCH_SQL),
    (K.asset_catalog, K.ASSET_CATALOG_SQL),
    (K.trading_pair_stats, K.TRADING_PAIR_STATS_SQL),
    (K.catalog_summary, K.CATALOG_SUMMARY_SQL),
    (K.table_row_counts, K.TABLE_ROW_COUNTS_SQL),
    (K.alert_severity, K.ALERT_SEVERITY_SQL),
    (K.asset_resolution, K.ASSET_RESOLUTION_SQL),
    (N.article_validation, N.ARTICLE_VALIDATION_SQL),
    (N.article_rate_hourly, N.ARTICLE_RATE_HOURLY_SQL),
    (N.article_mention_rows, N.ARTICLE_MENTION_ROWS_SQL),
    (N.sentiment_tumbling_windows, N.SENTIMENT_TUMBLING_WINDOWS_SQL),
    (N.sentiment_hourly_rollup, N.SENTIMENT_HOURLY_ROLLUP_SQL),
    (N.sentiment_trend, N.SENTIMENT_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf_dir, con, query, sql):
    check_against_sql(query(spark, sf_dir), con, sql)

import math

import numpy as np
import pytest

from marketlens.operators.indicators import ema, rsi
from marketlens.plans import analytics as A
from marketlens.plans.market import HOURLY_CANDLES_SQL
from support import check_against_sql


def test_bands_match_sql(spark, sf_dir, con):
    check_against_sql(A.candle_indicator_bands(spark, sf_dir), con, A.CANDLE_INDICATOR_BANDS_SQL,
                      rel=1e-7, abs_tol=1e-7)


def test_backtest_matches_sql(spark, sf_dir, con):
    check_against_sql(A.forecast_backtest(spark, sf_dir), con, A.FORECAST_BACKTEST_SQL)


def test_ema_and_rsi_edge_cases():
    assert list(ema(np.array([1.0, 2.0, 3.0]), 1)) == [1.0, 2.0, 3.0]
    r = rsi(np.array([float(x) for x in range(1, 17)]), 14)
    assert all(math.isnan(v) for v in r[:14]) and r[14] == 100.0 and r[15] == 100.0


def _candles(con):
    rows = con.execute(f"SELECT pair, bucket, close FROM ({HOURLY_CANDLES_SQL}) ORDER BY pair, bucket").fetchall()
    by = {}
    for pair, bucket, close in rows:
        by.setdefault(pair, []).append((bucket.replace(tzinfo=None), close))
    return by


def test_momentum_matches_recursion(spark, sf_dir, con):
    got = {(r.pair, r.bucket): r for r in A.momentum_indicators(spark, sf_dir).collect()}
    for pair, rows in _candles(con).items():
        e12 = e26 = sig = None
        gains, losses, ag, al = [], [], None, None
        for i, (b, c) in enumerate(rows):
            e12 = c if e12 is None else 2 / 13 * c + 11 / 13 * e12
            e26 = c if e26 is None else 2 / 27 * c + 25 / 27 * e26
            macd = e12 - e26
            sig = macd if sig is None else 0.2 * macd + 0.8 * sig
            if i > 0:
                d = c - rows[i - 1][1]
                gains.append(max(d, 0.0))
                losses.append(max(-d, 0.0))
            r = got[(pair, b)]
            assert r.ema_12 == pytest.approx(e12, rel=1e-9) and r.signal == pytest.approx(sig, rel=1e-9, abs=1e-9)
            if i < 14:
                assert r.rsi_14 is None or math.isnan(r.rsi_14)
            else:
                if i == 14:
                    ag, al = sum(gains) / 14, sum(losses) / 14
                else:
                    ag, al = (ag * 13 + gains[-1]) / 14, (al * 13 + losses[-1]) / 14
                exp = 100.0 if al == 0 else 100 - 100 / (1 + ag / al)
                assert r.rsi_14 == pytest.approx(exp, rel=1e-9)


def test_ar_forecast_matches_lstsq(spark, sf_dir, con):
    got = {r.pair: r for r in A.ar_price_forecast(spark, sf_dir).collect()}
    expected = {}
    for pair, rows in _candles(con).items():
        rows = [(b, c) for b, c in rows if c > 0]
        if len(rows) < 50:
            continue
        y = np.log([c for _, c in rows])
        X = np.column_stack([np.ones(len(y) - 3), y[2:-1], y[1:-2], y[:-3]])
        coef = np.linalg.lstsq(X, y[3:], rcond=None)[0]
        expected[pair] = math.exp(coef[0] + coef[1] * y[-1] + coef[2] * y[-2] + coef[3] * y[-3])
    assert set(got) == set(expected)
    for pair, p in expected.items():
        assert got[pair].predicted_close == pytest.approx(p, rel=1e-9)

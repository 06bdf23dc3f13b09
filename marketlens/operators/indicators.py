"""Indicators and models on candles: EMA, MACD, RSI and an autoregressive forecast.

Recursive indicators (EMA, Wilder's RSI) and the least-squares fit run per
pair with ``applyInPandas``. A pair's group holds one row per candle, so its
size grows with the length of history (about 8,800 hourly candles a year),
not with the number of ticks.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOMENTUM_SCHEMA = ("bucket TIMESTAMP, pair STRING, ema_12 DOUBLE, ema_26 DOUBLE, macd DOUBLE, "
                   "signal DOUBLE, rsi_14 DOUBLE")
STRATEGY_SCHEMA = "pair STRING, candles BIGINT, buys BIGINT, growth DOUBLE, hold_growth DOUBLE, lowest_of_peak DOUBLE"
AR_SCHEMA = ("pair STRING, next_bucket TIMESTAMP, predicted_close DOUBLE, c DOUBLE, a1 DOUBLE, "
             "a2 DOUBLE, a3 DOUBLE")


def ema(values: np.ndarray, n: int) -> np.ndarray:
    """EMA seeded with the first value: e = a * x + (1 - a) * e_prev, a = 2 / (n + 1)."""
    a = 2.0 / (n + 1)
    out = np.empty(len(values))
    e = None
    for i, x in enumerate(values):
        e = x if e is None else a * x + (1 - a) * e
        out[i] = e
    return out


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder's RSI: NULL for the first n candles, then smoothed average gain over loss."""
    out = np.full(len(close), np.nan)
    if len(close) <= n:
        return out
    d = np.diff(close)
    gains, losses = np.maximum(d, 0.0), np.maximum(-d, 0.0)
    avg_gain, avg_loss = gains[:n].mean(), losses[:n].mean()
    for i in range(n, len(close)):
        if i > n:
            avg_gain = (avg_gain * (n - 1) + gains[i - 1]) / n
            avg_loss = (avg_loss * (n - 1) + losses[i - 1]) / n
        out[i] = 100.0 if avg_loss == 0 else 100.0 - 100.0 / (1.0 + avg_gain / avg_loss)
    return out


def _momentum(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bucket")
    close = pdf["close"].to_numpy(dtype=float)
    e12, e26 = ema(close, 12), ema(close, 26)
    macd = e12 - e26
    return pd.DataFrame({"bucket": pdf["bucket"].to_numpy(), "pair": pdf["pair"].to_numpy(),
                         "ema_12": e12, "ema_26": e26, "macd": macd, "signal": ema(macd, 9),
                         "rsi_14": rsi(close, 14)})


def momentum(candles: DataFrame) -> DataFrame:
    """EMA 12 and 26, MACD with its 9-period signal, and RSI 14 of hourly closes per pair."""
    return (candles.select("bucket", "pair", "close")
            .groupBy("pair").applyInPandas(_momentum, MOMENTUM_SCHEMA))


def _follow_macd(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bucket")
    close = pdf["close"].to_numpy(dtype=float)
    macd = ema(close, 12) - ema(close, 26)
    # The tolerance keeps rounding errors of a flat price from counting as a signal.
    held = (macd - ema(macd, 9) > close / 1e9)[:-1]
    equity = np.concatenate([[1.0], np.cumprod(np.where(held, close[1:] / close[:-1], 1.0))])
    buys = np.count_nonzero(held & ~np.concatenate([[False], held[:-1]])[:len(held)])
    return pd.DataFrame([{"pair": pdf["pair"].iloc[0], "candles": len(close), "buys": buys, "growth": equity[-1],
                          "hold_growth": close[-1] / close[0], "lowest_of_peak": (equity / np.maximum.accumulate(equity)).min()}])


def macd_strategy(candles: DataFrame) -> DataFrame:
    """What following the MACD would have earned on each pair, beside holding it throughout.

    The asset is held from a candle to the next one while the MACD is above its
    signal line, otherwise cash; there are no fees. ``growth`` and
    ``hold_growth`` are final over initial worth, ``buys`` counts the entries
    and ``lowest_of_peak`` is the worst fall from an earlier high. Candles
    without a positive close are left out, gaps are ignored.
    """
    rows = candles.where(F.col("close") > 0).select("bucket", "pair", "close")
    return rows.groupBy("pair").applyInPandas(_follow_macd, STRATEGY_SCHEMA)


def _fit_ar3(pdf: pd.DataFrame, min_candles: int) -> pd.DataFrame:
    pdf = pdf.sort_values("bucket")
    pair = pdf["pair"].iloc[0]
    last_bucket = pd.Timestamp(pdf["bucket"].iloc[-1])
    empty = pd.DataFrame(columns=["pair", "next_bucket", "predicted_close", "c", "a1", "a2", "a3"])
    if len(pdf) < min_candles:
        return empty
    y = np.log(pdf["close"].to_numpy(dtype=float))
    target = y[3:]
    design = np.column_stack([np.ones(len(target)), y[2:-1], y[1:-2], y[:-3]])
    coef, _, rank, _ = np.linalg.lstsq(design, target, rcond=None)
    row = {"pair": pair, "next_bucket": last_bucket + timedelta(hours=1)}
    if rank < design.shape[1]:
        row.update(predicted_close=None, c=None, a1=None, a2=None, a3=None)
    else:
        c, a1, a2, a3 = (float(v) for v in coef)
        row.update(predicted_close=float(np.exp(c + a1 * y[-1] + a2 * y[-2] + a3 * y[-3])),
                   c=c, a1=a1, a2=a2, a3=a3)
    return pd.DataFrame([row])


def ar3_forecast(candles: DataFrame, min_candles: int = 50) -> DataFrame:
    """Per pair: OLS fit of ln(close) on its three previous values and the next hour's forecast.

    Candles with a non-positive close are left out; pairs with fewer than
    ``min_candles`` candles give no row; a rank-deficient fit gives NULLs.
    """
    rows = candles.where(F.col("close") > 0).select("bucket", "pair", "close")
    return rows.groupBy("pair").applyInPandas(lambda pdf: _fit_ar3(pdf, min_candles), AR_SCHEMA)

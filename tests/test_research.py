"""Correlations, prices after news, assets named in texts and the MACD strategy."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators.indicators import macd_strategy
from marketlens.operators.learned import fit_price_model, forecast_closes, price_patterns
from marketlens.operators.mentions import asset_terms, named_assets
from marketlens.plans import analytics, news
from marketlens.plans.market import hourly_candles
from support import data_dir

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def test_terms_stand_alone_in_texts(spark):
    symbols = spark.createDataFrame(
        [("ETH/USD", "Ether  Coin", True), ("XBT/USD", None, True), ("A.B/USD", "$a+b", True), ("EUR/USD", "€", True), ("SOL/USD", "Solana", False)],
        "symbol string, name string, is_active boolean")
    texts = ["ETH-based method", "method", "ether\n coin", "ethercoin", "btc", "xbt", "1BTC", "a.b, a+b", "x$a+b", "($A+B)", "axb", "5 € a day", "€", "5€", "solana", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {(r.id, r.asset) for r in named_assets(rows, asset_terms(symbols)).collect()}
    assert found == {(0, "ETH"), (2, "ETH"), (4, "BTC"), (7, "A.B"), (9, "A.B"), (11, "EUR"), (12, "EUR")}


def followed(closes):
    """The strategy step by step, with each average kept as a plain number."""
    fast = slow = closes[0]
    signal, worth, peak, lowest, buys, held = 0.0, 1.0, 1.0, 1.0, 0, False
    for now, then in zip(closes, closes[1:]):
        fast, slow = fast + (now - fast) * 2 / 13, slow + (now - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        hold = fast - slow - signal > now / 1e9
        buys += hold and not held
        worth, held = worth * then / now if hold else worth, hold
        peak = max(peak, worth)
        lowest = min(lowest, worth / peak)
    return len(closes), buys, worth, closes[-1] / closes[0], lowest


def test_strategy_matches_a_plain_loop(spark, sf_dir):
    candles = hourly_candles(spark, sf_dir)
    closes = {}
    for r in candles.where("close > 0").orderBy("bucket").collect():
        closes.setdefault(r.pair, []).append(r.close)
    found = {r.pair: tuple(r)[1:] for r in analytics.strategy_backtest(spark, sf_dir).collect()}
    assert set(found) == set(closes) and any(row[1] for row in found.values())
    for pair, row in found.items():
        assert row == pytest.approx(followed(closes[pair]), rel=1e-9)
    scaled = {r.pair: tuple(r)[1:] for r in macd_strategy(candles.withColumn("close", F.col("close") * 7)).collect()}
    assert all(scaled[p] == pytest.approx(row, rel=1e-9) for p, row in found.items())


def test_learned_forecast_beats_no_change(spark, tmp_path):
    sf_dir, out = data_dir("0.1"), str(tmp_path / "model")
    split = dt.datetime(2024, 3, 24, tzinfo=dt.timezone.utc)
    rows = analytics.learned_price_forecast(spark, sf_dir, out_dir=out)
    closes = {(r.pair, r.at): r.close for r in hourly_candles(spark, sf_dir).where("close > 0").selectExpr("pair", "unix_seconds(bucket) AS at", "close").collect()}
    found = {(r.pair, r.at): r for r in rows.selectExpr("*", "unix_seconds(bucket) AS at").collect()}
    assert set(found) == {(p, t) for p, t in closes if t >= split.timestamp() and (p, t + 3600) in closes}
    assert all(r.predicted_close > 0 and r.actual_close == closes[p, t + 3600] for (p, t), r in found.items())
    error = sum(abs(r.predicted_close / r.actual_close - 1) for r in found.values()) / len(found)
    still = sum(abs(closes[k] / r.actual_close - 1) for k, r in found.items()) / len(found)
    told = spark.read.parquet(f"{out}/accuracy").first()
    assert error < 0.65 * still and tuple(told) == pytest.approx((len(found), error, still))


def test_forecasts_know_nothing_of_later_prices(spark):
    candles = spark.createDataFrame([("A", START + k * HOUR, 1.0 + k % 3) for k in range(40) if k != 30] + [("B", START + 35 * HOUR, 5.0), ("B", START + 36 * HOUR, 5.0)],
                                    "pair string, bucket timestamp, close double")
    patterns, cut = price_patterns(candles), START + 20 * HOUR
    model = fit_price_model(patterns, cut)
    assert model.coefficients == fit_price_model(price_patterns(candles.where(F.col("bucket") < F.lit(cut))), cut).coefficients
    rows = lambda p: {(r.pair, r.bucket): r.predicted_close for r in forecast_closes(p, model).collect()}
    whole, part = rows(patterns), rows(price_patterns(candles.where(F.col("bucket") < F.lit(START + 25 * HOUR))))
    assert part == {k: whole[k] for k in part}
    assert [v for (pair, _), v in whole.items() if pair == "B"] == [5.0, 5.0]
    nothing = fit_price_model(patterns, START)  # nothing to learn from: no change is expected
    assert all(r.predicted_close == r.close for r in forecast_closes(patterns, nothing).collect())

"""Analytics on candles and forecasts: indicator bands, momentum, AR forecast, backtest."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.symbols import exchange_pair, strip_blanks
from marketlens.functions.timeutil import ts_lit
from marketlens.operators import candles as C
from marketlens.operators import indicators as IND
from marketlens.operators.asof import backtest
from marketlens.operators.learned import fit_price_model, forecast_accuracy, forecast_closes, price_patterns
from marketlens.plans.market import HOURLY_CANDLES_SQL, hourly_candles
from marketlens.session import run_dir
from marketlens.sources.tables import read_distinct, read_table


def candle_indicator_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-candle simple moving average of hourly closes with Bollinger bands at two deviations."""
    return C.bollinger(hourly_candles(spark, base_dir), 20, 2.0)


CANDLE_INDICATOR_BANDS_SQL = f"""
WITH c AS ({HOURLY_CANDLES_SQL}),
w AS (SELECT bucket, pair, close,
             count(*) OVER win AS n, avg(close) OVER win AS m, stddev_pop(close) OVER win AS sd
      FROM c WINDOW win AS (PARTITION BY pair ORDER BY bucket ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT bucket, pair, close,
       CASE WHEN n = 20 THEN m END AS sma_20,
       CASE WHEN n = 20 THEN m + 2 * sd END AS band_upper,
       CASE WHEN n = 20 THEN m - 2 * sd END AS band_lower
FROM w
"""


def momentum_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """EMA 12/26, MACD with signal, and RSI 14 of hourly closes per pair."""
    return IND.momentum(hourly_candles(spark, base_dir))


def strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A MACD trading strategy on each pair's price history, compared with holding the asset."""
    return IND.macd_strategy(hourly_candles(spark, base_dir))


def ar_price_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """AR(3) fit of log hourly closes per pair and the next hour's forecast.

    The fitted coefficients are stored with the fit time under ``out_dir``
    (a new folder under the shared folder by default) and read back.
    """
    fits = IND.ar3_forecast(hourly_candles(spark, base_dir))
    out = out_dir or f"{run_dir(spark, 'ar-fits')}/ar3_coefficients"
    fits.withColumn("fit_time", F.current_timestamp()).write.mode("append").parquet(out)
    return spark.read.parquet(out).select("pair", "next_bucket", "predicted_close", "c", "a1", "a2", "a3")


def learned_price_forecast(spark: SparkSession, base_dir: str, split: str = "2024-03-24 00:00", out_dir: str | None = None) -> DataFrame:
    """Each pair's next hourly close from ``split`` on, by a model learned from all pairs before it.

    The model is stored under ``out_dir`` (a new folder under the shared folder
    by default) and forecasts are made with the stored one; their mean error
    beside that of assuming no change goes to ``accuracy`` there.
    """
    out = out_dir or run_dir(spark, "price-model")
    price_patterns(hourly_candles(spark, base_dir)).write.parquet(f"{out}/patterns")
    patterns = spark.read.parquet(f"{out}/patterns")
    fit_price_model(patterns, split).save(f"{out}/model")
    later = patterns.where((F.col("bucket") >= ts_lit(split)) & F.col("actual_close").isNotNull())
    forecasts = forecast_closes(later, LinearRegressionModel.load(f"{out}/model"))
    forecast_accuracy(forecasts).write.parquet(f"{out}/accuracy")
    return forecasts.select("pair", "bucket", "predicted_close", "actual_close")


FORECAST_COLUMNS = ["seq", "timestamp", "crypto_symbol", "predicted_price", "confidence_interval_low",
                    "confidence_interval_high"]


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each forecast's real outcome from the latest tick at or before it, with error and band hit."""
    forecasts = read_distinct(spark, base_dir, "forecasts", FORECAST_COLUMNS)
    forecasts = forecasts.withColumn(
        "pair", exchange_pair(F.concat(F.upper(strip_blanks("crypto_symbol")), F.lit("/USD"))))
    # A repeated tick cannot change the latest price, so ticks need no de-duplication.
    ticks = read_table(spark, base_dir, "ticks").select("seq", "timestamp", exchange_pair("pair").alias("pair"), "last")
    return backtest(forecasts, ticks)


FORECAST_BACKTEST_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) *, array_to_string(list_transform(string_split(upper(trim(crypto_symbol))
             || '/USD', '/'), lambda t: CASE WHEN t = 'BTC' THEN 'XBT' ELSE t END), '/') AS pair FROM forecasts),
t AS (SELECT DISTINCT ON (seq) seq, timestamp, last, array_to_string(list_transform(string_split(upper(trim(pair)),
             '/'), lambda x: CASE WHEN x = 'BTC' THEN 'XBT' ELSE x END), '/') AS pair FROM ticks),
o AS (SELECT f.seq, f.pair, f.predicted_price, f.confidence_interval_low AS lo, f.confidence_interval_high AS hi,
             (SELECT arg_max(t.last, (t.timestamp, t.seq)) FROM t
              WHERE t.pair = f.pair AND t.timestamp <= f.timestamp) AS observed_price
      FROM f)
SELECT seq, pair, observed_price,
       CASE WHEN observed_price = 0 THEN NULL
            ELSE abs(observed_price - predicted_price) / observed_price * 100 END AS error_percent,
       CASE WHEN observed_price IS NULL OR lo IS NULL OR hi IS NULL THEN NULL
            ELSE observed_price >= lo AND observed_price <= hi END AS inside_band
FROM o
"""

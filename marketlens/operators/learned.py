"""A price model learned from all pairs: how much of a pair's repeating hourly pattern comes back in the next hour.

For each of several cycle lengths a feature tells how the pair's price changed
on average, up to then, in the hours at the next hour's place in the cycle. One
linear regression over all pairs learns what these features are worth, so that
pairs with little history, or none in the time learned from, are forecast too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timeutil import ts_lit

CYCLES = (*range(2, 13), 24)
# Weight of "no change" in each average, in hours seen.
PRIOR_HOURS = 1.0
PATTERN_SCHEMA = "pair STRING, bucket TIMESTAMP, close DOUBLE, actual_close DOUBLE, patterns ARRAY<DOUBLE>"


def _patterns(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("hour")
    hour, close = pdf["hour"].to_numpy(), pdf["close"].to_numpy(dtype=float)
    follows = np.diff(hour, prepend=hour[0]) == 1
    change = np.where(follows, np.diff(np.log(close), prepend=np.log(close[0])), 0.0)
    features = []
    for cycle in CYCLES:
        here = (hour[:, None] % cycle == np.arange(cycle)) & follows[:, None]
        mean = np.cumsum(here * change[:, None], axis=0) / (np.cumsum(here, axis=0) + PRIOR_HOURS)
        features.append(mean[np.arange(len(hour)), (hour + 1) % cycle])
    then = np.where(np.append(follows[1:], False), np.append(close[1:], np.nan), np.nan)
    return pd.DataFrame({"pair": pdf["pair"], "bucket": pdf["bucket"], "close": close,
                         "actual_close": pd.Series(then, pdf.index).astype(object).where(~np.isnan(then), None), "patterns": list(np.transpose(features))})


def price_patterns(candles: DataFrame) -> DataFrame:
    """The features of each hourly candle with a positive close, from it and earlier ones, and the close of the next hour if there is one."""
    hour = F.floor(F.unix_micros("bucket") / F.lit(3_600_000_000)).cast("long").alias("hour")
    rows = candles.where(F.col("close") > 0).select("pair", "bucket", hour, "close")
    return rows.groupBy("pair").applyInPandas(_patterns, PATTERN_SCHEMA)


def fit_price_model(patterns: DataFrame, split) -> LinearRegressionModel:
    """Learn the next hour's change from candles whose next hour was over before ``split``."""
    past = patterns.where((F.col("bucket") + F.expr("INTERVAL 2 HOURS") <= ts_lit(split)) & F.col("actual_close").isNotNull())
    rows = past.select(F.log(F.col("actual_close") / F.col("close")).alias("change"), "patterns")
    # Without a pattern no change is expected; this row also makes a model where there is nothing to learn from.
    none = patterns.sparkSession.createDataFrame([(0.0, [0.0] * len(CYCLES))], "change DOUBLE, patterns ARRAY<DOUBLE>")
    return LinearRegression(labelCol="change", fitIntercept=False).fit(rows.unionByName(none).select("change", array_to_vector("patterns").alias("features")))


def forecast_closes(patterns: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """``pair, bucket, close, predicted_close, actual_close``, forecast at the end of ``bucket`` for the hour after it."""
    found = model.transform(patterns.withColumn("features", array_to_vector("patterns")))
    return found.select("pair", "bucket", "close", (F.col("close") * F.exp("prediction")).alias("predicted_close"), "actual_close")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """One row: the number of forecasts, their mean relative error and that of assuming no change."""
    error = lambda c: F.avg(F.abs(F.col(c) / F.col("actual_close") - 1))
    return forecasts.agg(F.count("*").alias("forecasts"), error("predicted_close").alias("mean_error"), error("close").alias("no_change_error"))

"""Queries over raw exchange frames: the market producer's work as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.prices import ALERT_THRESHOLD, percent_change, previous_value, round_half_up
from marketlens.sources.frames import classify_frames, ticker_frames, trade_frames
from marketlens.sources.messages import encode_alerts, encode_messages
from marketlens.sources.tables import read_table


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_frames(read_table(spark, base_dir, "market_frames"))


def frame_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data frames with their kind and pair; heartbeats, status and broken frames dropped."""
    return _frames(spark, base_dir).select("seq", "kind", "pair")


FRAME_CLASSIFY_SQL = """
WITH p AS (SELECT seq, try_cast(value AS JSON) AS j FROM market_frames)
SELECT seq, j->>(json_array_length(j) - 2)::INTEGER AS kind, j->>(json_array_length(j) - 1)::INTEGER AS pair
FROM p WHERE json_type(j) = 'ARRAY' AND json_array_length(j) >= 4
"""


def ticker_frame_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker frames as typed quotes stamped with the receive time."""
    return ticker_frames(_frames(spark, base_dir))


def trade_frame_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade frames exploded to one typed row per trade, in frame order."""
    return trade_frames(_frames(spark, base_dir))


FEED_COLUMNS = ["topic", "seq", "pos", "pair", "timestamp", "last", "bid", "ask", "volume_24h",
                "pct_change", "price", "volume", "side", "alert_type", "change"]


def feed_rows(tick: DataFrame, trades: DataFrame | None, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Ticker, alert and trade message rows from ticker rows with ``change`` and decoded trades."""
    null = F.lit(None)
    tickers = tick.select(
        F.lit("rawticker").alias("topic"), "seq", F.lit(0).alias("pos"), "pair", "timestamp",
        "last", "bid", "ask", "volume_24h", round_half_up(F.col("change"), 2).alias("pct_change"),
        null.cast("double").alias("price"), null.cast("double").alias("volume"),
        null.cast("string").alias("side"), null.cast("string").alias("alert_type"),
        null.cast("double").alias("change"))
    alerts = tick.where(F.abs("change") >= F.lit(threshold)).select(
        F.lit("rawalert").alias("topic"), "seq", F.lit(0).alias("pos"), "pair", "timestamp",
        *[null.cast("double").alias(c) for c in ["last", "bid", "ask", "volume_24h", "pct_change",
                                                  "price", "volume"]],
        null.cast("string").alias("side"),
        F.when(F.col("change") > 0, "price_spike").otherwise("price_drop").alias("alert_type"),
        "change", F.col("last").alias("alert_price"), F.lit(float(threshold)).alias("threshold"))
    out = tickers.unionByName(alerts, allowMissingColumns=True)
    if trades is not None:
        out = out.unionByName(trade_rows(trades), allowMissingColumns=True)
    return out


def trade_rows(trades: DataFrame) -> DataFrame:
    null = F.lit(None)
    return trades.select(
        F.lit("rawtrade").alias("topic"), "seq", "pos", "pair", "timestamp",
        *[null.cast("double").alias(c) for c in ["last", "bid", "ask", "volume_24h", "pct_change"]],
        "price", "volume", "side", null.cast("string").alias("alert_type"),
        *[null.cast("double").alias(c) for c in ["change", "alert_price", "threshold"]])


def feed_messages(frames: DataFrame, threshold: float = ALERT_THRESHOLD,
                  slice_seqs: int = 1_000_000) -> DataFrame:
    """Ticker, trade and price-alert messages from raw frames, as the producer publishes them.

    Frames go in ``seq`` order. A ticker's change is taken against the pair's
    preceding ticker frame (a resent frame counts again); ticker frames whose
    ``last`` does not parse give nothing. The per-pair order runs on
    (pair, seq range) partitions of ``slice_seqs`` frames, seeded from the
    previous range, so a busy pair is spread over many tasks.
    """
    classified = classify_frames(frames)
    tick = ticker_frames(classified).where(F.col("last").isNotNull())
    slice_col = F.floor(F.col("seq") / F.lit(slice_seqs))
    tick = previous_value(tick, "pair", ["seq"], slice_col)
    change = percent_change(F.col("last"), F.col("previous"))
    tick = tick.withColumn("change", change)
    return feed_rows(tick, trade_frames(classified), threshold)


def encode_feed_messages(messages: DataFrame) -> DataFrame:
    """``(topic, key, value)`` records of the feed messages, NULL fields kept, keyed by pair."""
    fields = {
        "rawticker": ["pair", "last", "bid", "ask", "volume_24h", "timestamp", "pct_change"],
        "rawtrade": ["pair", "price", "volume", "timestamp", "side"],
    }
    parts = [encode_messages(messages.where(F.col("topic") == t), f, carry=["seq", "pos"])
             .select(F.lit(t).alias("topic"), "seq", "pos", "key", "value") for t, f in fields.items()]
    alerts = messages.where(F.col("topic") == "rawalert").select(
        "topic", "seq", "pos", "pair", "timestamp", F.col("alert_price").alias("last_price"),
        F.col("change").alias("change_percent"), "threshold")
    parts.append(encode_alerts(alerts, ["topic", "seq", "pos"]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def exchange_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw exchange frames turned into ticker, trade and price-alert messages."""
    return feed_messages(read_table(spark, base_dir, "market_frames")).select(*FEED_COLUMNS)



_DATA_FRAMES_SQL = """
WITH p AS (SELECT seq, received_at, try_cast(value AS JSON) AS j FROM market_frames),
f AS (SELECT seq, received_at, j, j->>(json_array_length(j) - 2)::INTEGER AS kind,
             j->>(json_array_length(j) - 1)::INTEGER AS pair
      FROM p WHERE json_type(j) = 'ARRAY' AND json_array_length(j) >= 4)
"""

TICKER_FRAME_DECODE_SQL = _DATA_FRAMES_SQL + """
SELECT seq, pair, received_at AS timestamp,
       TRY_CAST(json_extract_string(j, '$[1].c[0]') AS DOUBLE) AS last,
       TRY_CAST(json_extract_string(j, '$[1].b[0]') AS DOUBLE) AS bid,
       TRY_CAST(json_extract_string(j, '$[1].a[0]') AS DOUBLE) AS ask,
       TRY_CAST(json_extract_string(j, '$[1].v[1]') AS DOUBLE) AS volume_24h
FROM f WHERE kind = 'ticker'
"""

TRADE_FRAME_DECODE_SQL = _DATA_FRAMES_SQL + """
, t AS (SELECT seq, pair, j, unnest(range(json_array_length(j->1)::BIGINT)) AS pos FROM f WHERE kind = 'trade')
SELECT seq, CAST(pos AS INTEGER) AS pos, pair,
       make_timestamp(CAST(round(TRY_CAST(json_extract_string(j, '$[1][' || pos || '][2]') AS DECIMAL(38,9))
                                 * 1000000) AS BIGINT)) AS timestamp,
       TRY_CAST(json_extract_string(j, '$[1][' || pos || '][0]') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(j, '$[1][' || pos || '][1]') AS DOUBLE) AS volume,
       json_extract_string(j, '$[1][' || pos || '][3]') AS side
FROM t
"""

EXCHANGE_FEED_JOB_SQL = _DATA_FRAMES_SQL + """
, tk AS (SELECT seq, pair, received_at AS timestamp,
                TRY_CAST(json_extract_string(j, '$[1].c[0]') AS DOUBLE) AS last,
                TRY_CAST(json_extract_string(j, '$[1].b[0]') AS DOUBLE) AS bid,
                TRY_CAST(json_extract_string(j, '$[1].a[0]') AS DOUBLE) AS ask,
                TRY_CAST(json_extract_string(j, '$[1].v[1]') AS DOUBLE) AS volume_24h
         FROM f WHERE kind = 'ticker'),
ch AS (SELECT *, CASE WHEN prev = 0 THEN NULL ELSE (last - prev) / prev * 100 END AS change
       FROM (SELECT *, lag(last) OVER (PARTITION BY pair ORDER BY seq) AS prev FROM tk WHERE last IS NOT NULL)),
tr AS (SELECT seq, pair, j, unnest(range(json_array_length(j->1)::BIGINT)) AS pos FROM f WHERE kind = 'trade')
SELECT 'rawticker' AS topic, seq, 0 AS pos, pair, timestamp, last, bid, ask, volume_24h,
       round(change, 2) AS pct_change, NULL::DOUBLE AS price, NULL::DOUBLE AS volume, NULL AS side,
       NULL AS alert_type, NULL::DOUBLE AS change
FROM ch
UNION ALL
SELECT 'rawalert', seq, 0, pair, timestamp, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN change > 0 THEN 'price_spike' ELSE 'price_drop' END, change
FROM ch WHERE abs(change) >= 0.5
UNION ALL
SELECT 'rawtrade', seq, CAST(pos AS INTEGER), pair,
       make_timestamp(CAST(round(TRY_CAST(json_extract_string(j, '$[1][' || pos || '][2]') AS DECIMAL(38,9))
                                 * 1000000) AS BIGINT))::TIMESTAMPTZ,
       NULL, NULL, NULL, NULL, NULL,
       TRY_CAST(json_extract_string(j, '$[1][' || pos || '][0]') AS DOUBLE),
       TRY_CAST(json_extract_string(j, '$[1][' || pos || '][1]') AS DOUBLE),
       json_extract_string(j, '$[1][' || pos || '][3]'), NULL, NULL
FROM tr
"""

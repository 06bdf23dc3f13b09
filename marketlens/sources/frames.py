"""Exchange WebSocket frames: classification and decoding.

A data frame is a JSON array ``[channel, payload, kind, pair]``; heartbeats
and status messages are JSON objects. Reading the text as ``array<string>``
keeps nested payloads as JSON text and yields NULL for objects and broken
frames, so classification is one ``from_json`` per frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.messages import epoch_to_timestamp, is_one_json_value

TICKER_PAYLOAD = "a ARRAY<STRING>, b ARRAY<STRING>, c ARRAY<STRING>, v ARRAY<STRING>"


def classify_frames(frames: DataFrame) -> DataFrame:
    """Data frames with ``kind`` (item -2) and ``pair`` (item -1), plus ``payload`` (item 1).

    Objects, unparsable text and arrays under 4 items give no row; resent
    frames are kept.
    """
    items = F.from_json("value", "array<string>")
    parsed = frames.where(is_one_json_value(F.col("value"))).select("seq", "received_at", items.alias("_items"))
    return (parsed.where(F.size("_items") >= 4)
            .select("seq", "received_at",
                    F.element_at("_items", -2).alias("kind"),
                    F.element_at("_items", -1).alias("pair"),
                    F.get("_items", 1).alias("payload")))


def ticker_frames(classified: DataFrame) -> DataFrame:
    """Ticker frames as quotes: ``last = c[0]``, ``bid = b[0]``, ``ask = a[0]``, ``volume_24h = v[1]``.

    Numbers arrive as text; missing, empty or non-numeric text gives NULL.
    The time is the receive time.
    """
    p = F.from_json("payload", TICKER_PAYLOAD)
    t = classified.where(F.col("kind") == "ticker").select("seq", "pair", "received_at", p.alias("p"))
    return t.select("seq", "pair", F.col("received_at").alias("timestamp"),
                    F.get("p.c", 0).try_cast("double").alias("last"),
                    F.get("p.b", 0).try_cast("double").alias("bid"),
                    F.get("p.a", 0).try_cast("double").alias("ask"),
                    F.get("p.v", 1).try_cast("double").alias("volume_24h"))


def trade_frames(classified: DataFrame) -> DataFrame:
    """One row per trade in a trade frame, ``pos`` its index in frame order.

    Items 0-3 of a trade are price, volume, exchange time (epoch seconds)
    and side.
    """
    trades = F.from_json("payload", "array<array<string>>")
    t = (classified.where(F.col("kind") == "trade")
         .select("seq", "pair", F.posexplode(trades).alias("pos", "t")))
    return t.select("seq", F.col("pos").cast("int").alias("pos"), "pair",
                    epoch_to_timestamp(F.get("t", 2).try_cast("decimal(38,9)")).alias("timestamp"),
                    F.get("t", 0).try_cast("double").alias("price"),
                    F.get("t", 1).try_cast("double").alias("volume"),
                    F.get("t", 3).alias("side"))

"""Live routing: broker records to named channels with JSON payloads.

Market records go to ``ticker_<BASE>_<QUOTE>`` / ``trade_<BASE>_<QUOTE>``
(exchange spelling) with the payload's pair in standard spelling; each tag of
a scored article goes to ``sentiment_<TAG>``; every alert goes to
``alert_all``. The output ``(channel, payload)`` feeds a delivery sink; the
record key ``(topic, partition, offset, pos)`` makes redelivery idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.symbols import exchange_pair, standard_pair
from marketlens.sources import schemas
from marketlens.sources.messages import is_json_object

RECORD_COLUMNS = ["topic", "partition", "offset"]
ROUTE_COLUMNS = [*RECORD_COLUMNS, "pos", "channel", "symbol", "payload"]


def _objects(records: DataFrame, topics: list[str]) -> DataFrame:
    return records.where(F.col("topic").isin(topics) & is_json_object("value"))


def _with_pair(value: Column, pair: Column) -> Column:
    """The text of a JSON object with another ``pair``; all other fields stay as sent."""
    fields = F.from_json(value, "map<string, variant>")
    changed = F.transform_values(fields, lambda name, sent: F.when(name == "pair", pair.cast("variant")).otherwise(sent))
    return F.to_json(changed, {"ignoreNullFields": "false"})


def route_market(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Ticker and trade records with a pair, to per-pair channels; ``carry`` names further columns to keep."""
    msgs = _objects(records, ["rawticker", "rawtrade"]).withColumn(
        "pair", F.get_json_object("value", "$.pair"))
    msgs = msgs.where(F.col("pair").isNotNull())
    kind = F.when(F.col("topic") == "rawticker", "ticker").otherwise("trade")
    channel = F.concat(kind, F.lit("_"), F.replace(exchange_pair("pair"), F.lit("/"), F.lit("_")))
    symbol = standard_pair("pair")
    payload = _with_pair(F.col("value"), symbol)
    return msgs.select(*RECORD_COLUMNS, *(carry or []), F.lit(0).alias("pos"),
                       channel.alias("channel"), symbol.alias("symbol"), payload.alias("payload"))


def route_sentiment(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One message per tag of each scored article to ``sentiment_<TAG>``; not aggregated."""
    m = F.from_json("value", schemas.ARTICLE_MESSAGE)
    record = [*RECORD_COLUMNS, *(carry or [])]
    arts = _objects(records, ["rawarticle"]).select(*record, m.alias("m"))
    tags = arts.select(*record, "m",
                       F.posexplode("m.cryptocurrencies_mentioned").alias("pos", "tag"))
    tags = tags.where(F.col("tag").isNotNull())
    payload = F.to_json(F.struct(F.col("tag").alias("crypto_symbol"),
                                 F.col("m.sentiment.score").alias("sentiment_score"),
                                 F.col("m.sentiment.label").alias("sentiment_label"),
                                 F.col("m.title").alias("title"),
                                 F.col("m.website").alias("website")),
                        {"ignoreNullFields": "false"})
    return tags.select(*record, F.col("pos").cast("int").alias("pos"),
                       F.concat(F.lit("sentiment_"), F.upper("tag")).alias("channel"),
                       F.col("tag").alias("symbol"), payload.alias("payload"))


def route_alerts(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every alert record with a pair, unchanged, to ``alert_all``."""
    msgs = _objects(records, ["rawalert"]).withColumn("pair", F.get_json_object("value", "$.pair"))
    return msgs.where(F.col("pair").isNotNull()).select(
        *RECORD_COLUMNS, *(carry or []), F.lit(0).alias("pos"), F.lit("alert_all").alias("channel"),
        F.col("pair").alias("symbol"), F.col("value").alias("payload"))


def route_predictions(forecasts: DataFrame) -> DataFrame:
    """Forecast rows to ``prediction_<SYMBOL>`` with the forecast as the JSON payload."""
    payload = F.to_json(F.struct(*[F.col(c) for c in forecasts.columns]), {"ignoreNullFields": "false"})
    return forecasts.select(
        F.concat(F.lit("prediction_"), F.upper("crypto_symbol")).alias("channel"),
        F.col("crypto_symbol").alias("symbol"), payload.alias("payload"))


def route_all(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """All three routes over the same records."""
    return route_market(records, carry).unionByName(route_sentiment(records, carry)).unionByName(route_alerts(records, carry))


def presence(events: DataFrame) -> DataFrame:
    """Each event of a connection on a channel with ``until``, the time of the next one (NULL for the last).

    Events are in order of ``(timestamp, seq)``; channels match whatever their case.
    """
    order = Window.partitionBy("connection_id", "channel").orderBy("timestamp", "seq")
    return (events.select("seq", "timestamp", "connection_id", F.lower("channel").alias("channel"), "event").distinct()
            .withColumn("until", F.lead("timestamp").over(order)))


def deliver_present(messages: DataFrame, present: DataFrame) -> DataFrame:
    """``connection_id`` and the message, for each connection on the channel when it was sent (``kafka_ts``)."""
    on = present.where("event = 'connect'").select("connection_id", F.col("channel").alias("_ch"), F.col("timestamp").alias("_from"), "until")
    then = (F.lower("channel") == F.col("_ch")) & (F.col("kafka_ts") >= F.col("_from")) & (
        F.col("until").isNull() | (F.col("kafka_ts") < F.col("until")))
    return messages.join(on, then).select("connection_id", *messages.columns)


def subscribe(routed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Routed rows delivered to each subscriber of their channel (case ignored).

    The subscription table (one row per subscriber and channel) is broadcast
    when its size check passes, otherwise joined with a shuffle.
    """
    from marketlens.operators.joins import broadcast_if_small

    subs = subscriptions.select("subscriber", F.lower("channel").alias("_ch"))
    return (routed.withColumn("_ch", F.lower("channel"))
            .join(broadcast_if_small(subs), "_ch")
            .drop("_ch"))

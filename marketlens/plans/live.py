"""Live routing queries over broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import routing as R
from marketlens.session import run_dir
from marketlens.sources import schemas
from marketlens.sources.messages import read_topic
from marketlens.sources.tables import read_table, stream_source_path, table_path
from marketlens.streaming.delivery import TOPICS, start_delivery
from marketlens.streaming.sinks import run_available
from marketlens.streaming.subscribers import close_messages, start_subscriber_delivery

ROUTED_COLUMNS = ["topic", "partition", "offset", "pos", "channel", "symbol"]


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker records with redeliveries (same topic, partition, offset) counted once."""
    return read_table(spark, base_dir, "topic_records").distinct()


def market_channel_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker and trade records routed to per-pair channels, pair in standard spelling."""
    return R.route_market(topic_records(spark, base_dir)).select(*ROUTED_COLUMNS)


def sentiment_channel_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored article sent to one sentiment channel per tag."""
    return R.route_sentiment(topic_records(spark, base_dir)).select(*ROUTED_COLUMNS)


def alert_channel_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert record sent unchanged to the shared alert channel."""
    return R.route_alerts(topic_records(spark, base_dir)).select(*ROUTED_COLUMNS)


def live_routing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All live records routed to their channels (the bridge's work)."""
    return R.route_all(topic_records(spark, base_dir)).select(*ROUTED_COLUMNS)


PAYLOAD_FIELDS = ("pair STRING, last DOUBLE, price DOUBLE, crypto_symbol STRING, sentiment_score DOUBLE, "
                  "sentiment_label STRING, title STRING, website STRING")


def live_delivery_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live records streamed to their channels with their payloads, each delivered once."""
    work = run_dir(spark, "live-delivery")
    records = read_topic(spark, TOPICS, path=table_path(base_dir, "topic_records"))
    run_available(start_delivery(records, f"{work}/delivered", f"{work}/_checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/delivered").select(
        "topic", "partition", "offset", "pos", "channel", "payload", F.from_json("payload", PAYLOAD_FIELDS).alias("sent")
    ).select("topic", "partition", "offset", "pos", "channel", "payload", "sent.*")


_ROUTE_BASE = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
o AS (SELECT *, try_cast(value AS JSON) AS j FROM r WHERE json_type(try_cast(value AS JSON)) = 'OBJECT')
"""
EX_PAIR = ("array_to_string(list_transform(string_split(upper(trim(j->>'pair')), '/'), "
           "lambda t: CASE WHEN t = 'BTC' THEN 'XBT' ELSE t END), '/')")
STD_PAIR = (f"array_to_string(list_transform(string_split({EX_PAIR}, '/'), "
            "lambda t: CASE WHEN t = 'XBT' THEN 'BTC' ELSE t END), '/')")

MARKET_CHANNEL_ROUTING_SQL = _ROUTE_BASE + f"""
SELECT topic, "partition", "offset", 0 AS pos,
       CASE topic WHEN 'rawticker' THEN 'ticker_' ELSE 'trade_' END || replace({EX_PAIR}, '/', '_') AS channel,
       {STD_PAIR} AS symbol
FROM o WHERE topic IN ('rawticker', 'rawtrade') AND j->>'pair' IS NOT NULL
"""

SENTIMENT_CHANNEL_ROUTING_SQL = _ROUTE_BASE + """
, t AS (SELECT topic, "partition", "offset",
               unnest(CAST(j->'cryptocurrencies_mentioned' AS VARCHAR[])) AS tag,
               unnest(range(json_array_length(j->'cryptocurrencies_mentioned')::BIGINT)) AS pos
        FROM o WHERE topic = 'rawarticle' AND json_type(j->'cryptocurrencies_mentioned') = 'ARRAY')
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, 'sentiment_' || upper(tag) AS channel,
       tag AS symbol
FROM t WHERE tag IS NOT NULL
"""

ALERT_CHANNEL_ROUTING_SQL = _ROUTE_BASE + """
SELECT topic, "partition", "offset", 0 AS pos, 'alert_all' AS channel, j->>'pair' AS symbol
FROM o WHERE topic = 'rawalert' AND j->>'pair' IS NOT NULL
"""

LIVE_ROUTING_JOB_SQL = f"""
SELECT * FROM ({MARKET_CHANNEL_ROUTING_SQL})
UNION ALL SELECT * FROM ({SENTIMENT_CHANNEL_ROUTING_SQL})
UNION ALL SELECT * FROM ({ALERT_CHANNEL_ROUTING_SQL})
"""


def subscriber_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live messages delivered to the connections on their channel at that moment, as clients join and leave."""
    work = run_dir(spark, "subscriber-delivery")
    run_subscriber_delivery(spark, table_path(base_dir, "topic_records"), table_path(base_dir, "channel_connections"), work, last=True)
    return spark.read.parquet(f"{work}/delivered").select("connection_id", "topic", "partition", "offset", "pos", "channel")


def run_subscriber_delivery(spark: SparkSession, records_path: str, connections_path: str, work: str, last: bool = False) -> None:
    """Deliver what both folders hold by now; ``last`` also sends the newest messages, as no more events will come."""
    if last:
        close_messages(spark, work)
    connections = spark.readStream.schema(schemas.CHANNEL_CONNECTIONS).parquet(stream_source_path(connections_path))
    run_available(start_subscriber_delivery(read_topic(spark, TOPICS, path=records_path), connections, work, available_now=True))


SUBSCRIBER_DELIVERY_SQL = f"""
WITH m AS ({LIVE_ROUTING_JOB_SQL}),
s AS (SELECT m.*, k.kafka_ts FROM m JOIN (SELECT DISTINCT topic, "partition", "offset", kafka_ts FROM topic_records) k
      USING (topic, "partition", "offset")),
e AS (SELECT DISTINCT ON (seq) * FROM channel_connections)
SELECT connection_id, topic, "partition", "offset", pos, s.channel
FROM s JOIN e ON lower(s.channel) = lower(e.channel) AND e.timestamp <= s.kafka_ts
GROUP BY ALL HAVING arg_max(event, (e.timestamp, e.seq)) = 'connect'
"""

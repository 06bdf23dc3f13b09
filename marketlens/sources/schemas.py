"""Record schemas: broker messages as sent, and the stored tables.

One schema per record, shared by decoders, encoders and sinks. Times in
messages are epoch numbers; they are read as decimals so that the fraction
survives to the microsecond.
"""

from __future__ import annotations

# Messages on the four topics.
TICKER_MESSAGE = ("pair STRING, last DOUBLE, bid DOUBLE, ask DOUBLE, volume_24h DOUBLE, "
                  "timestamp DECIMAL(38,9), pct_change DOUBLE")
TRADE_MESSAGE = "pair STRING, price DOUBLE, volume DOUBLE, timestamp DECIMAL(38,9), side STRING"
ARTICLE_MESSAGE = ("id STRING, title STRING, url STRING, website STRING, summary STRING, "
                   "content MAP<STRING,STRING>, published_at DECIMAL(38,9), scraped_at DECIMAL(38,9), "
                   "tags ARRAY<STRING>, cryptocurrencies_mentioned ARRAY<STRING>, "
                   "sentiment STRUCT<score: DOUBLE, label: STRING>")
# Alerts come in two shapes: (pair, last, change, threshold, timestamp in ms)
# and (pair, type, value, timestamp in s); this schema reads both.
ALERT_MESSAGE = ("pair STRING, last DOUBLE, change DOUBLE, threshold DOUBLE, type STRING, "
                 "value DOUBLE, timestamp DECIMAL(38,9)")

# Broker record as read from a topic (or a replay folder of the same shape).
TOPIC_RECORD = ("topic STRING, partition INT, offset BIGINT, key STRING, value STRING, "
                "kafka_ts TIMESTAMP")

# Stored tables.
TICKS = "seq BIGINT, timestamp TIMESTAMP, pair STRING, last DOUBLE, bid DOUBLE, ask DOUBLE, volume_24h DOUBLE"
TRADES = "seq BIGINT, timestamp TIMESTAMP, pair STRING, price DOUBLE, volume DOUBLE, side STRING"
MARKET_FRAMES = "seq BIGINT, received_at TIMESTAMP, value STRING"
FEED_FETCHES = "source STRING, feed_url STRING, fetched_at TIMESTAMP, xml STRING"
CHANNEL_CONNECTIONS = "seq BIGINT, timestamp TIMESTAMP, connection_id BIGINT, channel STRING, event STRING"

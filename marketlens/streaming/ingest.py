"""Ingest streams: a broker topic decoded, validated and appended to its table.

One streaming query per topic. Each record is decoded with the topic's
schema; records that are not JSON objects or break the table's required
fields and length limits go to a quarantine table with their reasons, the
others are appended to the table.

Redelivered records (same topic, partition and offset) are written once
without keyed state: each micro-batch is de-duplicated on its own, then
anti-joined with the keys already written (see ``marketlens.streaming.sinks``).
A watermark would instead drop records that lag behind other partitions,
losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.validation import ALERT_RULES, ARTICLE_RULES, TICKER_RULES, TRADE_RULES, reasons
from marketlens.sources import messages as M
from marketlens.streaming.sinks import run_available, split_writer

INGESTS = {
    "rawticker": (M.decode_tickers, TICKER_RULES,
                  ["partition", "offset", "timestamp", "pair", "last", "bid", "ask", "volume_24h"]),
    "rawtrade": (M.decode_trades, TRADE_RULES,
                 ["partition", "offset", "timestamp", "pair", "price", "volume", "side"]),
    "rawarticle": (M.decode_articles, ARTICLE_RULES,
                   ["partition", "offset", "timestamp", "article_id", "title", "url", "website", "summary",
                    "cryptocurrencies_mentioned", "sentiment_score", "sentiment_label"]),
    "rawalert": (M.decode_alerts, ALERT_RULES,
                 ["partition", "offset", "timestamp", "pair", "last_price", "change_percent", "threshold",
                  "alert_type"]),
}

# Stored table each topic lands in.
TABLES = {"rawticker": "ticker_data", "rawtrade": "trade_data", "rawarticle": "article_data",
          "rawalert": "alert_data"}


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Count a redelivered record once (batch form; streams do it per micro-batch)."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def checked_records(records: DataFrame, topic: str) -> DataFrame:
    """Decoded rows of one topic with a ``reasons`` array (empty when valid)."""
    decoder, rules, cols = INGESTS[topic]
    rows = records.where(F.col("topic") == topic)
    if not rows.isStreaming:
        rows = drop_redeliveries(rows)
    decoded = decoder(rows)
    not_object = F.when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit("not a json object"))
    field_reasons = F.when(F.coalesce(F.col("is_object"), F.lit(False)), reasons(rules)) \
        .otherwise(F.array().cast("array<string>"))
    all_reasons = F.filter(F.concat(F.array(not_object), field_reasons), lambda r: r.isNotNull())
    return decoded.select(*cols, all_reasons.alias("reasons"))


def accepted(records: DataFrame, topic: str) -> DataFrame:
    """Batch form: the rows an ingest stream appends to the table."""
    _, _, cols = INGESTS[topic]
    return checked_records(records, topic).where(F.size("reasons") == 0).select(*cols)


def start_ingest(records: DataFrame, topic: str, table_dir: str, reject_dir: str,
                 checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream of one topic; ``records`` is a streaming topic read."""
    checked = checked_records(records, topic)
    writer = (checked.writeStream.queryName(f"ingest_{topic}")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(split_writer(table_dir, reject_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, records_path: str, topic: str, work_dir: str,
               max_files_per_trigger: int | None = None) -> str:
    """Replay a folder of topic records through the topic's ingest stream; return the table folder."""
    records = M.read_topic(spark, topic, source="files", path=records_path,
                           max_per_trigger=max_files_per_trigger)
    table_dir = f"{work_dir}/{TABLES[topic]}"
    q = start_ingest(records, topic, table_dir, f"{work_dir}/{TABLES[topic]}_rejects",
                     f"{work_dir}/_checkpoints/{TABLES[topic]}")
    run_available(q)
    return table_dir

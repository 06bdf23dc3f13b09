"""Live delivery: the broker's topics routed to named channels as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.routing import route_all
from marketlens.sources.messages import RECORD_KEY
from marketlens.streaming.sinks import append_once

TOPICS = "rawticker,rawtrade,rawarticle,rawalert"


def start_delivery(records: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Route a stream of records and append ``channel`` and ``payload`` with the record's key to ``table_dir``.

    It runs until stopped, or with ``available_now`` until the present input
    is delivered, and goes on from ``checkpoint``. A record is delivered once,
    whether the broker or a restart repeats it.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(RECORD_KEY).persist()
        try:
            append_once(batch, [(table_dir, route_all(batch))], [*RECORD_KEY, "pos"], "offset", "partition")
        finally:
            batch.unpersist()

    writer = records.writeStream.queryName("live_delivery").option("checkpointLocation", checkpoint).foreachBatch(deliver)
    return (writer.trigger(availableNow=True) if available_now else writer).start()

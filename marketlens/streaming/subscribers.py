"""Live delivery to clients that join and leave channels while messages flow.

Messages and connection events are followed as two streams in one query.
Events may come a little later than the messages they concern, so a message
waits until others are ``WAIT`` newer, and is then joined with the periods in
which connections were on its channel.

Between batches only the waiting messages and the connections' events that
later messages can still meet are kept, each batch's in a folder of its own;
who has left is forgotten. A message as old as those already sent is a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.timeutil import duration_seconds
from marketlens.operators.routing import RECORD_COLUMNS, deliver_present, presence, route_all
from marketlens.sources import schemas
from marketlens.streaming.sinks import append_once
from marketlens.streaming.windows import END_OF_INPUT, close_input, control_stream

WAIT = "1 minute"
MESSAGES = "topic STRING, partition INT, offset BIGINT, kafka_ts TIMESTAMP, pos INT, channel STRING, symbol STRING, payload STRING"
END_TOPIC = "end_of_input"


class Delivery:
    """The ``foreachBatch`` function of one start of the stream."""

    def __init__(self, work: str, wait: str = WAIT) -> None:
        self.work, self.wait, self.started = work, int(duration_seconds(wait) * 1_000_000), False

    def _carried(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.work}/{name}/{batch_id - 1}").distinct()

    def _keep(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.work}/{name}/{batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        sent = self._carried(spark, "sent_until", "micros BIGINT", batch_id).agg(F.max("micros")).first()[0]
        newest = batch.agg(F.max(F.unix_micros("kafka_ts"))).first()[0]
        until = max((t for t in (sent, newest and newest - self.wait) if t is not None), default=None)
        self._keep(spark.createDataFrame([(until,)], "micros BIGINT"), "sent_until", batch_id)
        after = lambda time, t: F.lit(True) if t is None else F.unix_micros(time) > t

        records = batch.where(F.col("topic").isNotNull() & after("kafka_ts", sent)).dropDuplicates(RECORD_COLUMNS)
        waiting = self._carried(spark, "waiting", MESSAGES, batch_id)
        messages = waiting.unionByName(route_all(records, ["kafka_ts"])).dropDuplicates([*RECORD_COLUMNS, "pos"]).persist()
        own = batch.where("connection_id IS NOT NULL").select("seq", "timestamp", "connection_id", F.col("connected_to").alias("channel"), "event")
        present = presence(self._carried(spark, "connections", schemas.CHANNEL_CONNECTIONS, batch_id).unionByName(own)).persist()
        try:
            # Events as old as the wait are kept, in case one before them is still to come.
            since = None if until is None else until - self.wait
            met = after("timestamp", since) | ((F.col("event") == "connect") & (F.col("until").isNull() | after("until", since)))
            self._keep(present.where(met).drop("until"), "connections", batch_id)
            self._keep(messages.where(after("kafka_ts", until)), "waiting", batch_id)
            ready = messages.where(~after("kafka_ts", until))
            delivered, table = deliver_present(ready, present), f"{self.work}/delivered"
            if self.started:
                delivered.write.mode("append").parquet(table)
            else:  # this batch may have been written in part before a stop
                append_once(ready, [(table, delivered)], ["connection_id", *RECORD_COLUMNS, "pos"], "offset", "partition")
            self.started = True
        finally:
            for held in (messages, present, batch):
                held.unpersist()


def start_subscriber_delivery(records: DataFrame, connections: DataFrame, work: str, wait: str = WAIT,
                              available_now: bool = False) -> StreamingQuery:
    """Append each message with the ``connection_id`` it goes to to ``work/delivered``; goes on from its checkpoint there.

    ``connections`` holds ``connect`` and ``disconnect`` events. A connection
    gets what is sent to its channel from joining until just before leaving.
    """
    records = records.unionByName(control_stream(records.sparkSession, f"{work}/_control", schemas.TOPIC_RECORD))
    both = records.unionByName(connections.withColumnRenamed("channel", "connected_to"), allowMissingColumns=True)
    writer = (both.writeStream.queryName("subscriber_delivery").option("checkpointLocation", f"{work}/_checkpoint")
              .foreachBatch(Delivery(work, wait)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close_messages(spark: SparkSession, work: str) -> None:
    """Mark the end of a finite input, so that its newest messages need not wait for others."""
    close_input(spark, f"{work}/_control", spark.createDataFrame([(END_TOPIC, 0, 0, None, None, END_OF_INPUT)], schemas.TOPIC_RECORD))

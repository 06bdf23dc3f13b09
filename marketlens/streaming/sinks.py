"""Stream sinks that write each record once, without deleting anything.

* Single-output streams use Spark's file sink: its metadata log commits each
  micro-batch's files atomically, and readers of the folder see committed
  files only, so a replayed batch never shows twice.
* Streams with two outputs (a table and its quarantine, or changes and
  alerts) write in ``foreachBatch``. A batch can only be a replay if it is the
  first after a start, so that one drops the keys already present in the
  outputs, read within the key range the batch touches. It thus writes only
  what its failed attempt did not.
* Records that the broker delivers again in a later batch are found in a key
  index beside the table. Keys lie there in folders of a bounded number of
  offsets, so a look-up costs the same however large the table has become.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.tables import read_existing

# Offsets of one broker partition whose keys share a folder of the index.
INDEX_BLOCK = 100_000


def file_sink(result: DataFrame, table_dir: str, checkpoint: str, name: str,
              available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``result`` into a Parquet folder through Spark's exactly-once file sink."""
    writer = (result.writeStream.queryName(name).outputMode(output_mode).format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _existing_keys(spark: SparkSession, table_dir: str, keys: list[str], ranges: list,
                   group_col: str | None, range_col: str) -> DataFrame | None:
    done = read_existing(spark, table_dir)
    if done is None:
        return None
    cond = None
    for r in ranges:
        c = F.col(range_col).between(r["lo"], r["hi"])
        if group_col is not None:
            c = (F.col(group_col) == r[group_col]) & c
        cond = c if cond is None else cond | c
    return (done if cond is None else done.where(cond)).select(*keys)


def append_once(df: DataFrame, outputs: list, keys: list[str], range_col: str,
                group_col: str | None = None) -> None:
    """Append each output's rows whose ``keys`` are not yet in its folder.

    ``outputs`` pairs a folder with the rows for it (derived from ``df``).
    Existing keys are read only inside the ``range_col`` range of the batch
    (per ``group_col`` value, e.g. per broker partition).
    """
    spark = df.sparkSession
    by = [group_col] if group_col else []
    ranges = [r.asDict() for r in df.groupBy(*by).agg(F.min(range_col).alias("lo"),
                                                      F.max(range_col).alias("hi")).collect()]
    for table_dir, rows in outputs:
        seen = _existing_keys(spark, table_dir, keys, ranges, group_col, range_col)
        if seen is not None and not ranges:
            continue  # nothing new; without a table yet, the empty rows give it its columns
        fresh = rows if seen is None else rows.join(seen.distinct(), keys, "left_anti")
        fresh.write.mode("append").parquet(table_dir)


class KeyIndex:
    """Keys ``(partition, offset)`` of the records written so far, in folders by partition and block of offsets."""

    def __init__(self, path: str, block: int = INDEX_BLOCK) -> None:
        self.path, self.block = path, block

    def _keyed(self, records: DataFrame) -> DataFrame:
        return records.select("partition", F.floor(F.col("offset") / self.block).alias("block"), "offset")

    def add(self, records: DataFrame) -> None:
        """Add the records' keys; adding one again does no harm."""
        self._keyed(records).repartition("partition", "block").write.mode("append").partitionBy("partition", "block").parquet(self.path)

    def held(self, records: DataFrame) -> DataFrame:
        """The keys of the index that can match the records, read from those records' blocks only."""
        spark = records.sparkSession
        found = spark.createDataFrame([], "partition INT, offset BIGINT")
        for r in self._keyed(records).select("partition", "block").distinct().collect():  # a few for each broker partition
            own = read_existing(spark, f"{self.path}/partition={r.partition}/block={r.block}", "offset BIGINT")
            if own is not None:
                found = found.union(own.select(F.lit(r.partition).cast("int"), "offset"))
        return found.distinct()


def split_writer(table_dir: str, reject_dir: str, reasons_col: str = "reasons",
                 index: KeyIndex | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing valid records and rejects (with reasons) apart, each ``(partition, offset)`` once.

    Use a new function for each start of the stream: its first batch is
    compared with the stored tables themselves, later ones with the key index
    (by default beside the table), which is built from the tables if missing.
    """
    keys, index, started = ["partition", "offset"], index or KeyIndex(f"{table_dir}_keys"), []

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.dropDuplicates(keys).persist()
        outputs = [(table_dir, batch.where(F.size(reasons_col) == 0).drop(reasons_col)), (reject_dir, batch.where(F.size(reasons_col) > 0))]
        try:
            if started:
                held = index.held(batch).persist()
                for path, rows in outputs:
                    rows.join(held, keys, "left_anti").write.mode("append").parquet(path)
                held.unpersist()
            else:
                if read_existing(df.sparkSession, index.path) is None:
                    for path, _ in outputs:
                        if (stored := read_existing(df.sparkSession, path)) is not None:
                            index.add(stored)
                append_once(batch, outputs, keys, "offset", "partition")
            index.add(batch)
            started.append(batch_id)
        finally:
            batch.unpersist()

    return write


def read_table_dir(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """Read a folder written by these sinks (file-sink folders through their commit log)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def jdbc_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to a database table over JDBC.

    A replayed batch is appended again, so this sink is at-least-once unless
    the table has a unique key on the record key; prefer the Parquet sinks.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.jdbc(url, table, mode="append", properties=properties)

    return write

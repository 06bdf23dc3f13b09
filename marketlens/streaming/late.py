"""Late-row report: which rows the 2-minute watermark drops, and proof their state is gone.

The input is replayed in arrival (``seq``) order as a few micro-batches:
rows are cut into ``chunks`` ``seq`` ranges, each written in turn, and the
stream reads one chunk per trigger. After each batch the query progress
gives the watermark, the rows dropped by it and the state rows held.

A row of batch ``b`` is behind the watermark when its event time is older
than the watermark in force during ``b`` (the latest event time of earlier
batches minus the delay). Spark filters late input against the watermark of
the batch before (so chained stateful operators agree), and drops a row only
when it is older than that one: ``dropped`` marks those rows, and Spark's own
per-batch counter is reported beside them. After the end-of-input marker the
state must hold only the marker's own rows (``marker_state_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.streaming import windows as SW

REPORT_COLUMNS = ["stream", "seq", "timestamp", "batch_id", "watermark", "late_watermark", "dropped",
                  "dropped_by_spark", "state_rows_after_close", "marker_state_rows"]


def replay_chunks(rows: DataFrame, out_dir: str, chunks: int, files_per_chunk: int) -> int:
    """Write ``rows`` as ``chunks`` seq ranges, one after another; returns the chunks written."""
    bounds = rows.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds.lo is None:
        return 0
    span = bounds.hi - bounds.lo + 1
    chunk = F.floor((F.col("seq") - F.lit(bounds.lo)) * F.lit(chunks) / F.lit(span)).cast("int")
    tagged = rows.withColumn("_chunk", chunk)
    for i in range(chunks):
        (tagged.where(F.col("_chunk") == i).drop("_chunk").repartition(files_per_chunk)
         .write.mode("append").parquet(out_dir))
    return chunks


def _progress_rows(query):
    out = []
    for p in query.recentProgress:
        if p.numInputRows == 0:
            continue
        wm = (p.eventTime or {}).get("watermark")
        dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        out.append((p.batchId, wm, dropped))
    return out


def late_rows(spark: SparkSession, name: str, rows: DataFrame, build, schema: str, marker: DataFrame,
              work_dir: str, chunks: int = 6, files_per_chunk: int = 2, marker_state_rows: int = 0) -> DataFrame:
    """Run one windowed stream over a chunked replay and report its late rows."""
    src = f"{work_dir}/{name}_replay"
    replay_chunks(rows, src, chunks, files_per_chunk)
    control_dir = f"{work_dir}/_control/{name}"
    control = SW.control_stream(spark, control_dir, schema)
    cols = [c.split()[0] for c in schema.split(", ")]
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_chunk)
              .parquet(src).select(*cols))
    q = SW.start_windowed(build(stream.unionByName(control)), f"{work_dir}/{name}_out",
                          f"{work_dir}/_checkpoints/{name}", name)
    q.awaitTermination()
    batches = _progress_rows(q)
    SW.close_input(spark, control_dir, marker)
    control = SW.control_stream(spark, control_dir, schema)
    q2 = SW.start_windowed(build(stream.unionByName(control)), f"{work_dir}/{name}_out",
                           f"{work_dir}/_checkpoints/{name}", name)
    q2.awaitTermination()
    final = q2.recentProgress[-1] if q2.recentProgress else None
    # After the marker only the marker's own windows may remain in state.
    state_after = sum(op.numRowsTotal for op in final.stateOperators) if final else 0
    chunk_of = F.floor((F.col("seq") - F.lit(rows.agg(F.min("seq")).first()[0])) * F.lit(chunks)
                       / F.lit(rows.agg(F.max("seq") - F.min("seq") + 1).first()[0])).cast("int")
    epoch = "1970-01-01T00:00:00.000Z"
    info = spark.createDataFrame(
        [(i, b, wm, batches[i - 1][1] if i > 0 else epoch, d) for i, (b, wm, d) in enumerate(batches)],
        "_chunk INT, batch_id BIGINT, watermark STRING, late_watermark STRING, dropped_by_spark BIGINT") \
        .withColumn("watermark", F.to_timestamp("watermark")) \
        .withColumn("late_watermark", F.to_timestamp("late_watermark"))
    # One row per replayed batch: bounded by the ``chunks`` parameter.
    tagged = rows.withColumn("_chunk", chunk_of).join(F.broadcast(info), "_chunk")
    late = tagged.where(F.col("timestamp") < F.col("watermark"))
    return late.select(F.lit(name).alias("stream"), "seq", "timestamp", "batch_id", "watermark",
                       "late_watermark", (F.col("timestamp") < F.col("late_watermark")).alias("dropped"),
                       "dropped_by_spark", F.lit(state_after).cast("bigint").alias("state_rows_after_close"),
                       F.lit(marker_state_rows).cast("bigint").alias("marker_state_rows"))


"""The running application, its key index, and table maintenance across sessions."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from marketlens.operators import windows as W
from marketlens.operators.prices import canonical_pairs
from marketlens.streaming.app import daily_counts, start_app
from marketlens.streaming.ingest import TABLES, accepted
from marketlens.streaming.sinks import KeyIndex, split_writer
from support import data_dir


def run_until_idle(spark, folder, work):
    queries = start_app(spark, folder, work)
    for query in queries:
        query.processAllAvailable()
    assert len(queries) == 6 and all(query.isActive for query in queries)
    for query in queries:
        query.stop()


def expected_counts(spark, records):
    """Accepted records per table and day, and the windows that end 2 minutes before the latest row of their stream."""
    tables = {table: accepted(records, topic) for topic, table in TABLES.items()}
    mentions = W.article_mentions(tables["article_data"].withColumn("seq", F.lit(0))).where("sentiment_score IS NOT NULL")
    latest = lambda rows: rows.agg(F.max("timestamp") - F.expr("INTERVAL 2 MINUTES")).first()[0]
    tickers = canonical_pairs(tables["ticker_data"])
    tables["sentiment_data"] = W.sentiment_windows(mentions).where(F.col("timestamp") <= latest(mentions))
    tables["prediction_data"] = W.moving_average_forecast(W.price_windows(tickers)).where(F.col("timestamp") <= latest(tickers))
    return {(name, r.day): r["count"] for name, rows in tables.items()
            for r in rows.groupBy(F.to_date("timestamp").alias("day")).count().collect()}


def test_application_stops_and_goes_on_as_topics_grow(spark, tmp_path):
    records = spark.read.parquet(os.path.join(data_dir("0.001"), "topic_records.parquet"))
    cuts = [F.lit("2024-03-08").cast("timestamp"), F.lit("2024-03-19").cast("timestamp")]
    parts = [records.where(F.col("kafka_ts") < cuts[0]), records.where((F.col("kafka_ts") >= cuts[0]) & (F.col("kafka_ts") < cuts[1])),
             records.where(F.col("kafka_ts") >= cuts[1])]
    grown, whole = str(tmp_path / "grown"), str(tmp_path / "whole")
    for part in parts:
        part.write.mode("append").parquet(f"{grown}/topics")
        run_until_idle(spark, f"{grown}/topics", grown)
    records.write.parquet(f"{whole}/topics")
    run_until_idle(spark, f"{whole}/topics", whole)
    found = [{(r.table_name, r.day): r.row_count for r in daily_counts(spark, work).collect()} for work in (grown, whole)]
    assert found[0] == found[1] == expected_counts(spark, records)
    rejected = sum(spark.read.parquet(f"{grown}/{table}_rejects").count() for table in TABLES.values())
    kept = sum(n for (table, _), n in found[0].items() if table in TABLES.values())
    assert kept + rejected == records.select("topic", "partition", "offset").distinct().count()


def test_records_delivered_again_are_found_in_the_index(spark, tmp_path):
    table, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    rows = lambda offsets: spark.createDataFrame([(p, o, ["bad"] if o % 5 == 0 else []) for p in (0, 1) for o in offsets],
                                                 "partition int, offset long, reasons array<string>")
    stored = lambda: sorted(tuple(r) for path in (table, rejects) for r in spark.read.parquet(path).select("partition", "offset").collect())
    write = split_writer(table, rejects, index=KeyIndex(f"{table}_keys", 10))
    for batch, offsets in enumerate([range(12), range(8, 30), [3, 3, 29, 30], range(100, 104)]):
        write(rows(offsets), batch)
    expected = [(p, o) for p in (0, 1) for o in [*range(31), *range(100, 104)]]
    assert stored() == sorted(expected)
    # A batch that failed between the table and the index is repeated after a restart.
    spark.createDataFrame([(0, 201)], "partition int, offset long").write.mode("append").parquet(table)
    write = split_writer(table, rejects, index=KeyIndex(f"{table}_keys", 10))
    write(rows([200, 201]), 4)
    write(rows([5, 201, 202]), 5)
    assert stored() == sorted(expected + [(p, o) for p in (0, 1) for o in (200, 201, 202)])
    # A table from before there was an index gets one.
    write = split_writer(table, rejects, index=KeyIndex(str(tmp_path / "new"), 10))
    write(rows([300]), 6)
    write(rows([7, 301]), 7)
    assert stored() == sorted(expected + [(p, o) for p in (0, 1) for o in (200, 201, 202, 300, 301)])


def test_index_reads_only_the_blocks_of_a_batch(spark, tmp_path):
    index = KeyIndex(str(tmp_path / "keys"), 10)
    keys = lambda offsets: spark.createDataFrame([(0, o) for o in offsets], "partition int, offset long")
    index.add(keys(range(1000)))
    held = index.held(keys([42, 47, 995]))
    assert sorted(r.offset for r in held.collect()) == [*range(40, 50), *range(990, 1000)]
    assert len(held.inputFiles()) == 2


MAINTENANCE = """
import sys
from marketlens.operators import rollups as RU
from marketlens.plans.storage import hourly_ohlc
from marketlens.session import build_session

ticks, rollup, base = sys.argv[1:]
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
swept = RU.apply_retention(spark, RU.register_table(spark, ticks, "t"), "2024-03-31", "10 days")
name = RU.register_table(spark, rollup, "r")
before = spark.table(name).count()
RU.refresh_rollup(spark, spark.read.parquet(base), name, hourly_ohlc, "2024-03-20")
print("FOUND", swept["kept_rows"], swept["removed_rows"], before, spark.table(name).count())
"""


def test_retention_and_refresh_hold_in_the_next_session(spark, tmp_path):
    from marketlens.operators import rollups as RU
    from marketlens.plans.storage import hourly_ohlc

    base = os.path.join(data_dir("0.01"), "ticks.parquet")
    ticks, paths = spark.read.parquet(base), [str(tmp_path / "ticks"), str(tmp_path / "rollup")]
    RU.write_timeseries(ticks, paths[0])
    RU.write_rollup(hourly_ohlc(ticks.where("seq % 2 = 0")), paths[1])
    root = os.path.dirname(os.path.dirname(RU.__file__))
    env = os.environ | {"PYTHONPATH": os.path.dirname(root)}
    found = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", MAINTENANCE, *paths, base], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
        assert "FOUND" in done.stdout, done.stderr[-2000:]
        found.append([int(x) for x in done.stdout.split("FOUND")[1].split()])
    cut = dt.datetime(2024, 3, 21, tzinfo=dt.timezone.utc)
    old = ticks.where(F.col("timestamp") < F.lit(cut)).count()
    assert [f[:2] for f in found] == [[ticks.count() - old, old], [ticks.count() - old, 0]]
    assert found[0][2] < found[0][3] == found[1][2] == found[1][3]

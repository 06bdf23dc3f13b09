"""Stored tables and parsers keep every valid row: repeated appends, trailing text, odd feeds, far times."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import rollups
from marketlens.sources import frames, messages
from marketlens.sources.tables import read_table, table_path
from marketlens.plans.streams import run_tick_changes
from marketlens.streaming.app import run_app


def test_appends_to_one_day_add_up(spark, tmp_path):
    path = str(tmp_path / "trades")
    at = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, at + dt.timedelta(days=i % 2), "XBT/USD") for i in range(6)]
    for part in (rows[:3], rows[3:]):
        rollups.write_timeseries(spark.createDataFrame(part, "seq long, timestamp timestamp, pair string"), path)
    assert sorted(r.seq for r in spark.read.parquet(path).collect()) == list(range(6))
    table = rollups.register_table(spark, path, "swept_trades")
    now = at + dt.timedelta(days=1)
    assert rollups.apply_retention(spark, table, now, "1 hour") == {"kept_rows": 3, "removed_rows": 3}
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["date=2024-03-02"]
    assert rollups.apply_retention(spark, table, now, "1 hour") == {"kept_rows": 3, "removed_rows": 0}


def test_retention_rewrites_the_day_of_the_cut(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, at + dt.timedelta(hours=6 * i), "XBT/USD") for i in range(8)]
    rollups.write_timeseries(spark.createDataFrame(rows, "seq long, timestamp timestamp, pair string"), str(tmp_path / "t"))
    table = rollups.register_table(spark, str(tmp_path / "t"), "cut_trades")
    for removed in (2, 0):
        assert rollups.apply_retention(spark, table, rows[2][1], "0 hours") == {"kept_rows": 6, "removed_rows": removed}
    assert sorted(r.seq for r in spark.table(table).collect()) == list(range(2, 8))


def test_text_after_a_json_value_is_rejected(spark):
    values = ['{"a": 1}', '{"a": 1} junk', "[1]", "{", None, '{"a": 1}, {"a": 2}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(messages.is_json_object("value")).collect()] == [True] + [False] * 5
    frame = '[1, {"c": ["5"]}, "ticker", "XBT/USD"]'
    df = spark.createDataFrame([(1, None, frame), (2, None, frame + " junk"), (3, None, frame.replace('"', "'"))],
                               "seq long, received_at timestamp, value string")
    assert [r.seq for r in frames.classify_frames(df).collect()] == [1]


def test_times_out_of_range_are_null(spark):
    df = spark.createDataFrame([(1.7e9,), (1.7e18,)], "s double").select(F.col("s").cast("decimal(38, 6)").alias("s"))
    assert [r[0] is None for r in df.select(messages.epoch_to_timestamp(F.col("s"))).collect()] == [False, True]


def test_application_goes_on_with_later_input(spark, tmp_path):
    from support import data_dir

    base = data_dir("0.001")
    ticks = read_table(spark, base, "ticks")
    middle = ticks.select(F.percentile_approx("timestamp", 0.5)).first()[0]
    halves = [ticks.where(F.col("timestamp") < middle), ticks.where(F.col("timestamp") >= middle)]

    def forecasts(name, parts):
        path = str(tmp_path / name)
        for part in parts:
            for half in part:
                half.coalesce(1).write.mode("append").parquet(f"{path}-ticks")
            tables = run_app(spark, table_path(base, "topic_records"), f"{path}-ticks", path)
        return spark.read.parquet(tables["prediction_data"]).count()

    assert forecasts("twice", [halves[:1], halves[1:]]) == forecasts("once", [halves]) > 0


def test_tick_changes_do_not_depend_on_the_batches(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, at, "BTC/USD" if i % 3 else "XBT/USD", 100.0 + i * i % 7, None, None, None) for i in range(12)]
    # In pieces: a repeated row in the second, a row behind later ones in the third.
    parts = [rows[:4], rows[3:6] + rows[7:8], [rows[6]] + rows[8:]]
    schema = "seq long, timestamp timestamp, pair string, last double, bid double, ask double, volume_24h double"
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "ticks"))
    got = {r.seq: r.change for r in spark.read.parquet(run_tick_changes(spark, str(tmp_path / "ticks"), str(tmp_path / "w"), 1)).collect()}
    prices = [r[3] for r in rows]
    before = {i: i - 1 for i in range(1, 12)} | {7: 5, 8: 7}
    assert got == {0: None, 6: None} | {i: (prices[i] - prices[j]) / prices[j] * 100 for i, j in before.items() if i != 6}

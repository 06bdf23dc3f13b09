import json

from pyspark.sql import functions as F

from marketlens.operators import rollups as RU
from marketlens.plans import storage as ST
from marketlens.session import run_dir
from marketlens.sources import schemas
from support import assert_frames_match


def test_layout_write_reads_back_all_rows(spark, sf_dir, con):
    out = ST.timeseries_layout_write(spark, sf_dir)
    expected = con.execute("SELECT seq, timestamp, pair, price, volume, side, "
                           "CAST(timestamp AS DATE) AS date FROM trades").df()
    assert_frames_match(out.toPandas(), expected)


def test_message_encoding_round_trip(spark, sf_dir):
    msgs = ST.message_encoding(spark, sf_dir)
    ticks = spark.read.parquet(f"{sf_dir}/ticks.parquet")
    decoded = msgs.select("seq", "key", F.from_json("value", schemas.TICKER_MESSAGE).alias("m"))
    back = decoded.select(
        "seq", F.timestamp_micros((F.col("m.timestamp") * 1_000_000).cast("long")).alias("timestamp"),
        "m.pair", "m.last", "m.bid", "m.ask", "m.volume_24h")
    assert back.count() == ticks.count()
    assert back.exceptAll(ticks.select(*back.columns)).count() == 0
    assert ticks.select(*back.columns).exceptAll(back).count() == 0
    row = msgs.first()
    assert set(json.loads(row.value)) == {"pair", "last", "bid", "ask", "volume_24h", "timestamp"}
    nulls = msgs.where(F.col("value").contains("null")).first()
    assert nulls is not None and '"bid":null' in nulls.value or '"ask":null' in nulls.value \
        or '"volume_24h":null' in nulls.value


def test_rollup_refresh_only_touches_its_range(spark, sf_dir):
    ticks = spark.read.parquet(f"{sf_dir}/ticks.parquet")
    path = f"{run_dir(spark, 'test-rollup')}/r"
    cut = ticks.select(F.median("seq")).first()[0]
    RU.write_rollup(ST.hourly_ohlc(ticks.where(F.col("seq") <= cut)), path)
    prior = spark.read.parquet(path).drop(RU.BUCKET_PARTITION).toPandas()
    table = RU.register_table(spark, path, "refreshed_rollup")
    now = "2024-03-20 00:00"
    once = ST.refresh_ohlc_rollup(spark, sf_dir, table, now).toPandas()
    twice = ST.refresh_ohlc_rollup(spark, sf_dir, table, now).toPandas()
    assert_frames_match(once, twice)
    lo, hi = "2024-03-19 20:00:00", "2024-03-19 23:00:00"

    def outside(df):
        b = df["bucket"].astype("datetime64[us]")
        return df[(b < lo) | (b >= hi)]
    assert_frames_match(outside(once), outside(prior))
    full = ST.hourly_ohlc(ticks).toPandas()

    def inside(df):
        b = df["bucket"].astype("datetime64[us]")
        return df[(b >= lo) & (b < hi)]
    assert_frames_match(inside(once), inside(full))


def test_newest_rows_are_read_from_the_newest_day_back(spark, sf_dir, tmp_path):
    from marketlens.operators.history import newest, newest_stored

    ticks = spark.read.parquet(f"{sf_dir}/ticks.parquet")
    path = str(tmp_path / "ticks")
    RU.write_timeseries(ticks, path)
    table = RU.register_table(spark, path, "ticks_by_day")
    rows = lambda df: [tuple(r) for r in df.orderBy("rank").collect()]
    rare = F.col("pair") == ticks.groupBy("pair").count().orderBy("count", "pair").first().pair
    for limit, key in ((5, None), (700, None), (3, rare), (10**6, rare)):
        assert rows(newest_stored(spark, table, limit, key)) == rows(newest(ticks if key is None else ticks.where(key), limit))
    # A broken file in the oldest day, made for the test, would end any query that reads it.
    oldest = min((tmp_path / "ticks").glob("date=*"))
    (oldest / "part-broken.parquet").write_bytes(b"no Parquet file")
    spark.catalog.refreshTable(table)
    assert rows(newest_stored(spark, table, 700)) == rows(newest(ticks, 700))

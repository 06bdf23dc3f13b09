"""Candles corrected by late ticks: against SQL, over instalments with stops, and with a batch that runs twice."""

import pytest

from marketlens.operators.prices import canonical_pairs
from marketlens.plans import streams
from marketlens.plans.market import hourly_candles
from marketlens.sources import schemas
from marketlens.sources.tables import read_table
from marketlens.streaming.corrections import correct_batch, corrected_candles, published_candles, start_corrections
from marketlens.streaming.sinks import run_available
from support import assert_frames_match, check_against_sql


def test_candle_corrections(spark, sf_dir, con):
    assert check_against_sql(streams.candle_corrections(spark, sf_dir), con, streams.CANDLE_CORRECTIONS_SQL) > 10


def test_instalments_give_the_same_candles(spark, sf_dir, con, tmp_path):
    ticks, source, work = read_table(spark, sf_dir, "ticks"), str(tmp_path / "in"), str(tmp_path / "work")
    for low, high in ((0, 900), (901, 2500), (2400, 10**9)):  # some ticks are sent again
        ticks.where(f"seq BETWEEN {low} AND {high}").coalesce(1).write.mode("append").parquet(source)
        run_available(start_corrections(spark.readStream.schema(schemas.TICKS).parquet(source), work, available_now=True))
    check_against_sql(corrected_candles(spark, work), con, streams.CANDLE_CORRECTIONS_SQL)
    late = spark.read.parquet(f"{work}/late_ticks")
    assert late.count() == corrected_candles(spark, work).selectExpr("sum(late_ticks)").first()[0] > 0
    stored, whole = published_candles(spark, work), hourly_candles(spark, sf_dir)
    own = whole.join(stored.select("bucket", "pair"), ["bucket", "pair"], "left_semi").select(stored.columns)
    assert_frames_match(stored.toPandas(), own.toPandas())
    assert 0 < whole.count() - stored.count() < 600  # the last hours of each pair are still open


@pytest.mark.parametrize("repeats", [1, 2])
def test_a_repeated_batch_counts_once(spark, sf_dir, con, tmp_path, repeats):
    ticks = canonical_pairs(read_table(spark, sf_dir, "ticks")).select("seq", "timestamp", "pair", "last", "volume_24h")
    for batch_id, part in enumerate((ticks.where("seq < 2000"), ticks.where("seq >= 2000"))):
        for _ in range(repeats):
            correct_batch(part, batch_id, str(tmp_path))
    check_against_sql(corrected_candles(spark, str(tmp_path)), con, streams.CANDLE_CORRECTIONS_SQL)

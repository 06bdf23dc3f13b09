import json

import pytest
from pyspark.sql import functions as F

from marketlens.operators import windows as W
from marketlens.plans import streams as S
from marketlens.session import run_dir
from marketlens.sources import messages as M
from marketlens.streaming.app import run_app, table_counts
from marketlens.streaming.ingest import accepted, run_ingest
from marketlens.streaming.sinks import read_table_dir
from support import assert_frames_match


def _records(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/topic_records.parquet")


@pytest.mark.parametrize("topic,job", [("rawticker", S.ticker_ingest_job), ("rawtrade", S.trade_ingest_job),
                                       ("rawarticle", S.article_ingest_job), ("rawalert", S.alert_ingest_job)])
def test_ingest_stream_equals_batch(spark, sf_dir, topic, job):
    streamed = job(spark, sf_dir)
    batch = accepted(_records(spark, sf_dir), topic)
    assert_frames_match(streamed.toPandas(), batch.toPandas())


def test_alert_ingest_reads_both_shapes(spark, sf_dir, con):
    got = {(r.partition, r.offset): r for r in S.alert_ingest_job(spark, sf_dir).collect()}
    expected = {}
    rows = con.execute("""SELECT DISTINCT "partition", "offset", value FROM topic_records
                          WHERE topic = 'rawalert'""").fetchall()
    for part, off, value in rows:
        try:
            m = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(m, dict):
            continue
        change = m.get("change") if "change" in m else m.get("value")
        ts = m.get("timestamp")
        pair, last, th = m.get("pair"), m.get("last"), m.get("threshold")
        if None in (pair, last, change, th, ts) or len(pair) > 20:
            continue
        expected[(part, off)] = (pair, last, change, th, "PRICE_UP" if change > 0 else "PRICE_DOWN")
    assert {k: (r.pair, r.last_price, r.change_percent, r.threshold, r.alert_type) for k, r in got.items()} \
        == expected


def test_ingest_restart_adds_nothing_and_loses_nothing(spark, sf_dir):
    work = run_dir(spark, "restart-test")
    src = f"{work}/records"
    recs = _records(spark, sf_dir).withColumn("_part", F.col("offset") % 3)
    for i in range(3):
        recs.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(src)
        table = run_ingest(spark, src, "rawtrade", work)
    again = run_ingest(spark, src, "rawtrade", work)
    assert again == table
    streamed = read_table_dir(spark, table).select("partition", "offset", "timestamp", "pair", "price",
                                                 "volume", "side")
    batch = accepted(_records(spark, sf_dir), "rawtrade")
    assert_frames_match(streamed.toPandas(), batch.toPandas())


def test_tick_change_stream_matches_arrival_order(spark, sf_dir, con):
    got = {r.seq: r for r in S.tick_change_stream(spark, sf_dir).collect()}
    rows = con.execute("""SELECT DISTINCT seq, array_to_string(list_transform(string_split(upper(trim(pair)), '/'),
        lambda t: CASE WHEN t = 'BTC' THEN 'XBT' ELSE t END), '/') AS pair, last FROM ticks ORDER BY seq""").fetchall()
    last = {}
    assert len(got) == len(rows)
    for seq, pair, price in rows:
        prev = last.get(pair)
        change = None if prev in (None, 0) else (price - prev) / prev * 100
        r = got[seq]
        assert r.pair == pair
        assert (r.change is None and change is None) or r.change == pytest.approx(change, rel=1e-12)
        assert r.is_alert == (change is not None and abs(change) >= 0.5)
        last[pair] = price


def test_sentiment_window_job_equals_batch(spark, sf_dir):
    streamed = S.sentiment_window_job(spark, sf_dir)
    arts = accepted(_records(spark, sf_dir), "rawarticle").withColumn("seq", F.lit(0).cast("long"))
    batch = W.sentiment_windows(W.article_mentions(arts))
    assert_frames_match(streamed.toPandas(), batch.toPandas())


def test_forecast_window_job_equals_batch(spark, sf_dir):
    from marketlens.operators.prices import distinct_canonical

    streamed = S.forecast_window_job(spark, sf_dir)
    ticks = distinct_canonical(spark.read.parquet(f"{sf_dir}/ticks.parquet"), ["seq", "timestamp", "pair", "last"])
    batch = W.moving_average_forecast(W.price_windows(ticks))
    assert_frames_match(streamed.toPandas(), batch.toPandas(), rel=1e-9, abs_tol=1e-9)


def test_stream_app_counts_match_jobs_and_resume(spark, sf_dir):
    work = run_dir(spark, "app-test")
    records, ticks = f"{sf_dir}/topic_records.parquet", f"{sf_dir}/ticks.parquet"
    counts = {r.table_name: r.row_count for r in table_counts(spark, run_app(spark, records, ticks, work, close_windows=True)).collect()}
    assert counts["ticker_data"] == S.ticker_ingest_job(spark, sf_dir).count()
    assert counts["alert_data"] == S.alert_ingest_job(spark, sf_dir).count()
    assert counts["prediction_data"] == S.forecast_window_job(spark, sf_dir).count()
    assert counts["sentiment_data"] == S.sentiment_window_job(spark, sf_dir).count()
    again = {r.table_name: r.row_count
             for r in table_counts(spark, run_app(spark, records, ticks, work, close_windows=False)).collect()}
    assert again == counts


def test_encode_decode_round_trip_of_trade_messages(spark):
    rows = [(1, "2024-03-01 00:00:00.123456", "XBT/USD", 100.5, 0.2, "b"),
            (2, "2024-03-01 00:00:01", "ETH/USD", None, 0.1, "s")]  # made up for the test
    df = spark.createDataFrame(rows, "seq long, ts string, pair string, price double, volume double, side string") \
        .withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    enc = M.encode_messages(df, ["pair", "price", "volume", "timestamp", "side"], carry=["seq"])
    recs = enc.select(F.lit("rawtrade").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                      "value")
    back = M.decode_trades(recs).orderBy("offset").collect()
    assert [(r.pair, r.price, r.volume, r.side) for r in back] == [("XBT/USD", 100.5, 0.2, "b"),
                                                                   ("ETH/USD", None, 0.1, "s")]
    assert [r.timestamp for r in back] == [r.timestamp for r in df.orderBy("seq").collect()]


def test_late_row_report_is_consistent(spark, sf_dir):
    rows = S.late_row_drops(spark, sf_dir).collect()
    for r in rows:
        assert r.timestamp < r.watermark
        assert r.dropped == (r.timestamp < r.late_watermark)
        assert r.state_rows_after_close == r.marker_state_rows
    per_batch = {}
    for r in rows:
        per_batch.setdefault((r.stream, r.batch_id), [0, r.dropped_by_spark])[0] += int(r.dropped)
    assert all(mine <= spark_count or spark_count == 0 and mine == 0 for mine, spark_count in per_batch.values())


def test_failure_streak_stream_equals_batch(spark, sf_dir):
    from marketlens.plans import metrics as Q

    assert_frames_match(S.failure_streaks_job(spark, sf_dir).toPandas(),
                        Q.failure_streaks(spark, sf_dir).toPandas())


def test_sustained_alert_stream_equals_batch(spark, sf_dir):
    from marketlens.plans import metrics as Q

    assert_frames_match(S.sustained_alert_stream(spark, sf_dir).toPandas(),
                        Q.sustained_metric_alerts(spark, sf_dir).toPandas())


def test_exchange_feed_stream_equals_batch(spark, sf_dir):
    from marketlens.plans import exchange as X

    assert_frames_match(S.exchange_feed_stream(spark, sf_dir).toPandas(),
                        X.exchange_feed_job(spark, sf_dir).toPandas())


@pytest.mark.parametrize("job,sql", [(S.article_ingest_job, S.ARTICLE_INGEST_JOB_SQL),
                                     (S.sentiment_window_job, S.SENTIMENT_WINDOW_JOB_SQL),
                                     (S.ticker_ingest_job, S.TICKER_INGEST_JOB_SQL),
                                     (S.trade_ingest_job, S.TRADE_INGEST_JOB_SQL),
                                     (S.alert_ingest_job, S.ALERT_INGEST_JOB_SQL)])
def test_ingest_jobs_match_sql(spark, sf_dir, con, job, sql):
    from support import check_against_sql

    check_against_sql(job(spark, sf_dir), con, sql, rel=1e-7, abs_tol=1e-7)


def test_forecast_window_job_matches_sql(spark, sf_dir, con):
    from marketlens.plans import news as N
    from support import check_against_sql

    check_against_sql(S.forecast_window_job(spark, sf_dir), con, N.FORECAST_WINDOWS_SQL, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("job,sql", [(S.tick_change_stream, S.TICK_CHANGE_STREAM_SQL),
                                     (S.stream_app_run, S.STREAM_APP_RUN_SQL)])
def test_stream_results_match_sql(spark, sf_dir, con, job, sql):
    from support import check_against_sql

    check_against_sql(job(spark, sf_dir), con, sql)

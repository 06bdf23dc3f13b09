"""The streaming application: four ingest streams and two analytics streams.

``start_app`` keeps all six running on the topics. ``run_app`` processes what
is there and ends: it starts the ingest streams (ticker, trade, article, alert
topics) and the forecast stream over stored ticks together, each with its own
checkpoint under ``work_dir``; when all available input is processed the
sentiment stream runs over the article table they wrote. If any query fails, all are
stopped and the failure is raised. Running again with the same
``work_dir`` resumes from the checkpoints: batch outputs are idempotent, so
nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.timeutil import utc_date
from marketlens.sources import messages as M
from marketlens.sources import schemas
from marketlens.sources.tables import read_existing, stream_source_path
from marketlens.streaming import windows as SW
from marketlens.streaming.ingest import TABLES, start_ingest
from marketlens.streaming.sinks import read_table_dir

OUTPUT_TABLES = ["ticker_data", "trade_data", "article_data", "alert_data", "sentiment_data", "prediction_data"]
ANALYTICS = ["prediction_data", "sentiment_data"]


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; on the first failure stop the others and raise it."""
    pending = list(queries)
    while pending:
        try:
            spark.streams.awaitAnyTermination()
        except StreamingQueryException:
            pass  # which query failed, and whether it is one of these, shows below
        spark.streams.resetTerminated()
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                if q.exception() is not None:
                    for other in pending:
                        other.stop()
                    raise RuntimeError(f"streaming query {q.name} failed") from q.exception()


def _start_ingests(spark: SparkSession, records_path: str, work_dir: str, available_now: bool) -> list[StreamingQuery]:
    return [start_ingest(M.read_topic(spark, topic, source="files", path=records_path), topic, f"{work_dir}/{table}",
                         f"{work_dir}/{table}_rejects", f"{work_dir}/_checkpoints/{table}", available_now)
            for topic, table in TABLES.items()]


def _start_analytics(spark: SparkSession, name: str, ticks_path: str, work_dir: str, available_now: bool) -> StreamingQuery:
    """Start the forecast stream over ticks or the sentiment stream over the article table."""
    forecast = name == "prediction_data"
    schema = SW.TICK_ROWS if forecast else SW.ARTICLE_ROWS
    control = SW.control_stream(spark, f"{work_dir}/_control/{name}", schema)
    if forecast:
        rows = spark.readStream.schema(schemas.TICKS).parquet(stream_source_path(ticks_path))
    else:
        rows = spark.readStream.schema(schema).parquet(f"{work_dir}/article_data")
    build = SW.forecast_stream if forecast else SW.sentiment_stream
    return SW.start_windowed(build(rows.select(*control.columns).unionByName(control)), f"{work_dir}/{name}",
                             f"{work_dir}/_checkpoints/{name}", name, available_now)


def start_app(spark: SparkSession, records_path: str, work_dir: str) -> list[StreamingQuery]:
    """Start all six streams on the topics together and keep them running as records arrive.

    The forecast and sentiment streams follow the ticker and article topics
    and count the records that the ingest streams accept. A window is stored
    once it is 2 minutes behind the latest time among its stream's rows.

    Pass the queries to ``await_all`` to wait on them: it stops all when one
    fails. Stopped queries go on from their checkpoints when the application
    is started again with the same ``work_dir``.
    """
    spark.streams.resetTerminated()  # failures of earlier queries are not this application's
    topic = lambda name: M.read_topic(spark, name, source="files", path=records_path)
    windowed = {"prediction_data": SW.accepted_forecasts(topic("rawticker")), "sentiment_data": SW.accepted_sentiment(topic("rawarticle"))}
    return [*_start_ingests(spark, records_path, work_dir, False),
            *(SW.start_windowed(rows, f"{work_dir}/{name}", f"{work_dir}/_checkpoints/{name}", name, False) for name, rows in windowed.items())]


def daily_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """``table_name, day, row_count``: rows of the application's tables per UTC day of their time."""
    counts = spark.createDataFrame([], "table_name STRING, day DATE, row_count BIGINT")
    for name in OUTPUT_TABLES:
        rows = read_existing(spark, f"{work_dir}/{name}", "timestamp TIMESTAMP")
        if rows is not None:
            counts = counts.union(rows.groupBy(F.lit(name), utc_date("timestamp").alias("day")).count())
    return counts


def run_app(spark: SparkSession, records_path: str, ticks_path: str, work_dir: str,
            close_windows: bool = False) -> dict[str, str]:
    """Run the six streams over all available input; returns each output table's folder.

    The four ingest streams and the forecast stream run at once; the
    sentiment stream then reads the article table. Windows that later input
    may still reach stay open for the next run. ``close_windows`` closes them
    with an end-of-input marker; every later row would then be late, so it is
    only for a finite replay whose ``work_dir`` is not used again.
    """
    def analytics(name):
        return _start_analytics(spark, name, ticks_path, work_dir, True)

    spark.streams.resetTerminated()  # failures of earlier queries are not this application's
    await_all(spark, [*_start_ingests(spark, records_path, work_dir, True), analytics("prediction_data")])
    await_all(spark, [analytics("sentiment_data")])
    if close_windows:
        SW.close_input(spark, f"{work_dir}/_control/prediction_data", SW.tick_marker(spark))
        SW.close_input(spark, f"{work_dir}/_control/sentiment_data", SW.article_marker(spark))
        await_all(spark, [analytics(name) for name in ANALYTICS])
    return {t: f"{work_dir}/{t}" for t in OUTPUT_TABLES}


def table_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row count of each output table (end-of-input markers excluded)."""
    rows = []
    for name in OUTPUT_TABLES:
        df = read_table_dir(spark, tables[name])
        if name == "sentiment_data":
            df = df.where(df.crypto_symbol != SW.END_KEY)
        if name == "prediction_data":
            df = df.where(df.pair != SW.END_KEY)
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")

"""Stream jobs run to completion over the stored inputs.

Each query replays its input folder through the streaming job (trigger
``availableNow``), writing into a fresh run folder under the session's shared
folder, and returns the table the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.news import ENTRY_COLUMNS
from marketlens.operators.prices import ALERT_THRESHOLD, canonical_pairs
from marketlens.plans.market import EXCHANGE_PAIR_SQL
from marketlens.session import run_dir
from marketlens.sources import schemas
from marketlens.sources.feeds import feed_entries
from marketlens.sources.messages import encode_alerts
from marketlens.sources.tables import stream_source_path, table_path
from marketlens.streaming import windows as SW
from marketlens.streaming.changes import alert_rows, batch_changes
from marketlens.streaming.corrections import corrected_candles, start_corrections
from marketlens.streaming.ingest import INGESTS, run_ingest
from marketlens.streaming.sinks import append_once, file_sink, read_table_dir, run_available
from marketlens.streaming.state import first_entries_stream


# Files a micro-batch of ticks or frames reads at most.
FILES_PER_BATCH = 1000


def _ingest(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    work = run_dir(spark, f"ingest-{topic}")
    table = run_ingest(spark, table_path(base_dir, "topic_records"), topic, work)
    return read_table_dir(spark, table).select(*INGESTS[topic][2])


def ticker_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticker topic streamed, decoded, validated and appended to the ticker table."""
    return _ingest(spark, base_dir, "rawticker")


def trade_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade topic streamed, decoded, validated and appended to the trade table."""
    return _ingest(spark, base_dir, "rawtrade")


def article_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article topic streamed, flattened, validated and appended to the article table."""
    return _ingest(spark, base_dir, "rawarticle")


def alert_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert topic streamed; both message shapes accepted, complete alerts appended."""
    return _ingest(spark, base_dir, "rawalert")


def _stream_of(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(path))


def _run(query) -> None:
    run_available(query)


def tick_change_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live tick changes against each pair's previously arrived tick, alerts sent to the alert topic.

    The last price per pair is kept after every micro-batch; a restart
    continues from it.
    """
    table = run_tick_changes(spark, table_path(base_dir, "ticks"), run_dir(spark, "tick-changes"))
    return read_table_dir(spark, table).select("seq", "pair", "timestamp", "last", "change", "is_alert")


def run_tick_changes(spark: SparkSession, ticks_path: str, work: str, max_files: int = FILES_PER_BATCH) -> str:
    """Stream a folder of ticks into changes and alert messages under ``work``; returns the table of changes."""
    ticks = canonical_pairs(_stream_of(spark, ticks_path, schemas.TICKS, max_files)).select("seq", "pair", "timestamp", "last")
    table, alerts = f"{work}/tick_changes", f"{work}/rawalert"

    def write(df, batch_id):
        changes = batch_changes(df, batch_id, f"{work}/last_prices")
        changes = changes.withColumn("is_alert", F.coalesce(F.abs("change") >= ALERT_THRESHOLD, F.lit(False))).persist()
        try:
            encoded = encode_alerts(alert_rows(changes), carry=["seq"])
            append_once(changes, [(table, changes), (alerts, encoded)], ["seq"], "seq")
        finally:
            changes.unpersist()

    _run(ticks.writeStream.queryName("tick_changes").option("checkpointLocation", f"{work}/_checkpoint")
         .foreachBatch(write).trigger(availableNow=True).start())
    return table


def article_dedup_stream(spark: SparkSession, base_dir: str, horizon: str = "7 days") -> DataFrame:
    """Feed entries of a stream of fetches, each kept only at its first sighting.

    Seen identities stay in checkpointed state for ``horizon``.
    """
    work = run_dir(spark, "entry-dedup")
    fetches = _stream_of(spark, table_path(base_dir, "feed_fetches"), schemas.FEED_FETCHES)
    firsts = first_entries_stream(feed_entries(fetches), horizon)
    table = f"{work}/first_entries"
    _run(file_sink(firsts, table, f"{work}/_checkpoint", "entry_dedup"))
    return read_table_dir(spark, table).select(*ENTRY_COLUMNS)


def sentiment_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored articles from the article topic streamed into 3-minute sentiment means per symbol."""
    work = run_dir(spark, "sentiment-windows")
    articles_dir = run_ingest(spark, table_path(base_dir, "topic_records"), "rawarticle", work)
    return _sentiment_windows(spark, articles_dir, work)


def _sentiment_windows(spark: SparkSession, articles_dir: str, work: str) -> DataFrame:
    table = f"{work}/sentiment_data"

    def build(control):
        arts = (spark.readStream.schema(SW.ARTICLE_ROWS).parquet(articles_dir)
                .select(*[c.split()[0] for c in SW.ARTICLE_ROWS.split(", ")]))
        return SW.sentiment_stream(arts.unionByName(control))

    SW.run_closed(spark, build, SW.article_marker(spark), SW.ARTICLE_ROWS, work, table, "sentiment_windows")
    return read_table_dir(spark, table).where(F.col("crypto_symbol") != SW.END_KEY).select(
        "timestamp", "crypto_symbol", "sentiment_score", "sentiment_label", "source", "confidence")


def forecast_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks streamed into 3-minute windows sliding every 30 seconds as moving-average forecasts."""
    work = run_dir(spark, "forecast-windows")
    return _forecast_windows(spark, table_path(base_dir, "ticks"), work)


def _forecast_windows(spark: SparkSession, ticks_path: str, work: str) -> DataFrame:
    table = f"{work}/prediction_data"

    def build(control):
        ticks = _stream_of(spark, ticks_path, schemas.TICKS).select("seq", "timestamp", "pair", "last")
        return SW.forecast_stream(ticks.unionByName(control))

    SW.run_closed(spark, build, SW.tick_marker(spark), SW.TICK_ROWS, work, table, "forecast_windows")
    return read_table_dir(spark, table).where(F.col("pair") != SW.END_KEY).select(
        "timestamp", "crypto_symbol", "pair", "predicted_price", "actual_price", "model_name",
        "confidence_interval_low", "confidence_interval_high")


def stream_app_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming application run over all available input; final row count per output table."""
    from marketlens.streaming.app import run_app, table_counts

    work = run_dir(spark, "stream-app")
    tables = run_app(spark, table_path(base_dir, "topic_records"), table_path(base_dir, "ticks"), work,
                     close_windows=True)
    return table_counts(spark, tables)


def late_row_drops(spark: SparkSession, base_dir: str, chunks: int = 6) -> DataFrame:
    """Rows behind the 2-minute watermark in the forecast and sentiment streams, and what Spark drops.

    Ticks and stored articles are replayed in arrival order in ``chunks``
    micro-batches. Each row behind the watermark is reported with its batch,
    the watermark in force, whether Spark's late-input rule drops it, Spark's
    own drop count for the batch, and the state rows left after the input
    was closed (only the end marker's rows remain when state was evicted).
    """
    from marketlens.streaming.late import late_rows

    work = run_dir(spark, "late-rows")
    ticks = spark.read.parquet(table_path(base_dir, "ticks")).select("seq", "timestamp", "pair", "last")
    # The marker tick holds 6 sliding windows and 1 de-duplication key.
    tick_report = late_rows(spark, "forecast", ticks, SW.forecast_stream, SW.TICK_ROWS_SEQ,
                            SW.tick_marker(spark), work, chunks, marker_state_rows=7)
    arts = spark.read.parquet(table_path(base_dir, "articles")).select(
        "seq", "timestamp", "cryptocurrencies_mentioned", "sentiment_score", "sentiment_label", "website")

    def sentiment(stream):
        return SW.sentiment_stream(stream.drop("seq"))

    # The marker article holds one tumbling window.
    art_report = late_rows(spark, "sentiment", arts, sentiment, SW.ARTICLE_ROWS_SEQ,
                           SW.article_marker(spark, with_seq=True), work, chunks, marker_state_rows=1)
    return tick_report.unionByName(art_report)


def failure_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health-check samples streamed; the third failure in a row of each series, counted in state."""
    from marketlens.streaming.state import failure_streaks_stream

    work = run_dir(spark, "failure-streaks")
    samples = _stream_of(spark, table_path(base_dir, "metric_samples"),
                         "timestamp TIMESTAMP, name STRING, labels MAP<STRING,STRING>, value DOUBLE")
    checks = samples.where(F.col("name").isin("up", "producer_up"))
    table = f"{work}/failure_streaks"
    _run(file_sink(failure_streaks_stream(checks), table, f"{work}/_checkpoint", "failure_streaks"))
    return read_table_dir(spark, table).select("name", "labels_key", "timestamp")


def sustained_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric samples streamed through the alert rules; each unbroken run fires once, state per series."""
    from marketlens.plans.metrics import rules_frame
    from marketlens.streaming.state import sustained_alerts_stream

    work = run_dir(spark, "sustained-alerts")
    samples = _stream_of(spark, table_path(base_dir, "metric_samples"),
                         "timestamp TIMESTAMP, name STRING, labels MAP<STRING,STRING>, value DOUBLE")
    table = f"{work}/metric_alerts"
    _run(file_sink(sustained_alerts_stream(samples, rules_frame(spark)), table, f"{work}/_checkpoint",
                   "sustained_alerts"))
    return read_table_dir(spark, table).select("rule", "labels_key", "fired_at", "severity")


def exchange_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw exchange frames streamed into ticker, trade and alert messages on their topics.

    The last price per pair is kept after every micro-batch of tickers; every
    message is published as JSON keyed by pair (NULL fields kept) to a topic
    folder, each (topic, seq, pos) once. The ticker and trade queries run
    together and write to folders of their own.
    """
    from marketlens.plans.exchange import FEED_COLUMNS, encode_feed_messages, feed_rows, trade_rows
    from marketlens.sources.frames import classify_frames, ticker_frames, trade_frames

    work = run_dir(spark, "exchange-feed")
    frames = _stream_of(spark, table_path(base_dir, "market_frames"), schemas.MARKET_FRAMES, FILES_PER_BATCH)
    classified = classify_frames(frames)
    tickers = ticker_frames(classified).where(F.col("last").isNotNull())
    rows_dir, topic_dir = f"{work}/feed_rows", f"{work}/topics"

    def publish(df, batch_id):
        rows = feed_rows(batch_changes(df, batch_id, f"{work}/last_prices"), None).persist()
        try:
            append_once(rows, [(f"{rows_dir}/source=tickers", rows),
                               (f"{topic_dir}/source=tickers", encode_feed_messages(rows))],
                        ["topic", "seq", "pos"], "seq")
        finally:
            rows.unpersist()

    def publish_trades(df, batch_id):
        rows = trade_rows(df)
        append_once(rows, [(f"{rows_dir}/source=trades", rows),
                           (f"{topic_dir}/source=trades", encode_feed_messages(rows))],
                    ["topic", "seq", "pos"], "seq")

    q1 = (tickers.writeStream.queryName("feed_tickers").option("checkpointLocation", f"{work}/_ck_tickers")
          .foreachBatch(publish).trigger(availableNow=True).start())
    q2 = (trade_frames(classified).writeStream.queryName("feed_trades")
          .option("checkpointLocation", f"{work}/_ck_trades")
          .foreachBatch(publish_trades).trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    return read_table_dir(spark, rows_dir).select(*FEED_COLUMNS)


def news_scrape_stream(spark: SparkSession, base_dir: str, horizon: str = "7 days") -> DataFrame:
    """Fetched feeds streamed into article messages: first sightings (kept in state), cleaned,
    joined with the fetched pages, tagged and scored, and published on the article topic."""
    from marketlens.operators.news import encode_articles, enrich_entries

    work = run_dir(spark, "news-scrape")
    fetches = _stream_of(spark, table_path(base_dir, "feed_fetches"), schemas.FEED_FETCHES)
    pages = spark.read.parquet(table_path(base_dir, "web_pages"))
    messages = enrich_entries(first_entries_stream(feed_entries(fetches), horizon), pages)
    table, topic = f"{work}/articles", f"{work}/rawarticle"
    _run(file_sink(messages, table, f"{work}/_ck_articles", "news_articles"))
    _run(file_sink(encode_articles(read_table_stream(spark, table)), topic, f"{work}/_ck_topic",
                   "news_topic"))
    return read_table_dir(spark, table)


def read_table_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """A folder written by a file sink, read again as a stream (its schema from the files)."""
    return spark.readStream.schema(spark.read.parquet(table_dir).schema).parquet(table_dir)


def _ingest_sql(topic: str, fields: str, reject: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = '{topic}'),
o AS (SELECT "partition", "offset", try_cast(value AS JSON) AS j FROM r
      WHERE json_type(try_cast(value AS JSON)) = 'OBJECT'),
d AS (SELECT "partition", "offset", {fields} FROM o)
SELECT * FROM d WHERE NOT ({reject})
"""


_TS = ("make_timestamp(CAST(round(TRY_CAST(j->>'timestamp' AS DECIMAL(38,9)) * 1000000) AS BIGINT))"
       "::TIMESTAMPTZ")

TICKER_INGEST_JOB_SQL = _ingest_sql(
    "rawticker",
    f"{_TS} AS timestamp, j->>'pair' AS pair, TRY_CAST(j->>'last' AS DOUBLE) AS last, "
    "TRY_CAST(j->>'bid' AS DOUBLE) AS bid, TRY_CAST(j->>'ask' AS DOUBLE) AS ask, "
    "TRY_CAST(j->>'volume_24h' AS DOUBLE) AS volume_24h",
    "pair IS NULL OR length(pair) > 20 OR last IS NULL OR timestamp IS NULL")

TRADE_INGEST_JOB_SQL = _ingest_sql(
    "rawtrade",
    f"{_TS} AS timestamp, j->>'pair' AS pair, TRY_CAST(j->>'price' AS DOUBLE) AS price, "
    "TRY_CAST(j->>'volume' AS DOUBLE) AS volume, j->>'side' AS side",
    "pair IS NULL OR price IS NULL OR volume IS NULL OR timestamp IS NULL OR side IS NULL "
    "OR length(pair) > 20 OR length(side) > 1")

ALERT_INGEST_JOB_SQL = _ingest_sql(
    "rawalert",
    "make_timestamp(CAST(round(TRY_CAST(j->>'timestamp' AS DECIMAL(38,9)) "
    "/ CASE WHEN json_exists(j, '$.change') THEN 1000 ELSE 1 END * 1000000) AS BIGINT))::TIMESTAMPTZ AS timestamp, "
    "j->>'pair' AS pair, TRY_CAST(j->>'last' AS DOUBLE) AS last_price, "
    "TRY_CAST(CASE WHEN json_exists(j, '$.change') THEN j->>'change' ELSE j->>'value' END AS DOUBLE) "
    "AS change_percent, TRY_CAST(j->>'threshold' AS DOUBLE) AS threshold, "
    "CASE WHEN TRY_CAST(CASE WHEN json_exists(j, '$.change') THEN j->>'change' ELSE j->>'value' END AS DOUBLE) > 0 "
    "THEN 'PRICE_UP' ELSE 'PRICE_DOWN' END AS alert_type",
    "pair IS NULL OR last_price IS NULL OR change_percent IS NULL OR threshold IS NULL OR timestamp IS NULL "
    "OR length(pair) > 20")

ARTICLE_INGEST_JOB_SQL = _ingest_sql(
    "rawarticle",
    "make_timestamp(CAST(round(TRY_CAST(j->>'scraped_at' AS DECIMAL(38,9)) * 1000000) AS BIGINT))::TIMESTAMPTZ "
    "AS timestamp, j->>'id' AS article_id, j->>'title' AS title, j->>'url' AS url, j->>'website' AS website, "
    "coalesce(j->>'summary', j->'content'->>'text') AS summary, "
    "CAST(j->'cryptocurrencies_mentioned' AS VARCHAR[]) AS cryptocurrencies_mentioned, "
    "TRY_CAST(j->'sentiment'->>'score' AS DOUBLE) AS sentiment_score, "
    "j->'sentiment'->>'label' AS sentiment_label",
    "article_id IS NULL OR title IS NULL OR url IS NULL OR coalesce(length(article_id) > 255, false) "
    "OR coalesce(length(website) > 100, false) OR coalesce(length(sentiment_label) > 20, false)")

SENTIMENT_WINDOW_JOB_SQL = f"""
WITH a AS ({ARTICLE_INGEST_JOB_SQL}),
m AS (SELECT timestamp, unnest(cryptocurrencies_mentioned) AS crypto_symbol, sentiment_score FROM a
      WHERE sentiment_score IS NOT NULL),
g AS (SELECT time_bucket(INTERVAL 3 MINUTE, timestamp::TIMESTAMP)::TIMESTAMPTZ + INTERVAL 3 MINUTE AS timestamp,
             crypto_symbol, avg(sentiment_score) AS s FROM m GROUP BY 1, 2)
SELECT timestamp, crypto_symbol, s AS sentiment_score,
       CASE WHEN s > 0.6 THEN 'positive' WHEN s < 0.4 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
       'aggregated_articles' AS source, s AS confidence
FROM g
"""

TICK_CHANGE_STREAM_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) seq, array_to_string(list_transform(string_split(upper(trim(pair)), '/'),
             lambda x: CASE WHEN x = 'BTC' THEN 'XBT' ELSE x END), '/') AS pair, timestamp, last FROM ticks),
l AS (SELECT *, lag(last) OVER (PARTITION BY pair ORDER BY seq) AS prev FROM t),
c AS (SELECT seq, pair, timestamp, last, CASE WHEN prev = 0 THEN NULL ELSE (last - prev) / prev * 100 END AS change
      FROM l)
SELECT seq, pair, timestamp, last, change, coalesce(abs(change) >= 0.5, false) AS is_alert FROM c
"""


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


def _stream_app_sql() -> str:
    from marketlens.plans.news import FORECAST_WINDOWS_SQL

    parts = [("ticker_data", TICKER_INGEST_JOB_SQL), ("trade_data", TRADE_INGEST_JOB_SQL),
             ("article_data", ARTICLE_INGEST_JOB_SQL), ("alert_data", ALERT_INGEST_JOB_SQL),
             ("sentiment_data", SENTIMENT_WINDOW_JOB_SQL), ("prediction_data", FORECAST_WINDOWS_SQL)]
    return "\nUNION ALL\n".join(_count_sql(n, s) for n, s in parts)


STREAM_APP_RUN_SQL = _stream_app_sql()


def candle_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly candles stored as a tick stream completes them; those that late ticks have corrected, before and after."""
    work = run_dir(spark, "candle-corrections")
    run_available(start_corrections(_stream_of(spark, table_path(base_dir, "ticks"), schemas.TICKS, FILES_PER_BATCH), work, available_now=True))
    return corrected_candles(spark, work)


CANDLE_CORRECTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) *, {EXCHANGE_PAIR_SQL} AS p, date_trunc('hour', timestamp) AS bucket FROM ticks),
r AS (SELECT *, max(timestamp) OVER (PARTITION BY p ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM t),
m AS (SELECT *, coalesce(reached >= bucket + INTERVAL 62 MINUTE, false) AS late FROM r)
SELECT bucket, p AS pair, count(*) FILTER (WHERE late) AS late_ticks,
       arg_min(last, (timestamp, seq)) FILTER (WHERE NOT late) AS old_open, max(last) FILTER (WHERE NOT late) AS old_high,
       min(last) FILTER (WHERE NOT late) AS old_low, arg_max(last, (timestamp, seq)) FILTER (WHERE NOT late) AS old_close,
       arg_min(last, (timestamp, seq)) AS open, max(last) AS high, min(last) AS low, arg_max(last, (timestamp, seq)) AS close
FROM m GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
"""

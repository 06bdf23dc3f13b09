"""Queries over stored articles and windowed sentiment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import (article_text, keyword_tags, lexicon_polarity,
                                       sentiment_label)
from marketlens.functions.timeutil import bucket_start, duration_seconds, ts_lit, utc, utc_date
from marketlens.operators import windows as W
from marketlens.operators.mentions import asset_terms, named_assets
from marketlens.operators.validation import ARTICLE_RULES, validate
from marketlens.sources.tables import read_distinct, read_table

# Sketch precision of the approximate reach: 2^14 registers, about 0.8 %
# standard error, exact while a group holds few distinct values.
REACH_LG_K = 14


def keyword_tagging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crypto keywords found in each stored article's title and summary."""
    rows = read_table(spark, base_dir, "articles")
    return rows.select("seq", keyword_tags(article_text()).alias("tags"))


def lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment of each stored article: score in [0, 1] and a label."""
    rows = read_table(spark, base_dir, "articles")
    score = (lexicon_polarity(article_text()) + 1) / 2
    return rows.select("seq", F.round(score, 4).alias("sentiment_score"),
                       sentiment_label(score).alias("sentiment_label"))


def article_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored articles that break the article table's rules, with the reasons."""
    _, rejects = validate(read_table(spark, base_dir, "articles"), ARTICLE_RULES)
    return rejects.select("seq", "reasons")


ARTICLE_VALIDATION_SQL = """
WITH r AS (
  SELECT seq, list_filter([
    CASE WHEN article_id IS NULL THEN 'article_id null' END,
    CASE WHEN title IS NULL THEN 'title null' END,
    CASE WHEN url IS NULL THEN 'url null' END,
    CASE WHEN length(article_id) > 255 THEN 'article_id too long' END,
    CASE WHEN length(website) > 100 THEN 'website too long' END,
    CASE WHEN length(sentiment_label) > 20 THEN 'sentiment_label too long' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM articles)
SELECT seq, reasons FROM r WHERE len(reasons) > 0
"""


def approx_keyword_reach(spark: SparkSession, base_dir: str, lg_k: int = REACH_LG_K) -> DataFrame:
    """Approximate distinct articles per (UTC day, keyword), from mergeable HLL sketches.

    Sketches can be stored per day and merged over any range with
    ``hll_union_agg``; for small groups the sketch counts exactly.
    """
    rows = read_table(spark, base_dir, "articles")
    tagged = rows.select(utc_date("timestamp").alias("day"), "article_id",
                         F.explode(keyword_tags(article_text())).alias("keyword"))
    return (tagged.groupBy("day", "keyword")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("article_id", lg_k)).cast("double")
                 .alias("articles_est")))


def article_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored articles per news source per UTC hour; a NULL source is its own group."""
    rows = read_distinct(spark, base_dir, "articles", ["seq", "timestamp", "website"])
    return (rows.groupBy(bucket_start("timestamp", "1 hour").alias("bucket"), "website")
            .agg(F.count(F.lit(1)).alias("articles")))


ARTICLE_RATE_HOURLY_SQL = """
SELECT date_trunc('hour', timestamp) AS bucket, website, count(*) AS articles
FROM (SELECT DISTINCT ON (seq) * FROM articles) GROUP BY 1, 2
"""

MENTION_COLUMNS = ["seq", "timestamp", "cryptocurrencies_mentioned", "sentiment_score",
                   "sentiment_label", "website"]


def article_mention_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sentiment row per mentioned symbol of each stored article."""
    rows = read_distinct(spark, base_dir, "articles", MENTION_COLUMNS)
    return W.article_mentions(rows).select(
        "seq", F.col("pos").cast("int").alias("pos"), "timestamp", "crypto_symbol",
        "sentiment_score", "sentiment_label", "source", "confidence")


ARTICLE_MENTION_ROWS_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) * FROM articles),
u AS (SELECT seq, timestamp, unnest(cryptocurrencies_mentioned) AS crypto_symbol,
             unnest(range(len(cryptocurrencies_mentioned))) AS pos,
             sentiment_score, sentiment_label, website FROM a)
SELECT seq, CAST(pos AS INTEGER) AS pos, timestamp, crypto_symbol, sentiment_score, sentiment_label,
       website AS source, sentiment_score AS confidence FROM u
"""


def sentiment_tumbling_windows(spark: SparkSession, base_dir: str,
                               size: str = W.SENTIMENT_WINDOW) -> DataFrame:
    """Mean article sentiment per mentioned symbol in tumbling windows (end-labelled)."""
    rows = read_distinct(spark, base_dir, "articles", MENTION_COLUMNS)
    return W.sentiment_windows(W.article_mentions(rows), size)


SENTIMENT_TUMBLING_WINDOWS_SQL = f"""
WITH m AS ({ARTICLE_MENTION_ROWS_SQL}),
g AS (SELECT time_bucket(INTERVAL 3 MINUTE, timestamp::TIMESTAMP)::TIMESTAMPTZ + INTERVAL 3 MINUTE AS timestamp,
             crypto_symbol, avg(sentiment_score) AS s, avg(confidence) AS c
      FROM m WHERE sentiment_score IS NOT NULL GROUP BY 1, 2)
SELECT timestamp, crypto_symbol, s AS sentiment_score,
       CASE WHEN s > 0.6 THEN 'positive' WHEN s < 0.4 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
       'aggregated_articles' AS source, c AS confidence
FROM g
"""


def sentiment_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly unweighted mean of windowed sentiment per symbol (as stored) and window count."""
    rows = read_distinct(spark, base_dir, "sentiment_points",
                         ["seq", "timestamp", "crypto_symbol", "sentiment_score"])
    return sentiment_hourly(rows)


def sentiment_hourly(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(bucket_start("timestamp", "1 hour").alias("bucket"), "crypto_symbol")
            .agg(F.avg("sentiment_score").alias("avg_sentiment"),
                 F.count(F.lit(1)).alias("sample_count")))


SENTIMENT_HOURLY_ROLLUP_SQL = """
SELECT date_trunc('hour', timestamp) AS bucket, crypto_symbol, avg(sentiment_score) AS avg_sentiment,
       count(*) AS sample_count
FROM (SELECT DISTINCT ON (seq) * FROM sentiment_points) GROUP BY 1, 2
"""


def sentiment_trend(spark: SparkSession, base_dir: str, term: str = "bitcoin",
                    now: str = "2024-03-31 00:00", period: str = "7 days",
                    bucket: str = "1 hour") -> DataFrame:
    """Per bucket, across symbols containing a term: mean score, rows, dominant label, mean confidence."""
    lower = utc(now) - timedelta(seconds=duration_seconds(period))
    rows = (read_table(spark, base_dir, "sentiment_points")
            .where((F.col("timestamp") > ts_lit(lower))
                   & F.lower("crypto_symbol").contains(term.lower())))
    rows = rows.select("seq", "timestamp", "sentiment_score", "sentiment_label", "confidence").distinct()
    return (rows.groupBy(bucket_start("timestamp", bucket).alias("bucket"))
            .agg(F.avg("sentiment_score").alias("avg_sentiment"),
                 F.count(F.lit(1)).alias("samples"),
                 F.mode("sentiment_label", deterministic=True).alias("dominant_label"),
                 F.avg("confidence").alias("avg_confidence")))


SENTIMENT_TREND_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM sentiment_points
           WHERE timestamp > TIMESTAMPTZ '2024-03-24 00:00:00+00' AND contains(lower(crypto_symbol), 'bitcoin')),
l AS (SELECT date_trunc('hour', timestamp) AS bucket, sentiment_label, count(*) AS n FROM d GROUP BY 1, 2),
m AS (SELECT bucket, arg_min(sentiment_label, (-n, sentiment_label)) AS dominant_label FROM l GROUP BY 1)
SELECT date_trunc('hour', d.timestamp) AS bucket, avg(sentiment_score) AS avg_sentiment, count(*) AS samples,
       any_value(m.dominant_label) AS dominant_label, avg(confidence) AS avg_confidence
FROM d JOIN m ON date_trunc('hour', d.timestamp) = m.bucket GROUP BY 1
"""


def price_sliding_windows(spark: SparkSession, base_dir: str, size: str = W.PRICE_WINDOW,
                          slide: str = W.PRICE_SLIDE) -> DataFrame:
    """Sliding price statistics per pair: count, mean, sample deviation, min, max."""
    from marketlens.operators.prices import distinct_canonical

    ticks = distinct_canonical(read_table(spark, base_dir, "ticks"), ["seq", "timestamp", "pair", "last"])
    return W.price_windows(ticks, size, slide)


KEYWORD_TAGGING_SQL = """
SELECT seq, list_sort(list_filter(['altcoin', 'binance', 'bitcoin', 'blockchain', 'btc', 'cardano',
  'chainlink', 'coinbase', 'crypto', 'cryptocurrency', 'defi', 'eth', 'ethereum', 'exchange', 'kraken',
  'matic', 'mining', 'nft', 'polkadot', 'polygon', 'solana', 'trading', 'wallet'],
  lambda k: contains(lower(coalesce(title, '') || ' ' || coalesce(summary, '')), k)))[1:10] AS tags
FROM articles
"""

PRICE_SLIDING_WINDOWS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) seq, timestamp,
             array_to_string(list_transform(string_split(upper(trim(pair)), '/'),
               lambda x: CASE WHEN x = 'BTC' THEN 'XBT' ELSE x END), '/') AS pair, last FROM ticks),
w AS (SELECT make_timestamp((floor(epoch_us(timestamp) / 30000000) * 30000000 + 30000000 * (k + 1))::BIGINT)
             AS window_end, pair, last FROM t, range(6) r(k))
SELECT window_end::TIMESTAMPTZ AS window_end, pair,
       CASE split_part(pair, '/', 1) WHEN 'XBT' THEN 'BTC' ELSE split_part(pair, '/', 1) END AS crypto_symbol,
       count(*) AS ticks, avg(last) AS avg_price, stddev_samp(last) AS price_stddev,
       min(last) AS min_price, max(last) AS max_price
FROM w GROUP BY 1, 2
"""

FORECAST_WINDOWS_SQL = f"""
WITH w AS ({PRICE_SLIDING_WINDOWS_SQL})
SELECT window_end AS timestamp, crypto_symbol, pair, avg_price AS predicted_price, avg_price AS actual_price,
       'moving_average' AS model_name, avg_price - price_stddev AS confidence_interval_low,
       avg_price + price_stddev AS confidence_interval_high
FROM w
"""

LEXICON_SENTIMENT_SQL = """
WITH w AS (SELECT seq, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(summary, '')), '\\p{L}+')
             AS words FROM articles),
v AS (SELECT seq, list_filter(list_transform(words, lambda x, i:
        CASE x WHEN 'surge' THEN 0.8 WHEN 'rally' THEN 0.6 WHEN 'gain' THEN 0.4 WHEN 'strong' THEN 0.5
               WHEN 'record' THEN 0.3 WHEN 'calm' THEN 0.1 WHEN 'crash' THEN -0.8 WHEN 'plunge' THEN -0.7
               WHEN 'loss' THEN -0.4 WHEN 'weak' THEN -0.5 WHEN 'fear' THEN -0.6 WHEN 'hack' THEN -0.7 END::DOUBLE
        * CASE WHEN i > 1 AND words[i - 1] = 'not' THEN -0.5 WHEN i > 1 AND words[i - 1] = 'very' THEN 1.3
               ELSE 1.0 END), lambda y: y IS NOT NULL) AS vals FROM w),
p AS (SELECT seq, CASE WHEN len(vals) = 0 THEN 0.0
                  ELSE greatest(-1.0, least(1.0, CAST(list_sum(list_transform(vals, lambda y: y::DECIMAL(38,18)))
                                                     AS DOUBLE) / len(vals))) END AS p FROM v),
s AS (SELECT seq, (p + 1) / 2 AS score FROM p)
SELECT seq, round(score, 4) AS sentiment_score,
       CASE WHEN score > 0.6 THEN 'positive' WHEN score < 0.4 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM s
"""


def tracked_asset_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles that name each tracked asset, by its code or one of its names."""
    articles = read_table(spark, base_dir, "articles").select("seq", "timestamp", "article_id", article_text().alias("text"))
    found = named_assets(articles, asset_terms(read_table(spark, base_dir, "tracked_symbols")))
    return found.select("seq", "asset", "timestamp", "article_id")


TRACKED_ASSET_NEWS_SQL = r"""
WITH s AS (SELECT upper(trim(split_part(symbol, '/', 1))) AS code, name FROM tracked_symbols WHERE is_active),
a AS (SELECT CASE code WHEN 'XBT' THEN 'BTC' ELSE code END AS asset, name FROM s),
t AS (SELECT asset, trim(regexp_replace(lower(term), '[\s\pZ]+', ' ', 'g')) AS term
      FROM (SELECT asset, asset AS term FROM a UNION SELECT asset, name FROM a)),
n AS (SELECT seq, timestamp, article_id,
             trim(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(summary, '')), '[\s\pZ]+', ' ', 'g')) AS text FROM articles)
SELECT DISTINCT seq, asset, timestamp, article_id
FROM n JOIN t ON contains(text, term) AND term <> ''
     AND regexp_matches(text, '(^|[^\pL\p{Nd}])' || regexp_escape(term) || '($|[^\pL\p{Nd}])')
"""

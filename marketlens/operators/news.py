"""News pipeline operators: first sightings of feed entries and article messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import article_text, keyword_tags, lexicon_polarity, sentiment_label
from marketlens.sources.feeds import clean_summary, extract_content, published_time

ENTRY_COLUMNS = ["source", "fetched_at", "pos", "title", "link", "published", "summary"]


def entry_identity() -> F.Column:
    """An entry's identity: its link, or (source, title) when it has none, as one text without ambiguity."""
    linked = F.col("link") != ""
    return F.to_json(F.when(linked, F.array("link")).otherwise(F.array("source", "title")))


def first_sightings(entries: DataFrame) -> DataFrame:
    """Keep the first sighting of each entry by (fetched_at, source, pos).

    One group per identity; an identity recurs once per fetch that lists it,
    so groups stay small.
    """
    w = Window.partitionBy("_id").orderBy("fetched_at", "source", "pos")
    return (entries.withColumn("_id", entry_identity())
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).drop("_id", "_n"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The newest successful fetch (status 200 with HTML) of each page URL."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return (ok.groupBy("url")
            .agg(F.max_by("html", "fetched_at").alias("html")))


def article_messages(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Article messages from the first sightings of feed entries and their fetched pages."""
    return enrich_entries(first_sightings(entries), pages)


def enrich_entries(firsts: DataFrame, pages: DataFrame) -> DataFrame:
    """Article messages from first-seen feed entries (a table or a stream) and fetched pages.

    ``id`` is the link; when there is none, the scrape time in epoch seconds
    and a number made from source and title, since one fetch can hold several
    such entries; ``content`` is ``{text: ...}`` when the page gave text; tags and
    sentiment come from the title and the cleaned summary.
    """
    page_text = latest_pages(pages).select(
        F.col("url").alias("link"), extract_content(F.col("html")).alias("content_text"))
    e = firsts.join(page_text, "link", "left")
    summary = clean_summary(F.col("summary"))
    e = e.withColumn("summary_text", summary)
    text = article_text(F.col("title"), F.col("summary_text"))
    score = (lexicon_polarity(text) + 1) / 2
    scraped = F.unix_micros("fetched_at").cast("decimal(38,6)") / F.lit(1_000_000)
    published = F.unix_micros(published_time(F.col("published"), F.col("fetched_at"))) \
        .cast("decimal(38,6)") / F.lit(1_000_000)
    tags = keyword_tags(text)
    return e.select(
        F.when(F.col("link") != "", F.col("link"))
        .otherwise(F.concat_ws("-", F.unix_seconds("fetched_at"), F.crc32(entry_identity()))).alias("id"),
        "title", F.col("link").alias("url"), F.col("source").alias("website"),
        F.col("summary_text").alias("summary"),
        F.when(F.col("content_text").isNotNull(),
               F.create_map(F.lit("text"), F.col("content_text")))
        .otherwise(F.create_map().cast("map<string,string>")).alias("content"),
        published.cast("decimal(38,6)").alias("published_at"),
        scraped.cast("decimal(38,6)").alias("scraped_at"),
        tags.alias("tags"), tags.alias("cryptocurrencies_mentioned"),
        F.struct(F.round(score, 4).alias("score"), sentiment_label(score).alias("label")).alias("sentiment"))


def encode_articles(messages: DataFrame) -> DataFrame:
    """``(key, value)`` records for the article topic, keyed by source."""
    value = F.to_json(F.struct(*[F.col(c) for c in messages.columns]), {"ignoreNullFields": "false"})
    return messages.select(F.col("website").alias("key"), value.alias("value"))

"""The training corpus pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns packed pieces.

An empty table passes through every stage. Documents without text, or whose
text has no letter, are in no known language and go in the first stage. Rows
that repeat a ``doc_id`` stay until near duplicates are removed, which leaves
one row for each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontaminate import find_leaks
from marketlens.llm.language import fit_language_model, identify_language
from marketlens.llm.line_templates import drop_recurring_lines
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack, token_pieces
from marketlens.llm.tables import stored
from marketlens.llm.tokens import word_tokenizer_path
from marketlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language the labelled ones are written in; others go, and so do texts without letters."""
    found = identify_language(docs, fit_language_model(docs))
    return found.where("NOT rejected").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without recurring lines, their length counted anew; one that has nothing else goes.

    Null and empty texts have no lines and stay as they are.
    """
    cut = drop_recurring_lines(docs).where("lines_dropped = 0 OR trim(text) <> ''")
    length = F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, as one row.

    Of rows that repeat a ``doc_id``, the first in column order stays. Rows
    without ``doc_id`` count by their text. Null and empty texts are near
    duplicates of nothing.
    """
    gone = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    rows = docs.join(gone, "doc_id", "left_anti").groupBy("doc_id", unnamed.alias("unnamed"))
    return rows.agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    found = find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.where("size(leaks) = 0").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in packed sequences; an empty text gives its end token."""
    return pack(token_pieces(docs, word_tokenizer_path()))


STAGES = [
    ("language", known_language),
    ("line templates", own_lines),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

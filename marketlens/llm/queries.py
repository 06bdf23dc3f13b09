"""Queries over the corpus tables, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontaminate, language, licenses, line_templates, near_duplicates, neighbours, packing, quality, token_files,
                            vector_codes, whitening)
from marketlens.llm.tables import stored
from marketlens.llm.tokens import word_tokenizer_path
from marketlens.session import run_dir
from marketlens.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, base_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    counts = stored(spark, quality.document_counts(read_table(spark, base_dir, "documents")), "document-counts")
    model = quality.fit_quality(counts, read_table(spark, base_dir, "labels"))
    return quality.quality_rules(counts, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 4096 ids."""
    pieces = packing.token_pieces(read_table(spark, base_dir, "documents"), word_tokenizer_path())
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus written as token files and read back: place, length and checksum of every document."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), word_tokenizer_path(), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stays."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_language_model(docs.where("NOT held_out"))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def vector_code_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as a four-byte code, with its error and the errors' sum over rows of the same label."""
    coded, books = vector_codes.compress_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(spark, coded, "vector-codes")
    return with_label_error(coded).withColumn("codebooks_sha256", F.lit(vector_codes.books_digest(books)))


def with_label_error(coded: DataFrame, salts: int = 32) -> DataFrame:
    """Add the sum of ``error`` over rows of equal ``label``, nulls together; a frequent label's rows are spread over tasks."""
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int")).alias("c")
    same = F.col("c.label").eqNullSafe(F.col("t.label")) & (F.col("c.salt") == F.col("t.salt"))
    return salted.join(totals.alias("t"), same).select("vec_id", "code", "error", "label_error")


def best_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth id, against all others."""
    return neighbours.nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the sixteen directions of largest variance, each scaled to variance 1."""
    return whitening.whiten_vectors(read_table(spark, base_dir, "embeddings"))

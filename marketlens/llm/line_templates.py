"""Removal of recurring lines by a fixed-depth template tree.

A line is parsed as log lines are: the first level of the tree is its number
of tokens, the next its leading tokens; tokens with digits stand for a variable
field. Within a leaf, lines belong to one template if most of their positions
are equal; the others become fields too, such as the name in "Posted by Anna in
the sports section". To find such lines without comparing pairs, positions are
divided into eight blocks, and a line has a template for each choice of up to
two blocks left open that keeps enough of its tokens fixed.

A template recurs if enough documents have it. The document with the smallest
id keeps its lines, the others lose them. A document that is a near copy of
that one as a whole, by the words that their lines are sure to share, is not a
holder of boilerplate and is left to near-duplicate removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.near_duplicates import SIMILAR_PERCENT
from marketlens.llm.tables import stored
from marketlens.llm.words import hash_words, mix, row_groups

LEADING_TOKENS = 2
BLOCKS = 8
OPEN_BLOCKS = 2
FIXED_PERCENT = 70
MIN_DOCUMENTS = 3
# Few words can repeat by chance, long passages hardly.
FEW_TOKENS, FEW_TOKENS_DOCUMENTS = 5, 10
LONG_TOKENS, LONG_TOKENS_DOCUMENTS = 50, 2
FIELD = "\x01"
SALTS = 16

LINES = "doc_id long, words long, line int, n int, fixed int, leaf long, whole long, blocks binary"
_CHOICES = [c for k in range(OPEN_BLOCKS + 1) for c in combinations(range(BLOCKS), k)]


def _token_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lines' tokens, where each line's begin, and which tokens are fields.

    A line of nothing but fields, such as a table's row of numbers, is taken as it stands.
    """
    fielded = pc.replace_substring_regex(lines, r"[^\s\v]*[0-9][^\s\v]*", FIELD)
    lettered = pc.match_substring_regex(fielded, rf"[^\s\v{FIELD}]")
    hashes, first = hash_words(pc.if_else(lettered, fielded, lines))
    return hashes, first, hashes == hash_words(pa.array([FIELD]))[0][0]


def _edges(n: np.ndarray) -> np.ndarray:
    """Where the blocks of lines with ``n`` tokens begin and end."""
    return n[:, None] * np.arange(BLOCKS + 1) // BLOCKS


def parsed_lines(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank, in the columns ``LINES``.

    ``words`` counts the tokens of the text's distinct lines, ``fixed`` those of
    the line that are no fields. ``leaf``, ``whole`` and ``blocks`` are hashes of
    the tree's leaf, of all tokens, and of each block of positions.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in LINES.split(", ")]
        for batch in batches:
            for at, texts in row_groups(batch.column(1)):
                split = pc.split_pattern(texts, "\n")
                per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(texts)), per_text)
                line = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
                hashes, first, field = _token_hashes(split.flatten())
                n = np.diff(first)
                place = np.arange(len(hashes)) - np.repeat(first[:-1], n)
                placed = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
                until = lambda k: sums[first[:-1] + np.minimum(n, k)] - sums[first[:-1]]
                blocks = np.diff(sums[first[:-1, None] + _edges(n)], axis=1)
                leaf, whole = mix(until(LEADING_TOKENS) + n.astype(np.uint64)), mix(until(1 << 40) + n.astype(np.uint64))
                fixed = n - np.diff(np.concatenate([[0], np.cumsum(field)])[first])
                _, own = np.unique(np.stack([row.astype(np.uint64), whole]), axis=1, return_index=True)
                words = np.bincount(row[own], n[own], len(texts)).astype(np.int64)
                held = np.flatnonzero(n)
                packed = np.ascontiguousarray((blocks[held] >> np.uint64(32)).astype("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + row[held])), pa.array(words[row[held]]), pa.array(line[held].astype(np.int32)),
                     pa.array(n[held].astype(np.int32)), pa.array(fixed[held].astype(np.int32)), pa.array(leaf[held].view(np.int64)),
                     pa.array(whole[held].view(np.int64)), pa.array([b.tobytes() for b in packed], pa.binary())], names)

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(parse, LINES)


def _salted_blocks(blocks: pa.Array) -> np.ndarray:
    """Block hashes that also tell the block's place."""
    found = np.frombuffer(b"".join(blocks.to_pylist()), "<u4").reshape(-1, BLOCKS).astype(np.uint64)
    return mix(found + np.arange(1, BLOCKS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def _thirds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``third, whole`` of ``whole, leaf, blocks``: lines that differ in up to two blocks agree on one third of them at least."""
    for batch in batches:
        leaf, blocks = batch.column(1).to_numpy().view(np.uint64), _salted_blocks(batch.column(2))
        for number, own in enumerate(np.array_split(np.arange(BLOCKS), OPEN_BLOCKS + 1)):
            third = mix(leaf + blocks[:, own].sum(axis=1, dtype=np.uint64) + np.uint64(number))
            yield pa.RecordBatch.from_arrays([pa.array(third.view(np.int64)), batch.column(0)], ["third", "whole"])


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, fixed, same, whole, doc_id, words``: the templates of the lines ``whole, leaf, n, fixed, blocks, doc_id, words, alike``.

    A line that none is like has only the one that fixes all of it.
    """
    for batch in batches:
        alike = np.asarray(batch.column(7), bool)
        whole, leaf, n, fixed = (batch.column(i).to_numpy() for i in range(4))
        sizes, salted = np.diff(_edges(n), axis=1), _salted_blocks(batch.column(4))
        for number, open_ in enumerate(_CHOICES):
            opened = sizes[:, open_].sum(axis=1)
            # Fields may be in the open blocks or not; the fewest fixed tokens possible count.
            fits = np.flatnonzero((100 * (n - opened) >= FIXED_PERCENT * n) & (sizes[:, open_] > 0).all(axis=1) & (alike | (not open_)))
            key = mix(leaf.view(np.uint64)[fits] + salted[fits][:, [b for b in range(BLOCKS) if b not in open_]].sum(axis=1, dtype=np.uint64)
                      + np.uint64(number))
            rest = batch.take(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(np.maximum(fixed - opened, 0)[fits].astype(np.int32)), pa.array((n - opened)[fits].astype(np.int32)),
                 rest.column(0), rest.column(5), rest.column(6)], ["key", "fixed", "same", "whole", "doc_id", "words"])


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without their recurring lines, plus ``lines_dropped``.

    A template of over fifty fixed tokens recurs in two documents, one of fewer
    than five in ten, others in ``min_documents``. Null and empty texts stay as
    they are, and so do rows without ``doc_id``. Rows that repeat a ``doc_id``
    count as one document. All other columns are kept; one named
    ``lines_dropped`` is replaced.
    """
    lines = stored(docs.sparkSession, parsed_lines(docs), "document-lines")
    # Only lines in leaves of several documents can recur.
    shared = lines.groupBy("leaf").agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("other")).where("one <> other").select("leaf")
    lines = stored(docs.sparkSession, lines.join(shared, "leaf", "left_semi"), "shared-leaves")
    # The documents with the smallest ids show whether a line is held by enough of them, and by which one first.
    most = max(min_documents, FEW_TOKENS_DOCUMENTS)
    seen = lines.groupBy("whole", "leaf", "n", "fixed", "blocks", "doc_id").agg(F.max("words").alias("words"))
    rank = F.row_number().over(Window.partitionBy("whole").orderBy("doc_id"))
    holders = stored(docs.sparkSession, seen.withColumn("rank", rank).where(F.col("rank") <= most), "line-holders")
    thirds = stored(docs.sparkSession, holders.where("rank = 1").select("whole", "leaf", "blocks").mapInArrow(_thirds, "third long, whole long"), "line-thirds")
    several = thirds.groupBy("third").agg(F.min("whole").alias("one"), F.max("whole").alias("other")).where("one <> other").select("third")
    alike = thirds.join(several, "third").select("whole").distinct().withColumn("alike", F.lit(True))
    holders = holders.join(alike, "whole", "left").withColumn("alike", F.coalesce("alike", F.lit(False)))
    keys = stored(docs.sparkSession, holders.select("whole", "leaf", "n", "fixed", "blocks", "doc_id", "words", "alike").mapInArrow(
        _templates, "key long, fixed int, same int, whole long, doc_id long, words long"), "line-templates")
    least = (F.when(F.max("fixed") < FEW_TOKENS, most).when(F.max("fixed") > LONG_TOKENS, min(min_documents, LONG_TOKENS_DOCUMENTS))
             .otherwise(min_documents))
    recurring = (keys.groupBy("key", "doc_id").agg(F.max("fixed").alias("fixed"), F.max("words").alias("words"))
                 .groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"),
                                     F.min_by("words", "doc_id").alias("first_words"), least.alias("least"))
                 .where("documents >= least").select("key", "first", "first_words"))
    # The line's first document, and how many of its tokens a template that this document has keeps fixed at most.
    best = F.col("first").cast("decimal(38,0)") * F.lit(1 << 32).cast("decimal(10,0)") - F.col("same")
    firsts = (keys.select("key", "whole", "same").distinct().join(recurring, "key").withColumn("best", best).groupBy("whole")
              .agg(*[F.min_by(c, "best").alias(c) for c in ("first", "first_words", "same")]))
    # A frequent line's rows are spread over tasks.
    firsts = firsts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.select("doc_id", "line", "words", "whole", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    hits = salted.join(firsts, ["whole", "salt"]).where("doc_id <> first")
    common = F.aggregate("own", F.lit(0), lambda total, x: total + x["same"])
    copy = (F.size("lines") > 1) & (100 * common >= SIMILAR_PERCENT * (F.col("words") + F.col("first_words") - common))
    found = (hits.groupBy("doc_id", "first", "first_words").agg(F.collect_set("line").alias("lines"), F.collect_set(F.struct("whole", "same")).alias("own"), F.max("words").alias("words"))
             .groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("_lines"), F.max(copy).alias("_copy")))
    docs = docs.drop("lines_dropped")
    boilerplate = F.col("_lines").isNotNull() & ~F.col("_copy")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    text = F.when(boilerplate, F.array_join(kept, "\n")).otherwise(F.col("text"))
    dropped = F.when(boilerplate, F.size("_lines")).otherwise(0)
    return (docs.join(found, "doc_id", "left")
            .select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns], dropped.alias("lines_dropped")))

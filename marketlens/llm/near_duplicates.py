"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

A document is the set of its five-word shingles. 288 MinHash samples in 48
bands propose pairs: two sets with a similarity of 0.75 share no band less
than once in ten thousand pairs. These and as many further samples are folded
into an odd sketch, a 2048-bit parity bitmap; the population count of two sketches' XOR
tells their similarity closely enough to drop nearly all chance candidates.
What is left is compared on the full sets.

Documents with equal sets are one class from the start. Within a band's
bucket every class is first compared with the bucket's smallest one and then
with its closest one in another component, which joins a group of near copies
in a linear number of pairs. Only classes that are still in different
components are then compared with each other, in blocks, each pair once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import stored
from marketlens.llm.words import hash_words, mix, row_groups, sorted_sets, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 48, 6
SAMPLES = 2 * BANDS * ROWS
SKETCH_BITS = 2048
# Estimated similarity below which a pair is dropped: about four standard errors under 0.75.
SKETCH_LEAST = 0.675
# Buckets of up to FEW classes are compared in a join, larger ones in blocks of BLOCK classes.
FEW, BLOCK = 8, 2000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    return sorted_sets(*windows(*hash_words(texts, "folded"), SHINGLE_WORDS))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each sample's permutation over a non-empty set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[i:i + 1024]).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of MinHash samples: sample ``i`` flips the bit that it and ``i`` hash to."""
    at = mix(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.uint64)


def sketch_similarity(flips: np.ndarray) -> np.ndarray:
    """Estimated similarity of two sets whose sketches differ in ``flips`` bits."""
    odd = np.minimum(2 * np.asarray(flips, float) / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-odd) / (4 * SAMPLES)


# The most differing bits with which a pair is still compared in full.
MOST_FLIPS = int(np.flatnonzero(sketch_similarity(np.arange(SKETCH_BITS // 2)) >= SKETCH_LEAST)[-1])


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, two checksums of the set, band keys and odd sketch."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(BANDS, dtype=np.uint64))
        for batch in batches:
            for first, group in row_groups(batch.column(1)):
                rows = []
                for found in shingle_sets(group):
                    if not len(found):
                        rows.append((0, 0, 0, None, None))
                        continue
                    samples = minhash(found)
                    keys = samples[:BANDS * ROWS].reshape(BANDS, ROWS)
                    total = salts.copy()
                    for r in range(ROWS):
                        total = mix(total + keys[:, r])
                    rows.append((len(found), int(mix(found).sum().view(np.int64)),
                                 int(mix(found ^ np.uint64(0x5DEECE66D)).sum().view(np.int64)),
                                 total.view(np.int64), odd_sketch(samples).view(np.int64)))
                size, one, two, bands, odd = zip(*rows)
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(group)), pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                     pa.array(two, pa.int64()), pa.array(bands, longs), pa.array(odd, longs)],
                    ["doc_id", "n_shingles", "sum1", "sum2", "bands", "odd"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, odd array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in row_groups(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(group)),
                     pa.array([s.view(np.int64) for s in shingle_sets(group)], pa.list_(pa.int64()))], ["id", "shingles"])

    chosen = docs.select("text", F.col("doc_id").cast("long").alias("id")).join(ids, "id", "left_semi")
    return chosen.select("text", "id").mapInArrow(build, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def _flips(one: str, other: str):
    return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def _across(rows: pd.DataFrame, closest: bool) -> pd.DataFrame:
    """Pairs of one block pair that are in different components and have close sketches.

    With ``closest`` every class of the first block gives its closest pair
    only, else all pairs whose first common band is this one.
    """
    odd, bands = (np.stack(rows[c].to_numpy()).view(np.uint64) for c in ("odd", "bands"))
    ids, component, side = (rows[c].to_numpy() for c in ("id", "component", "side"))
    band = int(np.flatnonzero(bands[0] == np.int64(rows.key.iloc[0]).view(np.uint64))[0])
    left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i in left:
        near = right[(component[right] != component[i]) & ((side[i] == 1) | closest | (right > i))]
        flips = np.bitwise_count(odd[near] ^ odd[i]).sum(axis=1)
        if closest and len(near):
            near = near[[flips.argmin()]] if flips.min() <= MOST_FLIPS else near[:0]
        elif not closest:
            near = near[flips <= MOST_FLIPS]
            near = near[(bands[near] == bands[i]).argmax(axis=1) == band]
        found.append((np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])))
    a, b = (np.concatenate(c) for c in zip(*found))
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def _in_blocks(placed: DataFrame, chosen: DataFrame, closest: bool) -> DataFrame:
    """Candidate pairs ``a, b`` across the components of large buckets."""
    apart = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where((F.col("low") < F.col("high")) & (F.col("n") > FEW)).select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = (placed.join(apart, "key").join(chosen, "id").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "id", "component", "odd", "bands", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))
    return blocks.groupBy("key", "i", "j").applyInPandas(lambda rows: _across(rows, closest), "a long, b long").distinct()


def _in_joins(placed: DataFrame, odd: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b`` across the components of small buckets."""
    few = placed.join(placed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") <= FEW).select("key"), "key", "left_semi")
    one, other = (few.select("key", F.col("id").alias(c), F.col("component").alias(f"in_{c}")) for c in "ab")
    pairs = one.join(other, "key").where("a < b AND in_a <> in_b").select("a", "b").distinct()
    return _close(pairs, odd)


def _close(pairs: DataFrame, odd: DataFrame) -> DataFrame:
    """The pairs whose sketches are close."""
    one, other = (odd.select(F.col("id").alias(c), F.col("odd").alias(f"odd_{c}")) for c in "ab")
    return pairs.join(other, "b").join(one, "a").where(_flips("odd_a", "odd_b") <= MOST_FLIPS).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that links of at least
    ``percent`` similarity lead to, ``kept`` whether it is the document's own.
    Texts that are null or have no words are linked with nothing and kept.
    Rows that repeat a ``doc_id`` count as one document. A row without
    ``doc_id`` is linked with nothing: no component, kept. Other columns are
    not read.
    """
    spark = docs.sparkSession
    every = stored(spark, sketches(docs), "sketches")
    same = ["n_shingles", "sum1", "sum2"]
    classes = every.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same).agg(F.min("doc_id").alias("id"))
    members = stored(spark, every.drop("bands", "odd").join(classes, same, "left")
                     .select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")), "classes")
    chosen = stored(spark, every.join(classes, same).where("doc_id = id").select("id", "bands", "odd")
                    .dropDuplicates(["id"]), "class-sketches")

    banded = chosen.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    crowded = stored(spark, banded.join(shared.drop("last"), "key"), "buckets")
    sets = stored(spark, _full_sets(docs, crowded.select("id").distinct()).dropDuplicates(["id"]), "shingle-sets")

    odd = chosen.select("id", "odd")
    stars = crowded.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(spark, _confirmed(_close(stars, odd), sets, percent), "star-links")
    labels = connected_components(links)

    def placed() -> DataFrame:
        return stored(spark, crowded.select("key", "id").join(labels, "id", "left")
                      .select("key", "id", F.coalesce("component", "id").alias("component")), "placed")

    for closest in (True, False):
        now = placed()
        pairs = _in_blocks(now, chosen, closest)
        more = stored(spark, _confirmed(pairs.union(_in_joins(now, odd)) if closest else pairs, sets, percent), "cross-links")
        if not more.isEmpty():
            links = links.union(more)
            labels = connected_components(links)

    return (members.join(labels, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))

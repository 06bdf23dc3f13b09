"""Language identification by nearest centroids.

A text is the TF-IDF vector of its hashed byte trigrams, scaled to length 1.
Each language has several centroids (spherical k-means over a bounded sample
of labelled texts), since one language holds several kinds of text. A text
gets the language of the centroid with the highest cosine. It is rejected if
it lies about as far from all centroids as learned texts of its length lie from
other languages' centroids: short texts hold few of their language's trigrams
and lie far from any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.words import buffers, row_groups

BINS = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 1500
# A centroid stands for at least this share of its language's texts; single odd texts get none.
LEAST_SHARE = 0.02
# Rejected: below this share of the way from the cosine that foreign texts typically reach to that of a language's own.
ACCEPTED_FROM = 0.15
# Lengths are taken together until so many texts show what is typical.
LEAST_TEXTS = 30
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32  # digits, signs and blanks only part words


def trigram_counts(texts: pa.Array, bins: int = BINS) -> np.ndarray:
    """Hashed trigram counts of each whole text; runs of anything but letters count as one blank."""
    out = np.zeros((len(texts), bins), np.float32)
    for first, group in row_groups(texts, 1 << 19):
        raw, at = buffers(group)
        for k in range(len(group)):
            for i in range(int(at[k]), int(at[k + 1]), 1 << 20):
                letters = _FOLD[raw[i:min(int(at[k + 1]), i + (1 << 20) + 2)]]
                letters = np.concatenate([[32], letters, [32]]).astype(np.uint32)
                letters = letters[(letters != 32) | np.concatenate([[True], letters[:-1] != 32])]
                if len(letters) > 2:
                    grams = (letters[:-2] * np.uint32(65599) + letters[1:-1]) * np.uint32(65599) + letters[2:]
                    grams = (grams * np.uint32(2654435761)) >> np.uint32(16)
                    out[first + k] += np.bincount(grams % np.uint32(bins), minlength=bins)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _lengths(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts.sum(axis=1))


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, term weights and the least accepted cosine by text length."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    least: np.ndarray

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """Each text's cosine to every centroid, from its trigram counts."""
        return _unit(np.log1p(counts) * self.weights) @ self.centroids.T

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's nearest centroid, the cosine to it, and whether that is too low for the text's length."""
        counts = trigram_counts(texts, len(self.weights))
        cosine = self.cosines(counts)
        score = cosine.max(axis=1)
        return cosine.argmax(axis=1), score, score < np.interp(_lengths(counts), self.lengths, self.least)


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """``lang, order, text``: the ``per_language`` different texts of each language with the smallest hashes, at most."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", F.xxhash64("text").alias("order"), "text")
    different = stored(docs.sparkSession, labelled.select("lang", "order").distinct(), "language-texts")
    # Only hashes that can be among the smallest are ranked: the range is that of 1.3 times as many texts.
    share = 1.3 * per_language / F.col("n") + 20 / F.col("n")
    low = different.join(F.broadcast(different.groupBy("lang").agg(F.count("*").alias("n"))), "lang").where(
        F.col("order") / 2.0**64 + 0.5 <= share)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = low.select("lang", "order", rank.alias("rank")).where(F.col("rank") <= per_language).drop("rank")
    return labelled.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, order, bins, counts`` of sampled texts: the trigrams that occur and how often."""
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            counts = trigram_counts(part.column(2))
            found = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(found, pa.list_(pa.int32())),
                 pa.array([c[f] for c, f in zip(counts, found)], pa.list_(pa.float32()))], ["lang", "order", "bins", "counts"])


def _dense(bins: pa.Array, counts: pa.Array) -> np.ndarray:
    out = np.zeros((len(bins), BINS), np.float32)
    sizes = pc.list_value_length(bins).to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(bins)), sizes), bins.flatten().to_numpy()] = counts.flatten().to_numpy()
    return out


def _documents_per_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BINS, np.int64)
    for batch in batches:
        total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=BINS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(total)], ["bin", "n"])


def spherical_means(vectors: np.ndarray, most: int, seed: int) -> np.ndarray:
    """Up to ``most`` centroids of unit vectors; one with few vectors is dropped."""
    rng = np.random.default_rng(seed)
    means = vectors[rng.choice(len(vectors), min(most, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = np.argmax(vectors @ means.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(means))
        means = _unit(np.stack([vectors[nearest == k].sum(axis=0) for k in np.flatnonzero(sizes >= LEAST_SHARE * len(vectors)) if sizes[k]]))
    return means


def least_cosines(typical: list[tuple[int, float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and their least accepted cosines, from ``(texts, length, own, foreign)`` of rising lengths."""
    at, least, held = [0.0], [0.0], []
    for k, row in enumerate(typical):
        held.append(row)
        left = sum(r[0] for r in typical[k + 1:])
        if k + 1 == len(typical) or (sum(r[0] for r in held) >= LEAST_TEXTS and left >= LEAST_TEXTS):
            length, own, foreign = np.average([r[1:] for r in held], axis=0, weights=[r[0] for r in held])
            at.append(float(length))
            least.append(float(foreign + ACCEPTED_FROM * max(0.0, own - foreign)))
            held = []
    return np.asarray(at), np.asarray(least)


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS,
                       seed: int = 7) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` different labelled texts a language.

    The sample is the texts with the smallest hashes, whatever their order or
    number of copies. Rows without text or label are not used. Texts are
    counted and each language's centroids found on the executors; the driver
    gets the centroids, the term weights and a row for each text length.
    """
    spark = docs.sparkSession
    sample = stored(spark, _sample(docs, per_language).mapInArrow(_counted, "lang string, order long, bins array<int>, counts array<float>"),
                    "language-sample")
    held = np.zeros(BINS, np.int64)
    for r in sample.select("bins").mapInArrow(_documents_per_bin, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        held[r.bin] = r.n
    weights = np.log((1 + sample.count()) / (1 + held)).astype(np.float32) + 1

    def centre(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("order").combine_chunks()
        vectors = _unit(np.log1p(_dense(texts["bins"].chunk(0), texts["counts"].chunk(0))) * weights)
        means = spherical_means(vectors, centroids, seed).astype(np.float32)
        return pa.table({"lang": pa.array([texts["lang"][0].as_py()] * len(means), pa.string()),
                         "centroid": pa.array([m.tobytes() for m in means], pa.binary())})

    found = sample.groupBy("lang").applyInArrow(centre, "lang string, centroid binary").orderBy("lang", "centroid").collect()
    names = [r.lang for r in found]
    means = np.stack([np.frombuffer(r.centroid, np.float32) for r in found]) if found else np.zeros((0, BINS), np.float32)
    model = LanguageModel(names, means, weights, np.zeros(1), np.zeros(1))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                counts = _dense(part.column(1), part.column(2))
                cosine, own = model.cosines(counts), np.asarray(part.column(0).to_pylist(), object)[:, None] == np.asarray(names, object)[None, :]
                best = lambda which: np.where(which, cosine, 0).max(axis=1).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(_lengths(counts).astype(float)), pa.array(best(own)), pa.array(best(~own))],
                                                 ["length", "own", "foreign"])

    lengths = sample.select("lang", "bins", "counts").mapInArrow(reached, "length double, own double, foreign double")
    typical = lengths.groupBy(F.floor("length").alias("at")).agg(
        F.count("*").alias("n"), F.avg("length").alias("length"), F.median("own").alias("own"), F.median("foreign").alias("foreign"))
    model.lengths, model.least = least_cosines([(r.n, r.length, r.own, r.foreign) for r in typical.orderBy("at").collect()])
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to documents, from ``text`` alone.

    ``score`` is the cosine to the nearest centroid. A text that is null or
    has no letter is ``und`` with score 0 and rejected, and so is every text
    if the model has no language. Columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    names = np.asarray([*model.languages, UNKNOWN], object)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            best, score, far = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), bool)
            for i in range(0, len(texts) if model.languages else 0, 256):
                best[i:i + 256], score[i:i + 256], far[i:i + 256] = model.nearest(texts.slice(i, 256))
            lettered = np.asarray(pc.match_substring_regex(texts, r"\p{L}"), bool) if len(texts) else np.zeros(0, bool)
            best[~lettered], score[~lettered] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1)),
                 pa.array(far | (best == len(names) - 1))],
                [*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(classify, f"{schema}, lang_pred string, score double, rejected boolean")

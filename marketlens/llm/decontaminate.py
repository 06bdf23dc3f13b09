"""Benchmark passages in documents, verbatim or reworded, by latent semantic retrieval.

Benchmark items, long ones in pieces of 32 words, are TF-IDF vectors over their
own words, weighted by how few document passages hold each word. A distributed
randomised SVD of these vectors gives a latent space in which every document
passage (32 words, one every 16) is compared with all pieces. What counts is how
much of the piece the passage holds, not the angle between them, since a short
item is a small part of its passage. Pairs are then checked on the words themselves: the longest common subsequence of item and passage must
cover most of the item, and for a reworded item also its answer, the last
sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import hash_words, row_groups

STEP_WORDS = 16
PIECE_WORDS = 2 * STEP_WORDS
# A block of pieces has a tenth as many dimensions, but at least these.
DIMENSIONS = 256
PIECES_PER_SEARCH = 5000
TERMS_PER_BLOCK = 512
# Share of a piece's weight that a passage must hold. With 2,000 random items of 5 to 1,000 words none was missed.
LEAST_HELD = 0.5
VERBATIM_SHARE = 0.85
REWORDED_SHARE = 0.7
ANSWER_SHARE = 0.6


@dataclass
class _Items:
    """Benchmark items as sequences of term numbers, and the way from a word's hash to its term."""

    ids: list
    words: list[np.ndarray]
    answers: list[int]
    hashes: np.ndarray
    slots: np.ndarray

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """The term number of each word, -1 for words of no item."""
        slot = self.slots[(hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)]
        found = self.hashes[slot] == hashes
        if len(self.hashes) > 1:  # the few terms that share a slot with another one
            rest = np.flatnonzero(~found & (slot > 0))
            at = np.minimum(np.searchsorted(self.hashes, hashes[rest]), len(self.hashes) - 1)
            slot[rest], found[rest] = at, self.hashes[at] == hashes[rest]
        return np.where(found, slot, -1)


def _read_items(rows: list) -> _Items:
    texts = [r.text or "" for r in rows]
    hashes, first = hash_words(pa.array(texts, pa.string()), "plain")
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), hashes]))
    slots = np.zeros(1 << max(16, int(len(known) * 16).bit_length()), np.int64)
    slots[(known & np.uint64(len(slots) - 1)).astype(np.int64)] = np.arange(len(known))
    words = [np.searchsorted(known, hashes[i:j]) for i, j in zip(first[:-1], first[1:])]
    ends = [t.rstrip(" \t\r\n.!?") for t in texts]
    heads = [t[:max(t.rfind(c) for c in ".!?\n") + 1] for t in ends]
    _, before = hash_words(pa.array(heads, pa.string()), "plain")
    return _Items([r.item_id for r in rows], words, [int(n) for n in np.diff(before)], known, slots)


def _passage_frequency(docs: DataFrame, items: _Items) -> np.ndarray:
    """In how many 16-word passages of all documents each term stands; the first entry counts all passages."""
    size = len(items.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, group in row_groups(batch.column(0)):
                hashes, first = hash_words(group, "plain")
                terms = items.terms(hashes)
                passage = np.arange(len(terms)) // STEP_WORDS
                known = terms > 0
                total += np.bincount(np.unique(passage[known] * size + terms[known]) % size, minlength=size)
                total[0] += len(terms) // STEP_WORDS + 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(size)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n  # one row a benchmark term
    return out


def _basis(spark, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int, rank: int) -> np.ndarray:
    """Leading right singular vectors of the sparse rows ``vectors``: a randomised SVD with power steps.

    Products are summed in blocks of terms. They are data frame steps like all others, so that
    executors need no second set of Python workers, which they keep for plain RDDs.
    """
    at, weight = zip(*vectors)
    rows = spark.createDataFrame(pa.table({"at": pa.array(at, pa.list_(pa.int64())), "weight": pa.array(weight, pa.list_(pa.float64()))}))
    rows = rows.coalesce(max(1, len(vectors) // 50))

    def multiply(right: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(right)

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((terms, rank))
            for batch in batches:
                for own, held in zip(*batch.columns):
                    own, held = own.values.to_numpy(), held.values.to_numpy()
                    total[own] += np.outer(held, held @ shared.value[own])
            for i in range(0, terms, TERMS_PER_BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([total[i:i + TERMS_PER_BLOCK].tobytes()])], ["first", "total"])

        def add(parts: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(p.as_buffer()) for p in parts["total"])
            return pa.table({"first": parts["first"][:1], "total": pa.array([total.tobytes()])})

        kind = "first long, total binary"
        sums = rows.mapInArrow(part, kind).groupBy("first").applyInArrow(add, kind).collect()  # one row a block of terms
        return np.concatenate([np.frombuffer(r.total) for r in sorted(sums, key=lambda r: r.first)]).reshape(terms, rank)

    basis = np.random.default_rng(5).normal(size=(terms, rank))
    for _ in range(3):
        basis = np.linalg.qr(multiply(basis))[0]
    return basis


def _common(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of the passage and each prefix of ``item``."""
    places: dict[int, int] = {}
    for i, t in enumerate(item.tolist()):
        places[t] = places.get(t, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for t in passage.tolist():
        if hit := places.get(t):
            both = row & hit
            row = ((row + both) | (row - both)) & full
    bits = np.array([(row >> i) & 1 for i in range(len(item))])
    return np.cumsum(1 - bits)


def _leak(items: _Items, i: int, passage: np.ndarray) -> float:
    """The share of item ``i`` found in order in the passage, 0 if too little to be a leak."""
    item = items.words[i]
    share = _common(item, passage)[-1] / len(item)
    if share >= VERBATIM_SHARE:
        return share
    answer = item[items.answers[i]:]
    if share < REWORDED_SHARE or not len(answer):
        return 0.0
    return share if _common(answer, passage)[-1] >= ANSWER_SHARE * len(answer) else 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``leaks`` to documents: an array of ``(item_id, share, cosine)``, empty for clean ones.

    ``benchmark`` has ``item_id`` and ``text``; items without words match
    nothing. It is searched in blocks of about 5,000 pieces of items, each small
    enough to send to every task. Null and empty texts are clean. ``columns`` names the
    document columns to return, by default all; one named ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("leaks")
    columns = columns or docs.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    schema = f"{kinds}, leaks array<struct<item_id: bigint, share: double, cosine: double>>"
    blocks, block, pieces = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").orderBy("item_id", "text").toLocalIterator():
        block.append(row)
        pieces += len(hash_words(pa.array([row.text]), "plain")[0]) // PIECE_WORDS + 1
        if pieces >= PIECES_PER_SEARCH:
            blocks.append(block)
            block, pieces = [], 0
    searches = [s for s in (_search(docs, spark, b) for b in [*blocks, block] if b) if s]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("cosine", pa.float64())]))
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for first, group in row_groups(batch.column("text"), 1 << 18):
                for shared in searches:
                    for row, leak in _matches(*shared.value, group):
                        found[first + row].append(leak)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, kind)], [*columns, "leaks"])

    return docs.mapInArrow(search, schema)


def _search(docs: DataFrame, spark, rows: list):
    """What tasks need to search for one block of items; None if no item has a word."""
    items = _read_items(rows)
    pieces = [(i, w[max(0, min(at, len(w) - PIECE_WORDS)):][:PIECE_WORDS])
              for i, w in enumerate(items.words) for at in range(0, len(w), PIECE_WORDS)]
    if not pieces:
        return None
    frequency = _passage_frequency(docs, items)
    weights = np.log((1 + frequency[0]) / (1 + frequency))
    vectors, norms = [], []
    for _, words in pieces:
        at, n = np.unique(words, return_counts=True)
        weight = n * weights[at]
        norms.append(max(np.linalg.norm(weight), 1e-12))
        vectors.append((at, weight / norms[-1]))
    basis = _basis(spark, vectors, len(items.hashes), min(max(DIMENSIONS, len(pieces) // 10), len(pieces), len(items.hashes)))
    latent = np.stack([w @ basis[at] for at, w in vectors])
    lengths = np.maximum(np.linalg.norm(latent, axis=1), 1e-12)
    latent /= lengths[:, None]
    terms = (basis * weights[:, None]).astype(np.float32)
    terms[0] = 0
    least = (LEAST_HELD * lengths * norms).astype(np.float32)
    return spark.sparkContext.broadcast((items, np.array([i for i, _ in pieces]), terms, latent.astype(np.float32), least))


def _matches(items: _Items, held: np.ndarray, terms: np.ndarray, latent: np.ndarray, least: np.ndarray, texts: pa.Array) -> list:
    """Row and ``(item_id, share, cosine)`` of every leak in a group of texts."""
    hashes, first = hash_words(texts, "plain")
    words = items.terms(hashes)
    steps = -(-np.diff(first) // STEP_WORDS)
    doc = np.repeat(np.arange(len(steps)), steps)
    if not len(doc):
        return []
    step = np.arange(len(doc)) - np.repeat(np.cumsum(steps) - steps, steps)
    begin = first[doc] + step * STEP_WORDS
    # A step's words side by side; words of no item and places after the text's end take the empty term 0.
    place = begin[:, None] + np.arange(STEP_WORDS)
    beside = np.where(place < first[doc + 1][:, None], np.maximum(words, 0)[np.minimum(place, len(words) - 1)], 0)
    sums = terms[beside[:, 0]]
    for k in range(1, STEP_WORDS):
        sums += terms[beside[:, k]]
    passages = sums.copy()
    same = np.flatnonzero(doc[1:] == doc[:-1])
    passages[same] += sums[same + 1]
    norms = np.maximum(np.linalg.norm(passages, axis=1), 1e-9)
    found: dict[tuple[int, int], tuple] = {}
    for i in range(0, len(passages), 4096):
        along = passages[i:i + 4096] @ latent.T
        for p, k in zip(*np.nonzero(along >= least)):
            row, item = int(doc[i + p]), int(held[k])
            if (row, item) in found:
                continue
            length = len(items.words[item])
            low, high = max(first[row], begin[i + p] - length), min(first[row + 1], begin[i + p] + 2 * STEP_WORDS + length)
            if share := _leak(items, item, words[low:high]):
                found[row, item] = (items.ids[item], float(share), float(along[p, k] / norms[i + p]))
    return [(row, {"item_id": a, "share": b, "cosine": c}) for (row, _), (a, b, c) in sorted(found.items())]

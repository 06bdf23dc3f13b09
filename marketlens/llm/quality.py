"""Document quality rules: gradient-boosted trees over document statistics.

Trees are grown on histograms of the statistics, with monotonic constraints:
more symbols, repeated lines or repeated words never raise the score. The
trees are flattened into numpy node arrays, which score whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import buffers, hash_words, row_groups, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits", "n_capitals",
          "n_distinct"]
# Statistics that the trees see, with the direction in which each may move the score (0: free).
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "line_words": 0, "digit_share": -1, "capital_share": 0, "distinct_share": 0}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAINING_ROWS = 20_000
# Of the good training documents, the share that the learned rule may reject.
GOOD_REJECTED = 0.002

_SYMBOL, _DIGIT, _CAPITAL, _BREAK = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"#*$%&|<>")] = _SYMBOL
_KIND[list(b"0123456789")] = _DIGIT
_KIND[ord("A"):ord("Z") + 1] = _CAPITAL
_KIND[10] = _BREAK


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text, over its whole length."""
    raw, at = buffers(texts)
    hashes, first = hash_words(texts)
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    kind = _KIND[raw]
    # Code points in words: bytes that start a character, less white space.
    starts = ((raw & 0xC0) != 0x80) & (raw != 32) & ((raw < 9) | (raw > 13))
    sums = [np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in
            (starts, kind == _SYMBOL, kind == _BREAK, kind == _DIGIT, kind == _CAPITAL)]
    for column, total in zip((1, 2, 5, 6, 7), sums):
        out[:, column] = total[at[1:]] - total[at[:-1]]
    out[:, 0] = np.diff(first)
    threes, begins = windows(hashes, first, 3)
    for k in range(len(texts)):
        if out[k, 0] >= 4:
            own = threes[begins[k]:begins[k + 1]]
            _, back, n = np.unique(own, return_inverse=True, return_counts=True)
            twice = np.flatnonzero(n[back] > 1)
            covered = np.zeros(out[k, 0], bool)
            for shift in range(3):
                covered[twice + shift] = True
            out[k, 4] = covered.sum()
        out[k, 8] = len(np.unique(hashes[first[k]:first[k + 1]]))
        if out[k, 5]:
            lines = [line for line in raw[at[k]:at[k + 1]].tobytes().split(b"\n") if line.strip()]
            out[k, 3] = len(lines) - len(set(lines))
    return out


def features(counts: np.ndarray) -> np.ndarray:
    n = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars, lines = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1), n["n_lines"] + 1
    return np.column_stack([np.log1p(n["n_words"]), n["word_chars"] / words, n["n_symbols"] / chars, n["n_dup_lines"] / lines,
                            n["n_repeat_words"] / words, words / lines, n["n_digits"] / chars, n["n_capitals"] / chars,
                            n["n_distinct"] / words])


@dataclass
class Trees:
    """All trees in flat arrays: node ``i`` sends values of ``feature`` up to ``threshold`` left; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float
    cut: float = 0.5

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of ``x``."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.15, bins: int = 32, smooth: float = 5.0) -> Trees:
    """Boosted trees for 0/1 labels; a ``directions`` entry of 1 or -1 keeps the score monotonic in that feature."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    nodes: list[list] = []  # feature, threshold, left, right, value

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        here, weight = len(nodes), lambda a, b: float(np.clip(a / (b + smooth), low, high))
        nodes.append([0, np.inf, here, here, rate * weight(g[rows].sum(), h[rows].sum())])
        best = (1e-6, None)
        for f, e in enumerate(edges if level < depth else []):
            if not len(e):
                continue
            gs = np.cumsum(np.bincount(binned[rows, f], g[rows], len(e) + 1))
            hs = np.cumsum(np.bincount(binned[rows, f], h[rows], len(e) + 1))
            gl, hl, gr, hr = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
            wl, wr = np.clip(gl / (hl + smooth), low, high), np.clip(gr / (hr + smooth), low, high)
            gain = lambda w, a, b: w * a - 0.5 * w * w * (b + smooth)
            won = gain(wl, gl, hl) + gain(wr, gr, hr) - gain(weight(gs[-1], hs[-1]), gs[-1], hs[-1])
            won[(directions[f] * (wr - wl) < 0) | (hl < 1) | (hr < 1)] = -1
            k = int(np.argmax(won))
            if won[k] > best[0]:
                best = (won[k], (f, k, float(wl[k]), float(wr[k])))
        if best[1]:
            f, k, wl, wr = best[1]
            middle, goes = (wl + wr) / 2, binned[rows, f] <= k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}[directions[f]]
            left = grow(rows[goes], g, h, level + 1, *bounds[0])
            right = grow(rows[~goes], g, h, level + 1, *bounds[1])
            nodes[here][:4] = [f, edges[f][k], left, right]
        return here

    total, roots = np.full(len(x), np.log(share / (1 - share))), []
    model = None
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(x)), y - p, p * (1 - p), 0, -np.inf, np.inf))
        arrays = [np.asarray(c) for c in zip(*nodes)]
        model = Trees(*arrays, np.asarray(roots[-1:]), depth, 0.0)
        step = model.score(x)
        total += np.log(step / (1 - step))
    return Trees(*arrays, np.asarray(roots), depth, float(np.log(share / (1 - share))))


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text; a null text has none of anything."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in row_groups(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(group)), *map(pa.array, text_counts(group).T)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def fit_quality(counts: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Learn from at most ``rows`` documents with a ``quality`` label, those with the smallest id hashes.

    Without labels of both kinds there is no model.
    """
    labels = labels.where("quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    known = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    sample = counts.join(known, "doc_id").orderBy("doc_id", *COUNTS).limit(rows).toPandas()
    y = sample.quality.to_numpy(float)
    if len(set(y)) < 2:
        return None
    x = features(sample[COUNTS].to_numpy())
    model = fit_trees(x, y, list(FEATURES.values()))
    model.cut = min(0.5, float(np.quantile(model.score(x[y == 1]), GOOD_REJECTED)))
    return model


def quality_rules(counts: DataFrame, model: Trees | None) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``score`` to document counts.

    The base rule fails texts of under 50 words or with more than half of
    their words in repeated three-word windows; others are kept if the trees
    score them at least as high as nearly all good documents. Without a model
    the base rule decides alone.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            failed = (n[:, 0] < MIN_WORDS) | (100 * n[:, 4] > MAX_REPEAT_PERCENT * n[:, 0])
            score = model.score(features(n)) if model else np.ones(len(n))
            kept = ~failed & (score >= (model.cut if model else 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), pa.array(kept), pa.array(score)],
                                             [*batch.schema.names, "base_failed", "kept", "score"])

    return counts.mapInArrow(judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                             + ", base_failed boolean, kept boolean, score double")

"""Exact search for the vectors with the highest inner products, by trees over queries and vectors together.

Both sides are grouped around the same pivots, the top nodes of a cover tree:
each pivot was the farthest row of a sample from those before it. A group's
rows are dealt to blocks of bounded size, however many there are. Queries first
search their own group, which gives each a kth score to beat; then they visit
only blocks of groups that can hold a higher one.

Within a block, both sides get cover trees: a node's children are centres as
far apart as the distance within which they cover all of its rows. The search
descends pairs of nodes. No product of a row within ``r`` of centre ``c`` and
one within ``s`` of centre ``d`` exceeds ``c.d + r |d| + s |c| + r s``, so a pair
is skipped if that is below the lowest kth score among the node's queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.vectors import components, usable_vectors

SCALE = 256
BLOCK_ROWS = 4096
CHUNK_QUERIES = 8192
MAX_PIVOTS = 256
SAMPLE_ROWS = 4096
LEAF_ROWS = 256
CHILDREN = 8
NONE = -np.inf


def farthest_first(points: np.ndarray, most: int) -> np.ndarray:
    """Places of up to ``most`` points, each the farthest from those before it; fewer if they cover all exactly."""
    chosen, away = [0], np.full(len(points), np.inf)
    while len(chosen) < most:
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        if not away.max():
            break
        chosen.append(int(away.argmax()))
    return np.asarray(chosen)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and the distance to it."""
    near = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return near, np.sqrt(((points - centres[near]) ** 2).sum(axis=1))


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """A tree over the rows of ``points``; leaves hold up to ``LEAF_ROWS``, or more if those are all equal."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[0] if centre is None else centre
    node = Node(rows, centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())))
    if len(rows) > LEAF_ROWS:
        centres = own[farthest_first(own, CHILDREN)]
        if len(centres) > 1:
            near, _ = nearest_centre(own, centres)
            node.children = [cover_tree(points, rows[near == k], c) for k, c in enumerate(centres) if (near == k).any()]
    return node


class BestFound:
    """The ``k`` best vectors of each query so far: highest score first, of equal ones the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.least = least.copy()  # a score below this is of no use
        self.row, self.score, self.place = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def compare(self, rows: np.ndarray, places: np.ndarray) -> None:
        """Score the given queries against the vectors at ``places``."""
        scores = self.queries[rows] @ self.vectors[places].T
        scores[self.query_ids[rows][:, None] == self.ids[places][None, :]] = NONE
        if len(places) > self.k:
            kth = np.partition(scores, len(places) - self.k, axis=1)[:, -self.k]
            self.least[rows] = np.maximum(self.least[rows], kth)
        q, v = np.nonzero((scores >= self.least[rows][:, None]) & (scores > NONE))
        if len(q):
            old = np.isin(self.row, rows[np.unique(q)])
            row, score = np.concatenate([self.row[old], rows[q]]), np.concatenate([self.score[old], scores[q, v]])
            place = np.concatenate([self.place[old], places[v]])
            order = np.lexsort((self.ids[place], -score, row))
            row, score, place = row[order], score[order], place[order]
            first = np.searchsorted(row, row)
            rank = np.arange(len(row)) - first
            full = rank == self.k - 1
            self.least[row[full]] = np.maximum(self.least[row[full]], score[full])
            best = rank < self.k
            self.row = np.concatenate([self.row[~old], row[best]])
            self.score = np.concatenate([self.score[~old], score[best]])
            self.place = np.concatenate([self.place[~old], place[best]])


def dual_search(best: BestFound, some: Node, others: Node) -> None:
    """Compare the queries of one node with the vectors of another, best pairs of children first."""
    if not some.children and not others.children:
        best.compare(some.rows, others.rows)
        return
    left, right = some.children or [some], others.children or [others]
    c, d = np.stack([x.centre for x in left]), np.stack([x.centre for x in right])
    r, s = np.asarray([x.radius for x in left])[:, None], np.asarray([x.radius for x in right])[None, :]
    highest = c @ d.T + r * np.linalg.norm(d, axis=1)[None, :] + s * np.linalg.norm(c, axis=1)[:, None] + r * s
    highest += 1e-9 * np.abs(highest) + 1e-6  # rounding
    for i, j in zip(*np.unravel_index(np.argsort(-highest, axis=None, kind="stable"), highest.shape)):
        if highest[i, j] >= best.least[left[i].rows].min():
            dual_search(best, left[i], right[j])


def _doubles(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), "<i4") for v in column]).astype(float)


def _search_blocks(targets: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best rows that each target's block holds.

    ``targets`` (``cell, part, chunk, query_id, v, least``) sends queries to
    blocks, a chunk of them at a time; ``blocks`` (``cell, part, vec_id, v``) holds the vectors.
    """
    asking = targets.select("cell", "part", F.col("chunk").alias("asking")).distinct()
    wanted = blocks.join(asking, ["cell", "part"])

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        q, v = _doubles(queries["v"]), _doubles(vectors["v"])
        ids, query_ids = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        best = BestFound(q, query_ids, v, ids, queries["least"].to_numpy(), k)
        dual_search(best, cover_tree(q), cover_tree(v))
        return pa.table({"query_id": query_ids[best.row], "vec_id": ids[best.place], "score": best.score.astype(np.int64)})

    pairs = targets.groupBy("cell", "part", "chunk").cogroup(wanted.groupBy("cell", "part", "asking"))
    return pairs.applyInArrow(search, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _by_cell(values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("cell") + 1)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", column: str = "embedding",
                    scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors for each row for which ``is_query`` holds.

    Components ``c`` count as ``floor(scale * c)`` and scores are exact integer
    products. Equal scores go by the smaller id. Rows with a query's own id are
    not among its results; if fewer than ``k`` others exist, all are returned.
    Rows without id take no part. Rows that repeat an id count each as a
    vector; as a query, the id has the smallest of its vectors. See
    ``usable_vectors`` for other rows left out.

    Pivots come from a sample of ``SAMPLE_ROWS`` rows. They only decide how rows
    are grouped, never which ones are found.
    """
    spark = table.sparkSession
    # Products of scaled vectors must be exact in doubles.
    rows, length = usable_vectors(table.where(F.col(id_column).isNotNull()), column, lambda n: 2.0**26 / scale / n**0.5)
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n = rows.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.select("v").orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(SAMPLE_ROWS).toArrow().column(0).combine_chunks()
    sample = np.floor(components(sample, length) * scale)
    pivots = sample[farthest_first(sample, min(MAX_PIVOTS, -(-n // block_rows)))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(components(batch.column(1), length) * scale)
            cell, away = nearest_centre(x, pivots) if len(x) else (np.zeros(0, np.int64), np.zeros(0))
            packed = pa.array([v.tobytes() for v in x.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, batch.column(2), pa.array(cell.astype(np.int32)), pa.array(away)],
                                             ["vec_id", "v", "asks", "cell", "away"])

    placed = stored(spark, rows.mapInArrow(place, "vec_id long, v binary, asks boolean, cell int, away double"), "vector-cells")
    cells = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect()}
    parts = [-(-cells[c].n // block_rows) if c in cells else 0 for c in range(len(pivots))]
    radius = np.asarray([cells[c].away if c in cells else NONE for c in range(len(pivots))])
    blocks = placed.select("cell", F.pmod(F.xxhash64("vec_id", "v"), _by_cell(parts)).cast("int").alias("part"), "vec_id", "v")

    asked = placed.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("v", "cell")).alias("own")).select("query_id", "own.*")
    asked = stored(spark, asked, "vector-queries")
    # Neighbouring groups' queries share a chunk, so that its blocks differ little.
    asking = {r.cell: r["count"] for r in asked.groupBy("cell").count().collect()}
    before = np.cumsum([0, *(asking.get(c, 0) for c in range(len(pivots)))])
    chunk = F.floor((_by_cell(before.tolist()[:-1]) + F.pmod(F.xxhash64("query_id"), F.greatest(_by_cell(np.diff(before).tolist()), F.lit(1)))) / CHUNK_QUERIES)
    asked = asked.withColumn("chunk", chunk.cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), _by_cell(parts) - 1)).alias("part")

    home = _search_blocks(asked.select("cell", every_part, "chunk", "query_id", "v", F.lit(float("-inf")).alias("least")), blocks, k)
    home = stored(spark, _ranked(home, k), "own-cell-results")
    least = home.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _doubles(batch.column(1)) if batch.num_rows else np.zeros((0, length))
            highest = q @ pivots.T + np.linalg.norm(q, axis=1)[:, None] * radius[None, :] if len(q) else np.zeros((0, len(pivots)))
            open_ = highest * (1 + 1e-9 * np.sign(highest)) + 1e-6 >= batch.column(4).to_numpy()[:, None]
            open_[np.arange(len(q)), batch.column(2).to_numpy()] = False
            open_[:, np.isneginf(radius)] = False
            row, cell = np.nonzero(open_)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(cell.astype(np.int32)), taken.column(3), taken.column(4)],
                                             ["query_id", "v", "cell", "chunk", "least"])

    known = asked.join(least, "query_id", "left").select("query_id", "v", "cell", "chunk", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    away = known.mapInArrow(reachable, "query_id long, v binary, cell int, chunk int, least double")
    targets = stored(spark, away.select("cell", every_part, "chunk", "query_id", "v", "least"), "vector-targets")
    found = home.select("query_id", "vec_id", "score").union(_search_blocks(targets, blocks, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")

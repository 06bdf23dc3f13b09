"""Compression of vectors to short codes, one byte for each of a few consecutive parts.

Every part has a codebook of typical parts, learned by rounds of assignment and
averaging; a code names the nearest entry of each. All of it is integer
arithmetic, so the codes are the same on any cluster.

The nearest entry is found on Walsh-Hadamard transforms. The transform keeps
squared distances up to a constant factor, the padded length, and gathers
smooth parts' differences in its first coefficients. Distances are summed
coefficient by coefficient in order of sequency (sign changes), and an entry is
out as soon as its sum exceeds the whole distance of another one.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import components, usable_vectors

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
ROWS_AT_ONCE = 512


def _padded(length: int) -> int:
    return 1 << max(0, length - 1).bit_length()


def _butterflies(x: np.ndarray) -> np.ndarray:
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        half *= 2
    return x


@functools.lru_cache(maxsize=8)
def _sequency_order(n: int) -> np.ndarray:
    signs = _butterflies(np.eye(n, dtype=np.int64))
    return np.argsort((signs[1:] != signs[:-1]).sum(axis=0), kind="stable")


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """Integer transform of each row, zero-padded to a power of two, in order of sequency."""
    n = _padded(x.shape[1])
    padded = np.zeros((len(x), n), np.int64)
    padded[:, :x.shape[1]] = x
    return _butterflies(padded)[:, _sequency_order(n)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (of equally near ones the first) and the squared distance to it."""
    book = walsh_hadamard(entries)
    n, by_coefficient = book.shape[1], np.ascontiguousarray(book.T)
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), ROWS_AT_ONCE):
        x = walsh_hadamard(parts[at:at + ROWS_AT_ONCE])
        own = np.ascontiguousarray(x.T)
        total = np.zeros((len(x), len(book)), np.int64)
        for c in range(-(-n // 2)):
            difference = own[c][:, None] - by_coefficient[c]
            difference *= difference
            total += difference
        reached = ((x - book[total.argmin(axis=1)]) ** 2).sum(axis=1)  # what the best must not exceed
        row, entry = np.nonzero(total <= reached[:, None])
        total = total[row, entry]
        for c in range(-(-n // 2), n):
            total += (own[c][row] - by_coefficient[c][entry]) ** 2
            left = total <= reached[row]
            row, entry, total = row[left], entry[left], total[left]
        starts = np.searchsorted(row, np.arange(len(x)))
        least = np.minimum.reduceat(total, starts)
        best = np.flatnonzero(total == least[row])
        index[at:at + len(x)] = entry[best[np.searchsorted(row[best], np.arange(len(x)))]]
        distance[at:at + len(x)] = least // n
    return index, distance


def _split(column: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """Scaled whole numbers of the vectors as (part, row, component); a last part that is short ends in zeros."""
    size = -(-length // parts)
    x = np.zeros((len(column), parts * size), np.int64)
    x[:, :length] = np.floor(components(column, length) * scale)
    return x.reshape(len(column), parts, size).transpose(1, 0, 2)


def _sums(rows: DataFrame, length: int, scale: int, books: np.ndarray) -> DataFrame:
    """Component sums and sizes of the parts nearest to each entry."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for p, own in enumerate(_split(batch.column(0), length, len(books), scale)):
                entry = nearest_entries(own, books[p])[0]
                order = np.argsort(entry, kind="stable")
                used, starts, n = np.unique(entry[order], return_index=True, return_counts=True)
                if len(used):
                    sums[p, used] += np.add.reduceat(own[order], starts, axis=0)
                    sizes[p, used] += n
        p, e, c = np.nonzero(np.broadcast_to(sizes[:, :, None] > 0, books.shape))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (p, e, c, sums[p, e, c], sizes[p, e])],
                                         ["part", "entry", "component", "total", "n"])

    found = rows.mapInArrow(assign, "part long, entry long, component long, total long, n long")
    return found.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fit_codebooks(rows: DataFrame, length: int, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks as whole numbers by part, entry and component, learned from all rows.

    They start as the parts of the rows with the smallest ids (equal ids by
    vector; rows without id are not taken). In each round, every entry becomes
    the floored mean of the parts nearest to it; one without parts stays.
    Only sums reach the driver: one for each entry and component.
    """
    first = rows.where(F.col(id_column).isNotNull()).orderBy(id_column, column).limit(entries).select(column).toArrow()
    books = _split(first.column(0).combine_chunks(), length, parts, scale).copy()
    for _ in range(rounds if books.size else 0):
        for r in _sums(rows.select(column), length, scale, books).collect():
            books[r.part, r.entry, r.component] = r.total // r.n
    return books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(rows: DataFrame, length: int, books: np.ndarray, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The rows without ``column``, plus ``code`` (two hex digits a part) and ``error`` (squared distance to the entries).

    Columns of those names are replaced.
    """
    rows = rows.drop("code", "error")
    others = [c for c in rows.columns if c != column]
    digits = np.asarray([f"{i:02x}" for i in range(max(256, books.shape[1]))], object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            for p, own in enumerate(_split(batch.column(len(others)), length, len(books), scale)):
                entry, distance = nearest_entries(own, books[p])
                code, error = code + digits[entry], error + distance
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(code, pa.string()), pa.array(error)], [*others, "code", "error"])

    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "code string, error long"])
    return rows.select(*others, column).mapInArrow(encode, schema)


def compress_vectors(table: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The table's usable rows with their codes, and the codebooks they refer to.

    Rows that repeat count each time, a table of fewer rows than entries has
    that many entries, and one without usable rows gives no rows. See
    ``usable_vectors`` for the rows left out.
    """
    # The padded length times a whole squared distance must fit into 64 bits.
    rows, length = usable_vectors(table, column, lambda n: 2.0**30 / scale / _padded(-(-n // parts)))
    books = fit_codebooks(rows, length, id_column, column, parts, entries, rounds, scale)
    return encode_vectors(rows, length, books, column, scale), books

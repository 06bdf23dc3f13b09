"""Words of whole text columns as 64-bit hashes, vectorised over Arrow batches.

Words are runs of bytes that are not ASCII white space (space, tab, line
breaks). A batch is worked through in groups of rows of bounded size, so the
arrays stay small however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b"\t\n\x0b\x0c\r "
GROUP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _tables() -> dict[str, np.ndarray]:
    """A random 64-bit value per byte, 0 for separators.

    ``exact`` keeps case, ``folded`` treats A-Z as a-z, and ``plain`` also takes ASCII signs as separators.
    """
    values = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[list(SEPARATORS)] = 0
    folded = values.copy()
    folded[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    plain = folded.copy()
    plain[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return {"exact": values, "folded": folded, "plain": plain}


_VALUES = _tables()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, GROUP_BYTES + 1)
        steps = [np.full(size, b, np.uint64) for b in (_BASE, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls and each row's place in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def row_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive rows of at most ``size`` bytes together, or one longer row; nulls become empty texts."""
    texts = texts.fill_null("")
    _, at = buffers(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield i, texts.slice(i, j - i)
        i = j


def hash_words(texts: pa.Array, form: str = "exact") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and where each row's words begin (one more entry than rows).

    Equal words have equal hashes wherever they stand. ``form`` is ``exact``, ``folded`` (A-Z as a-z)
    or ``plain`` (folded, and ASCII signs part words too).
    """
    raw, at = buffers(texts)
    starts, hashes, i = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while i < len(raw):
        j = min(len(raw), i + GROUP_BYTES)
        values = _VALUES[form][raw[i:j]]
        if j < len(raw):  # a long text is cut where no word is cut
            blank = np.flatnonzero(values == 0)
            while not len(blank) and j < len(raw):
                j = min(len(raw), i + 2 * (j - i))
                values = _VALUES[form][raw[i:j]]
                blank = np.flatnonzero(values == 0)
            if j < len(raw):
                j = i + int(blank[-1]) + 1
                values = values[:j - i]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = at[(at >= i) & (at < j)] - i
        begins[edges] = inside[edges]
        begins = np.flatnonzero(begins)
        if len(begins):
            power, inverse = _power_tables(j - i)
            hashes.append(mix(np.add.reduceat(values * power[:j - i], begins) * inverse[begins]))
            starts.append(begins + i)
        i = j
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words within a row, and where each row's windows begin.

    A row with fewer words, but at least one, has its whole word sequence as its only window.
    """
    count = np.diff(first)
    sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], sizes)
    total = np.zeros(len(place), np.uint64)
    left = np.repeat(first[1:], sizes) - place
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        word = padded[place + k]
        if count.size and count.min() < n:
            word = np.where(left > k, word, np.uint64(0))
        total = (total + word) * np.uint64(_BASE)
    return mix(total), begins


def sorted_sets(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct values in ascending order."""
    return [np.unique(values[i:j]) for i, j in zip(first[:-1], first[1:])]

"""Best-fit packing of token sequences in bulk-synchronous steps.

Documents longer than a sequence are cut into whole sequences and a rest. The
pieces are ranked within their length, longest first, and so are the gaps left
in open sequences. One step places all pieces of one length at once: each goes
to the successor of its length among the gaps (the smallest gap that holds
it), the rank decides which piece gets which of several equal gaps, and the
gaps shrink before the next step. Pieces that find no gap open new sequences.

Equal gaps are interchangeable, so a step works on runs of equal gaps, of
which there are at most a few for each length up to the capacity, however many
documents there are. Ranks, and each piece's place, are worked out by Spark.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.tokens import encoder

CAPACITY = 4096
END_ID = 1
ROWS_PER_BLOCK = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each document's text and the end id.

    A null text counts as empty. Columns: ``doc_id, piece, start, length, ids_crc32``.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for k, i in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[i:i + 4 * capacity]
                    rows.append((doc, k, i // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_steps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_rank, first_sequence, offset)`` runs.

    ``counts`` holds the number of pieces of each length. The pieces of a run
    take consecutive sequences, the first rank the first sequence.
    """
    runs, gaps, opened = [], [], 0  # gaps: (gap, first sequence, number), ascending
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            i = bisect.bisect_left(gaps, (length, -1, -1))
            if i < len(gaps):
                gap, first, number = gaps.pop(i)
                taken = min(left, number)
                if taken < number:
                    bisect.insort(gaps, (gap, first + taken, number - taken))
            else:
                per, gap = capacity // length, capacity
                taken = -(-left // per)
                first, opened = opened, opened + taken
            runs.append((length, rank, first, capacity - gap))
            rank, left = rank + taken, left - taken
            shrunk = gap - length
            if shrunk:
                bisect.insort(gaps, (shrunk, first, taken))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every row gets a place, repeated and tied rows each their own; within a
    sequence the places are gapless from 0. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = stored(spark, pieces, "pieces")
    blocks = -(-pieces.count() // ROWS_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks * 8))
    pieces = pieces.withColumn("_block", block)
    sizes = pieces.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(spark, sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "piece-counts")
    counts = dict(sizes.groupBy("length").agg(F.sum("_n")).collect())  # at most one row a length
    runs = sorted(best_fit_steps(counts, capacity))
    lengths, ranks, firsts, offsets = (np.asarray(c, np.int64) for c in (zip(*runs) if runs else ([], [], [], [])))
    keys = (lengths << 44) + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "_rank"))
            run = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(firsts[run] + rank - ranks[run]), pa.array(offsets[run])],
                [*kept, "sequence_id", "offset"])

    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_row", F.row_number().over(within) - 1)
              .join(sizes.drop("_n"), ["length", "_block"])
              .withColumn("_rank", F.col("_row") + F.col("_before"))
              .select(*[c for c in pieces.columns if c != "_block"], "_rank"))
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(place, f"{out}, sequence_id long, offset long")

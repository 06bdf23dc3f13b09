"""Token ids of a corpus in files: one concatenated id array with Elias-Fano document boundaries.

A file holds segments. A segment is the ids of consecutive documents in
``doc_id`` order as one little-endian array (16 bits an id where the
vocabulary allows it, else 32), the documents' ids, and the documents' ends
within the array in Elias-Fano form: the low bits of each end packed side by
side, the high bits as a unary bitmap. That takes about ``2 + log2(ids per
document)`` bits a document instead of 64. A directory of every 256th set bit
of the bitmap, an eighth of a bit a document, lets ``select`` find any single
boundary without reading the others.

Files are written by Spark's Parquet writer, so they reach any store that
Spark does, appear only when complete, and a lost executor's part is redone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder
from marketlens.operators.joins import broadcast_if_small

END_ID = 1
SEGMENT_IDS = 1 << 20
TEXT_BYTES_PER_RANGE = 32 << 20
# Set bits of the high bitmap between two entries of its directory.
DIRECTORY_STEP = 256
# File parts whose places are sent to every executor; beyond that they are joined with a shuffle.
BROADCAST_PARTS = 1_000_000

# ``before`` counts the ids of the part's earlier segments.
SEGMENT_SCHEMA = ("part int, before long, first_doc long, last_doc long, n_docs long, n_ids long, id_bytes int, doc_ids binary, "
                  "low_bits int, low binary, high binary, directory binary, ids binary")


def elias_fano(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """Encode ascending non-negative integers: number of low bits, packed low bits, unary high bits."""
    n = len(ends)
    if not n:
        return 0, b"", b""
    low_bits = max(0, int(int(ends[-1]) // n).bit_length() - 1)
    low = (ends[:, None] >> np.arange(low_bits)) & 1
    high = np.zeros((int(ends[-1]) >> low_bits) + n, np.uint8)
    high[(ends >> low_bits) + np.arange(n)] = 1
    pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return low_bits, pack(low), pack(high)


def _low(low: bytes, low_bits: int, i: int) -> int:
    whole = int.from_bytes(low[i * low_bits // 8:((i + 1) * low_bits + 7) // 8], "little")
    return (whole >> (i * low_bits % 8)) & ((1 << low_bits) - 1)


def directory_of(high: bytes) -> bytes:
    """Places of every ``DIRECTORY_STEP``-th set bit, the first included."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))
    return ones[::DIRECTORY_STEP].astype("<u4").tobytes()


def select(low_bits: int, low: bytes, high: bytes, directory: bytes, i: int) -> int:
    """The ``i``-th encoded integer, from the place of the ``i``-th set bit."""
    entry, left = divmod(i, DIRECTORY_STEP)
    places = np.frombuffer(directory, "<u4", min(2, len(directory) // 4 - entry), 4 * entry)
    start, end = int(places[0]) // 8, int(places[1]) // 8 + 1 if len(places) > 1 else len(high)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high[start:end], np.uint8), bitorder="little")) + 8 * start
    place = int(ones[np.searchsorted(ones, places[0]) + left])
    return ((place - i) << low_bits) | _low(low, low_bits, i)


def select_all(low_bits: int, low: bytes, high: bytes, n: int) -> np.ndarray:
    """All encoded integers."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8), bitorder="little")[:n * low_bits]
    lows = bits.reshape(n, low_bits).astype(np.int64) @ (1 << np.arange(low_bits, dtype=np.int64))
    return ((ones - np.arange(n)) << low_bits) | lows


def _segment(part: int, before: int, docs: list[int], sizes: list[int], ids: list[bytes]) -> tuple:
    array = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(array) or array.max() < 1 << 16 else 4
    low_bits, low, high = elias_fano(np.cumsum(sizes, dtype=np.int64))
    return (part, before, docs[0], docs[-1], len(docs), len(array), width, np.asarray(docs, "<i8").tobytes(),
            low_bits, low, high, directory_of(high), array.astype(f"<u{width}").tobytes())


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``text`` of all documents in ascending ``doc_id`` order and write the files to ``path``.

    Documents are dealt to tasks by ranges of ``doc_id``, sorted within each
    and encoded there; part ``p`` holds smaller ids than part ``p + 1``. A null
    text counts as empty and gives the end id alone. Rows without ``doc_id``
    come first; rows that repeat one stand next to each other. Other columns
    are not read.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode_text = TaskContext.get().partitionId(), encoder(tokenizer_path).encode
        names = [f.split()[0] for f in SEGMENT_SCHEMA.split(", ")]
        kinds = [pa.int32(), *[pa.int64()] * 5, pa.int32(), pa.binary(), pa.int32(), *[pa.binary()] * 4]
        before, ids, held, sizes, size = 0, [], [], [], 0

        def row() -> pa.RecordBatch:
            values = _segment(part, before, held, sizes, ids)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode_text(text.as_py() or "") + end
                held.append(-1 if doc is None else doc)
                sizes.append(len(found) // 4)
                ids.append(found)
                size += len(found) // 4
                if size >= segment_ids:
                    yield row()
                    before, ids, held, sizes, size = before + size, [], [], [], 0
        if held:
            yield row()

    text_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(docs.sparkSession.sparkContext.defaultParallelism, -(-text_bytes // TEXT_BYTES_PER_RANGE))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(int(ranges), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path))


def _part_starts(segments: DataFrame) -> DataFrame:
    """``part, start``: the ids of all earlier parts, as a running sum within blocks of parts and over the blocks."""
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("size")).withColumn("block", F.floor(F.col("part") / 1024))
    earlier = lambda window, order: F.coalesce(F.sum("size").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("size"))
    blocks = blocks.select("block", earlier(Window.partitionBy(F.lit(0)), "block").alias("block_start"))
    within = sizes.select("part", "block", earlier(Window.partitionBy("block"), "part").alias("start"))
    return within.join(blocks, "block").select("part", (F.col("block_start") + F.col("start")).alias("start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is a little-endian array of unsigned 32-bit integers. The sizes of
    the file parts, one number each, are summed to place each part in the whole.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    placed = segments.join(broadcast_if_small(_part_starts(segments), BROADCAST_PARTS), "part")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                ends = select_all(s["low_bits"], s["low"], s["high"], s["n_docs"])
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(s["ids"], f"<u{s['id_bytes']}").astype("<u4")
                held = np.frombuffer(s["doc_ids"], "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, mask=held < 0), pa.array(begins + s["start"] + s["before"]),
                     pa.array(ends - begins), pa.array([ids[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_ids_of(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of the documents asked for, one row for each stored row of theirs.

    Only segments whose range holds one of them are read, and within those
    only the documents' own boundaries are looked up.
    """
    wanted = np.unique(np.asarray(doc_ids, np.int64))
    held = F.exists(F.lit(wanted.tolist()).cast("array<long>"), lambda d: d.between(F.col("first_doc"), F.col("last_doc")))
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    if len(wanted):  # reaches the scan, whose statistics skip files outside the range
        segments = segments.where((F.col("last_doc") >= int(wanted[0])) & (F.col("first_doc") <= int(wanted[-1])))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                docs, width = np.frombuffer(s["doc_ids"], "<i8"), s["id_bytes"]
                end = lambda i: select(s["low_bits"], s["low"], s["high"], s["directory"], i) if i >= 0 else 0
                rows = [i for d in wanted for i in range(*np.searchsorted(docs, [d, d + 1]))]
                ids = [np.frombuffer(s["ids"][end(i - 1) * width:end(i) * width], f"<u{width}").astype("<u4").tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays([pa.array(docs[rows], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return segments.where(held).mapInArrow(find, "doc_id long, ids binary")

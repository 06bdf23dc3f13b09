"""Fixity audit of web archives with Merkle trees.

Captured pages become WARC response records, laid out in archive files with
the offset of each record. A record's digest is a leaf; the next level hashes
the records of a byte range in offset order, then files, then groups of files
up to one root. Two replicas with equal roots are equal. Otherwise the audit
compares level by level and follows only the branches whose hashes differ,
down to the records that are altered, missing or surplus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

FILE_BYTES = 8 << 20
RANGE_BYTES = 1 << 18
TASK_BYTES = 32 << 20
FAN_OUT = 64


def archive_records(pages: DataFrame, file_bytes: int = FILE_BYTES, files: int | None = None) -> DataFrame:
    """WARC records of ``pages`` (``page_id, url, html``): ``page_id, file, offset, length, record``.

    Records are dealt to files by a hash of their content and stand there in
    the order of ``page_id`` and hash, so the same pages give the same archive
    however they are read. Null fields are written as empty; rows that repeat a
    page give a record each; a page longer than ``file_bytes`` makes its file
    longer. Other columns are not read.

    The number of files follows from the size. To compare archives of different
    sizes record by record, give both the same number in ``files``.
    """
    body = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")).alias("record"))
    total = records.select(F.sum(F.octet_length("record"))).first()[0] or 0
    dealt = records.withColumn("key", F.xxhash64("page_id", "record")).withColumn("length", F.octet_length("record").cast("long"))
    dealt = dealt.withColumn("file", F.pmod("key", F.lit(files or -(-total // file_bytes) or 1)))
    # Tasks get about as many bytes each at any size.
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    order = Window.partitionBy("file").orderBy("page_id", "key").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.repartition(int(tasks), "file").select(
        "page_id", "file", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"), "length", "record")


def _up(level: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Hash the ordered children of each parent."""
    children = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return level.groupBy(*keys).agg(F.sha2(F.to_json(children), 256).alias("hash"))


def merkle_tree(records: DataFrame, range_bytes: int = RANGE_BYTES) -> dict[str, DataFrame]:
    """Levels ``records``, ``ranges``, ``files``, ``groups`` and ``root`` of a replica's tree."""
    leaves = records.select("page_id", "file", "offset", "length", F.sha2("record", 256).alias("hash"))
    leaves = stored(records.sparkSession, leaves.withColumn("range", F.floor(F.col("offset") / range_bytes)), "record-hashes")
    ranges = stored(records.sparkSession, _up(leaves, ["file", "range"], "offset"), "range-hashes")
    files = _up(ranges, ["file"], "range").withColumn("group", F.floor(F.col("file") / FAN_OUT))
    groups = _up(files, ["group"], "file")
    return {"records": leaves, "ranges": ranges, "files": files, "groups": groups, "root": _up(groups, [], "group")}


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str], parents: DataFrame | None) -> DataFrame:
    """Keys of a level whose hashes differ or that one side lacks, below the given parents only."""
    if parents is not None:
        ours, theirs = (x.join(parents, parents.columns, "left_semi") for x in (ours, theirs))
    both = ours.select(*keys, F.col("hash").alias("one")).join(theirs.select(*keys, F.col("hash").alias("other")), keys, "full")
    return both.where(~F.col("one").eqNullSafe(F.col("other"))).select(*keys)


def audit(ours: dict[str, DataFrame], theirs: dict[str, DataFrame]) -> DataFrame:
    """Records that differ between two replicas: ``page_id, file, offset, length, status``.

    ``status`` is ``altered``, ``missing`` (only ours has it) or ``surplus``.
    Equal or empty replicas give no rows, and only their roots are compared.
    """
    spark = ours["root"].sparkSession
    records = ours["records"]
    kinds = "page_id long, file long, offset long, length long, status string"
    if ours["root"].select("hash").first() == theirs["root"].select("hash").first():
        return spark.createDataFrame([], kinds)
    groups = _differing(ours["groups"], theirs["groups"], ["group"], None)
    files = _differing(ours["files"], theirs["files"], ["group", "file"], groups).select("file")
    ranges = stored(spark, _differing(ours["ranges"], theirs["ranges"], ["file", "range"], files), "differing-ranges")
    one, other = (x["records"].join(ranges, ["file", "range"], "left_semi") for x in (ours, theirs))
    other = other.select("file", "offset", F.col("page_id").alias("page_2"), F.col("length").alias("length_2"), F.col("hash").alias("hash_2"))
    both = one.join(other, ["file", "offset"], "full").where(~F.col("hash").eqNullSafe(F.col("hash_2")))
    status = F.when(F.col("hash_2").isNull(), "missing").when(F.col("hash").isNull(), "surplus").otherwise("altered")
    return both.select(F.coalesce("page_id", "page_2").alias("page_id"), "file", "offset",
                       F.coalesce("length", "length_2").alias("length"), status.alias("status"))

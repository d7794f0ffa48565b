"""Exact de-duplication of texts through an extendible-hash index on shared files.

Texts are filed by the leading bits of their hash.  A directory maps those bits to buckets; while
a bucket holds too much text and can still be split, the directory doubles and the overfull
buckets give up half of their range.  The task that owns a bucket chains texts of equal hash,
compares their bytes and writes one index entry for each distinct text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.common import keep_rows, lower_ascii
from flightmart.session import stored

# Distinct text that a bucket may hold.  The directory has a few entries for each such amount, so
# a collection of 100 TB needs about a million of them (8 MB).
BUCKET_BYTES = 256 << 20
BUCKETS_PER_TASK = 8


def normalised(text: Column) -> Column:
    """What is compared: the text with A-Z lower-cased; null counts as empty."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def grow_directory(loads: DataFrame, bucket_bytes: int, min_buckets: int) -> np.ndarray:
    """Bucket number for each value of the leading hash bits; its length is a power of two.

    ``loads`` has ``hash`` and ``bytes`` for each distinct hash.  Only the overfull buckets of a
    round come to the caller.  A bucket whose texts all share one hash can't be split.
    """
    total = loads.agg(F.sum("bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(total / bucket_bytes, min_buckets))))
    buckets = np.arange(1 << depth)
    count = len(buckets)
    while True:
        slots = loads.groupBy(F.shiftrightunsigned("hash", 64 - depth).alias("slot")).agg(
            F.sum("bytes").alias("bytes"), (F.min("hash") < F.max("hash")).alias("divisible")
        )
        overfull = [r.slot for r in slots.where(F.col("divisible") & (F.col("bytes") > bucket_bytes)).collect()]
        if not overfull:
            return buckets
        buckets = np.repeat(buckets, 2)
        depth += 1
        for slot in overfull:
            buckets[2 * slot + 1] = count
            count += 1


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``), written under the cluster's shared folder.

    One row for each distinct normalised text: ``bucket``, ``hash``, ``text_sha256``, ``keep_id``
    (the largest ``doc_id`` with that text) and ``group_size``.
    """
    spark = docs.sparkSession
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", F.xxhash64(text).alias("hash"), text.alias("text"))
    loads = stored(rows.groupBy("hash").agg(F.max(F.octet_length("text")).cast("long").alias("bytes")), "text_sizes")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    directory = grow_directory(loads, bucket_bytes, BUCKETS_PER_TASK * tasks)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    entries = rows.mapInArrow(
        _combine_copies(directory), f"bucket long, hash long, text string, keep_id {id_type}, group_size long"
    )
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "hash")
    chained = owned.mapInArrow(
        _chain_equal_hashes, f"bucket long, hash long, text string, keep_id {id_type}, group_size long"
    )
    return stored(
        chained.select("bucket", "hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text_index"
    )


def _combine_copies(directory: np.ndarray):
    """Assign buckets and merge equal texts of a batch, so that mass copies never travel one by one."""
    shift = np.uint64(64 - int(math.log2(len(directory))))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(["hash", "text"])
            table = groups.aggregate([("doc_id", "max"), ([], "count_all")])
            slots = table["hash"].to_numpy().view(np.uint64) >> shift
            columns = [pa.array(directory[slots]), table["hash"], table["text"], table["doc_id_max"], table["count_all"]]
            yield from pa.table(columns, names=["bucket", "hash", "text", "keep_id", "group_size"]).to_batches()

    return combine


def _chain_equal_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts in rows sorted by hash; different texts of one hash stay apart in its chain."""
    chain: list[dict] = []
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if chain and chain[0]["hash"] != row["hash"]:
                done += chain
                chain = []
            same = next((link for link in chain if link["text"] == row["text"]), None)
            if same is None:
                chain.append(row)
            else:
                same["keep_id"] = max((i for i in (same["keep_id"], row["keep_id"]) if i is not None), default=None)
                same["group_size"] += row["group_size"]
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=batch.schema)
    if chain:
        yield pa.RecordBatch.from_pylist(chain, schema=batch.schema)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): which of its equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Returns
    ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group; null only if it has no other),
    ``group_size``, ``kept`` (the row carries that id) and ``text_sha256`` of the normalised text.
    Rows repeated with the same id each get a row and count in ``group_size``.  Further columns
    are ignored; an empty table gives an empty result.
    """
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    index = build_index(docs, bucket_bytes).select("hash", "text_sha256", "keep_id", "group_size")
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest ``doc_id``; columns unchanged."""
    keepers = build_index(docs, bucket_bytes).select("keep_id", "text_sha256")
    return keep_rows(docs, F.sha2(normalised(F.col("text")), 256), keepers)

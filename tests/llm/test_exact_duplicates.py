"""Exact duplicates against a dictionary of texts."""

from __future__ import annotations

import hashlib

import pyarrow as pa

from flightmart.llm import exact_dedup

SCHEMA = "doc_id long, text string, hash string, group_size int"


def rows():
    texts = [f"text {i % 40}" for i in range(100)] + ["TEXT 1", "Text 2 ", "É", "é", None, "", " ", "x" * 300_000, "X" * 300_000]
    return [(i, t, "x", 0) for i, t in enumerate(texts)]


def normal(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_groups_match_a_dictionary(spark):
    table = [*rows(), rows()[3]]
    groups = {}
    for i, text, *_ in table:
        groups.setdefault(normal(text), []).append(i)
    expected = sorted(
        (i, max(g), len(g), i == max(g), hashlib.sha256(normal(t).encode()).hexdigest())
        for i, t, *_ in table
        for g in [groups[normal(t)]]
    )
    # Buckets of 100 bytes make the directory double several times.
    for bucket_bytes in (exact_dedup.BUCKET_BYTES, 100):
        found = exact_dedup.exact_duplicates(spark.createDataFrame(table, SCHEMA), bucket_bytes).collect()
        assert sorted(map(tuple, found)) == expected


def test_directory_splits_overfull_buckets_only(spark):
    near = [(h, 60) for h in (1, 2, 3, 1 << 40)]  # all in the lowest slot until the directory is deep
    loads = spark.createDataFrame([*near, (-1, 500), (1 << 62, 10)], "hash long, bytes long")
    buckets = exact_dedup.grow_directory(loads, 200, 2)
    depth = len(buckets).bit_length() - 1
    load = {}
    for value, size in [*near, (-1, 500), (1 << 62, 10)]:
        load.setdefault(buckets[(value % 2**64) >> (64 - depth)], []).append(size)
    assert sorted(sum(sizes) for sizes in load.values()) == [10, 60, 180, 500]


def test_equal_hashes_of_different_texts_stay_apart():
    names = ["bucket", "hash", "text", "keep_id", "group_size"]
    first = pa.RecordBatch.from_arrays([pa.array(c) for c in ([0, 0], [5, 5], ["a", "b"], [1, 2], [1, 3])], names=names)
    second = pa.RecordBatch.from_arrays([pa.array(c) for c in ([0, 0], [5, 6], ["a", "a"], [9, 4], [2, 1])], names=names)
    found = [r for batch in exact_dedup._chain_equal_hashes(iter([first, second])) for r in batch.to_pylist()]
    assert [(r["hash"], r["text"], r["keep_id"], r["group_size"]) for r in found] == [(5, "a", 9, 3), (5, "b", 2, 3), (6, "a", 4, 1)]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([*rows(), rows()[-1], (None, "text 5", "x", 0), (None, "alone", "x", 0)], SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    last = {normal(t): i for i, t, *_ in rows()} | {"alone": None}
    assert sorted((normal(r.text), r.doc_id or -1) for r in kept.collect()) == sorted((t, i or -1) for t, i in last.items())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).collect() == []
    assert exact_dedup.drop_exact_duplicates(empty).collect() == []

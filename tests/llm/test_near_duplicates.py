"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from flightmart.llm import simhash
from flightmart.llm.common import keep_rows
from flightmart.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, fingerprint string, keeper int"


def plain_fingerprint(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest index reachable from each value over links of at most two bits."""
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def texts():
    draw = random.Random(1)
    rows = []
    for _ in range(12):
        words = draw.choices(WORDS, k=300)
        rows += [" ".join(words), " ".join(words).upper(), " ".join([*words[:-1], "changed"]), " ".join([*words, "more"])]
    return [*rows, None, "", " \t\n", "one", "one two", "ONE two", "één\x00two three four", rows[0], rows[0]]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    rows.append(rows[-1])
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    values = [plain_fingerprint(t) for _, t, *_ in rows]
    groups = plain_groups(values)
    expected = sorted((i, f"{v:016x}", g) for (i, *_), v, g in zip(rows, values, groups))
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    groups = plain_groups([plain_fingerprint(t) for _, t, *_ in rows])
    docs = spark.createDataFrame([*rows, rows[0], (None, "text without an id", "x", 1)], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups))
    assert kept.where("doc_id is null").count() == 1


def test_close_pairs_lose_no_link(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in (1, 2, 3):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for bound in (0, 1, 2, 3):
        pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), bound).collect()
        expected = {
            frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= bound
        }
        assert {frozenset(p) for p in pairs} == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (1, 0)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []


def test_plans_spread_the_lookup_and_move_texts_once(spark, scratch):
    path = f"{scratch}/docs"
    spark.createDataFrame([(i, "text", i) for i in range(9)], "doc_id long, text string, fp long").write.parquet(path)
    docs = spark.read.parquet(path)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "REPARTITION_BY_NUM" in plan(simhash.close_pairs(docs.select("fp").distinct(), 2))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kept = plan(keep_rows(docs, F.col("text"), docs.select("doc_id", "text")))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [line for line in kept.splitlines() if "Exchange hashpartitioning(content" in line]
    assert len(moved) == 1


def test_lookup_keys_are_never_sent_whole_to_every_task(spark):
    # Small as the table is, its keys are dozens of times as many.
    values = spark.range(1000).select(F.xxhash64("id").alias("fp")).distinct()
    plan = simhash.close_pairs(values, max_bits=2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

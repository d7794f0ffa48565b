"""Source targets against resharing step by step, and the mix that follows them."""

from __future__ import annotations

from collections import Counter

import pytest

from flightmart.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, copies string"


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight; close sources that are full and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, sum(sizes.values())
    while weight:
        unit = left / sum(weight.values())
        full = [s for s in weight if unit * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * w for s, w in weight.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del weight[s]
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 10, "c": 10},
        {"a": 1000, "b": 1, "c": 2, "Z": 30, "é": 40, None: 5},
        {"a": 5, "b": 0, None: 0},
        {"a": 0},
        {"a": 1, "b": 100, "c": 1, "d": 100, "e": 1, "f": 1},
    ],
)
def test_targets(spark, sizes):
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def documents():
    rows = []
    for i in range(600):
        source = ["hot", "hot", "hot", "b", "c", None][i % 6]
        rows.append((i, " ".join(["w"] * (1 + i * 7 % 50)), source, 0, "x"))
    return [*rows, (600, None, "b", 0, "x"), (601, "", "empty", 0, "x"), (None, "a\x0bb", "b", 0, "x"), rows[0]]


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    plan = mixing.plan_mix(docs)
    rows = plan.select("row.doc_id", "row.source", "size", "target", "copies").collect()
    assert len(rows) == len(documents())
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.03)

    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    expected = Counter({(r.doc_id, r.source): 0 for r in rows})
    for r in rows:
        expected[r.doc_id, r.source] += r.copies
    assert Counter((r.doc_id, r.source) for r in mixed.collect()) == +expected


def test_no_python_on_the_way(spark):
    plan = mixing.mix_sources(spark.createDataFrame(documents(), SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []

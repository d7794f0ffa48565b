"""Bottom-k sketches against sets of shingles."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import common, sketch


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def some_text(seed, words):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=words))


def test_estimates_are_exact_for_short_texts():
    a, b = some_text(1, 60), some_text(1, 60)[:150] + " " + some_text(2, 20)
    x, y = shingles(a), shingles(b)
    p, q = sketch.sketch(a), sketch.sketch(b)
    assert sketch.distinct_shingles(p) == len(x)
    assert sketch.resemblance(p, q) == pytest.approx(len(x & y) / len(x | y))
    assert sketch.containment(q, p) == pytest.approx(len(x & y) / len(y))


def test_estimates_are_close_for_long_texts():
    first, second = some_text(3, 20_000), some_text(4, 10_000)
    a, b = sketch.sketch(first), sketch.sketch(" ".join(first.split()[:10_000]) + " " + second)
    assert sketch.distinct_shingles(a) == pytest.approx(20_000, rel=0.3)
    assert sketch.resemblance(a, b) == pytest.approx(1 / 3, abs=0.15)
    assert sketch.containment(a, b) == pytest.approx(1 / 2, abs=0.2)


def test_parts_merge_into_the_whole(monkeypatch):
    text = some_text(5, 3000)
    whole = sketch.sketch(text)
    words = text.split()
    parts = [sketch.sketch(" ".join(words[i : i + 504])) for i in range(0, 3000, 500)]
    assert np.array_equal(sketch.merge(*parts), whole)
    monkeypatch.setattr(common, "PIECE_BYTES", 100)
    assert np.array_equal(sketch.sketch(text), whole)


def test_columns_on_odd_texts(spark):
    texts = [None, "", "one two", "ONE TWO", "a b c d e f", some_text(6, 400)]
    docs = spark.createDataFrame([(t, some_text(6, 400)) for t in texts], "text string, other string")
    own, other = (sketch.fingerprint_column(F.col(c)) for c in ("text", "other"))
    versions = sketch.compare_versions(F.array("text", "other"))
    rows = docs.select(own.alias("own"), other.alias("other"), versions.alias("v")).select(
        "*", sketch.resemblance_column(F.col("own"), F.col("other")).alias("likeness")
    )
    for row, text in zip(rows.collect(), texts):
        assert row.likeness == row.v.resemblances[1] == (1.0 if text == texts[-1] else 0.0)
        assert row.v.resemblances[0] == 1.0
        assert bytes(row.own).hex() == row.v.fingerprints[0]
    found = [bytes(r.own) for r in rows.collect()]
    assert found[0] == found[1] == b"" and found[2] == found[3] != b""

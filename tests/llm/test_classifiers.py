"""Language, quality and toxicity: exact parts against plain code, models by held-out accuracy."""

from __future__ import annotations

import math
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import langid, quality, toxicity
from flightmart.llm.common import hash_bucket
from flightmart.sources.tables import read_table

# Made up for the tests.
ODD_TEXTS = [None, "", " \n", "!!! 123", "a", "é" * 3, "word " * 50_000, "\x00", "same", "same"]


def plain_code_length(texts, text, order):
    """Bits for ``text`` by the rules of prediction with partial matching, straight from counts."""
    counts = {}
    data = b"".join(b"\n" * order + t.lower().encode() for t in texts)
    for i in range(len(data)):
        for length in range(order + 1):
            if i >= length:
                followers = counts.setdefault(data[i - length : i], {})
                followers[data[i]] = followers.get(data[i], 0) + 1
    new = b"\n" * order + text.lower().encode()
    bits = 0.0
    for i in range(order, len(new)):
        for length in range(order, -1, -1):
            followers = counts.get(new[i - length : i])
            if followers is None:
                continue
            total = sum(followers.values()) + len(followers)
            if new[i] in followers:
                bits += math.log2(total / followers[new[i]])
                break
            bits += math.log2(total / len(followers))
        else:
            bits += 8
    return bits


def test_code_lengths_match_plain_counting():
    texts = {"x": ["abracadabra", "Cadabra abra"], "y": ["banana bandana", "ananas\nbanana", "é"]}
    for order in (0, 1, 3):
        model = langid.train(texts, order)
        for text in ("abra banana", "zebra", "", "ÉÉ\x00~", "a"):
            expected = [plain_code_length(texts[lang], text, order) for lang in model.languages]
            assert model.code_lengths(text) == pytest.approx(expected, rel=1e-5, abs=1e-4)


def test_long_texts_are_scored_in_slices(monkeypatch):
    model = langid.train({"x": ["abracadabra"], "y": ["banana"]})
    whole = model.code_lengths("abra banana " * 50)
    monkeypatch.setattr(langid, "SLICE_BYTES", 7)
    assert model.code_lengths("abra banana " * 50) == pytest.approx(whole)


def test_pairs_are_summed_in_linear_time():
    draw = np.random.default_rng(4)
    model = quality.FactorisationMachine(0.3, draw.normal(size=20), draw.normal(size=(20, 4)))
    numbers, values = np.array([2, 5, 11, 19]), np.array([0.5, 1.0, -0.2, 0.7])
    total = model.bias + sum(model.weights[n] * v for n, v in zip(numbers, values))
    for i in range(4):
        for j in range(i):
            total += model.factors[numbers[i]] @ model.factors[numbers[j]] * values[i] * values[j]
    assert model.score(numbers, values) == pytest.approx(1 / (1 + math.exp(-total)))


def test_share_of_distinct_words_does_not_fall_with_length():
    words = [f"word{i}" for i in np.random.default_rng(2).integers(0, 3000, 400_000)]
    place = quality.STATISTICS.index("distinct words in each window") - len(quality.STATISTICS)
    shares = [quality.features(" ".join(words[:n]), quality._WordBuckets())[0][place] for n in (1000, 30_500, 400_000)]
    assert len(set(shares)) == 1


def test_quality_is_learned_from_whole_texts(spark):
    # Made up for the test: texts that differ only after a long common beginning.
    texts = ["common start " * 2000 + end * 2000 for end in ("fine ending ", "broken rest ")]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit(docs, labels, F.lit(True))
    fine, broken = (model.score(*quality.features(t, quality._WordBuckets())) for t in texts)
    assert fine > 0.8 and broken < 0.2


def toxic_model(spark, toxic, ordinary):
    rows = [*((True, t) for t in toxic), *((False, t) for t in ordinary)]
    return toxicity.train(spark.createDataFrame(rows, "is_toxic boolean, text string"))


def test_each_dictionary_holds_words_of_its_own_kind(spark):
    # Made up for the test.
    draw = np.random.default_rng(3)
    ordinary = [" ".join(draw.choice(["morning", "garden", "window", "letter"], 40)) for _ in range(50)]
    toxic = [" ".join(f"{i}x{j} horribly" for j in range(20)) + " " + text for i, text in enumerate(ordinary)]
    model = toxic_model(spark, toxic, ordinary)
    assert b" horr" in model.toxic and b" horr" not in model.ordinary
    assert any(word in model.ordinary for word in (b" morn", b" gard", b" wind", b" lett"))


def test_words_behind_a_long_common_beginning_count(spark):
    # Made up for the test.
    common, draw = "common start of text " * 2000, np.random.default_rng(5)
    ends = [" ".join(f"x{n} {word}" for n in draw.integers(0, 10**6, 30)) for word in ("horribly", "pleasant") for _ in range(30)]
    docs = spark.createDataFrame([(i, common + end, "xy"[i // 30]) for i, end in enumerate(ends)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 30).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, F.lit(True)).scorer()
    assert min(map(model, (common + e for e in ends[:30]))) > 0.5 > max(map(model, (common + e for e in ends[30:])))
    language = langid.fit(docs, F.lit(True))
    first, second = (language.code_lengths(ends[i]) for i in (0, 30))
    assert first[0] < first[1] and second[1] < second[0]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    models = {
        "lang": langid.train({"x": ["hello world"], "y": ["hallo welt"]}),
        "quality": quality.train(["good text", "!!! !!!", None], [1, 0, 0]),
        "toxic": toxic_model(spark, ["you fool"], ["good day", ""]),
    }
    text = F.col("text")
    rows = docs.select(
        "doc_id",
        langid.predict(text, models["lang"]).alias("lang"),
        quality.score(text, models["quality"]).alias("quality"),
        toxicity.score(text, models["toxic"]).alias("toxic"),
    ).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert all(0 <= s <= 1 for s in (r.lang.score, r.quality, r.toxic))
        assert (r.lang.lang == "und") == (r.doc_id in (0, 1, 2, 3, 7))
    same = [r for r in rows if ODD_TEXTS[r.doc_id] == "same"]
    assert same[0][1:] == same[1][1:]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    text, every = F.col("text"), F.lit(True)
    row = docs.select(
        langid.predict(text, langid.fit(docs, every)),
        quality.score(text, quality.fit(docs, labels, every)),
        toxicity.score(text, toxicity.fit(docs, labels, every)),
    ).first()
    assert row[0].lang == "und" and 0 <= row[1] <= 1 and 0 <= row[2] <= 1


def test_held_out_accuracy(spark):
    base = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = hash_bucket(F.col("doc_id"), 5) == 0
    text = F.col("text")
    scored = docs.join(labels, "doc_id").where(held_out).select(
        "lang",
        "quality",
        "toxic",
        langid.predict(text, langid.fit(docs, ~held_out))["lang"].alias("found_lang"),
        quality.score(text, quality.fit(docs, labels, ~held_out)).alias("found_quality"),
        toxicity.score(text, toxicity.fit(docs, labels, ~held_out)).alias("found_toxic"),
    )
    rows = scored.toPandas()
    assert (rows.lang == rows.found_lang).mean() > 0.99
    assert ((rows.found_quality >= 0.7) == (rows.quality == 1)).mean() > 0.97
    toxic = rows.found_toxic >= 0.5
    assert toxic[rows.toxic == 1].mean() > 0.8
    assert toxic[rows.toxic == 0].mean() < 0.03

"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from flightmart.llm.spelling import pivots, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_length, min_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def made_up_texts():
    """Words of few letters with many neighbours, chains of ever rarer variants, and odd texts."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abÉé", k=draw.randint(6, 9))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(150)], k=60)) for _ in range(60)]
    chain = ["planetary"] * 2000 + ["planetaryx"] * 150 + ["planetryx"] * 12 + ["planetry"] + ["planetryxx"]
    return [*texts, " ".join(chain), "Planetryxx 7planetryxx,", None, "", "...", texts[0], texts[0]]


@pytest.mark.parametrize("ratio", [2, 10])
def test_same_as_comparing_all_pairs(spark, ratio):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling_variants(docs, ratio=ratio).select("word", "form", "root", "n", "n_near", "form_n").collect()
    expected = plain_variants(texts, 7, 2, ratio)
    assert sorted(map(tuple, found)) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_pivots_share_no_letter_and_are_the_rarest():
    assert pivots([4, 5, 8], [1, 2, 9]) == {4, 8}
    assert pivots([0, 1, 2], [5, 0, 5]) == {0, 2}
    assert pivots([7, 2, 3], [1, 3, 2]) == {3, 7}


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(docs).collect() == []

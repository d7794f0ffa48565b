"""Spelling variants: words one edit apart, each led to its most frequent form.

Candidates come from pivotal grams.  A word's bigrams are ranked from rare to frequent; its three
rarest are its gram prefix, and two of them that share no letter are its pivots.  One edit leaves one
of two disjoint pivots whole, so of two words one edit apart, one has a pivot in the other's prefix.
The pivots are looked up among the prefixes together with the text around the edit: words are cut into
three segments, and the edit lies in one of them, so the two others agree, those before it counted
from the start and those behind it from the end.  Candidates are then verified.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.llm.common import lower_ascii
from flightmart.session import stored

LETTERS = r"A-Za-zÀ-ÿ"
PREFIX_GRAMS = 3
PIVOTS = 2
SEGMENTS = 3


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n``, its occurrences: runs of Latin letters in whole texts, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).groupBy(lower_ascii(F.col("run")).alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """Place of every bigram from rare to frequent; the alphabet has 90 letters, so there are at most 8,100."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = F.array_distinct(F.transform(places, lambda i: F.substring("word", i, F.lit(2))))
    counted = words.where(F.length("word") > 1).select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {r.gram: place for place, r in enumerate(sorted(counted.collect(), key=lambda r: (r["count"], r.gram)))}


def pivots(places: list[int], ranks: list[int], count: int = PIVOTS) -> set[int]:
    """``count`` of the bigrams at ``places`` that share no letter, with the smallest sum of ranks.

    ``best[i]`` is the cheapest choice among the first i bigrams by place, for the number chosen so far.
    """
    seen = sorted(zip(places, ranks))
    best: list[tuple[float, tuple[int, ...]]] = [(0, ())] * (len(seen) + 1)
    for _ in range(count):
        fewer, best = best, [(float("inf"), ())]
        for place, rank in seen:
            cost, chosen = fewer[sum(p <= place - 2 for p, _ in seen)]
            best.append(min(best[-1], (cost + rank, (*chosen, place))))
    return set(best[-1][1])


def gram_prefix(word: Column, ranks: dict[str, int]) -> Column:
    """The rarest bigrams of each word: their place, text and whether they are pivots."""

    @pandas_udf("array<struct<place: int, gram: string, pivot: boolean>>")
    def prefix(words: pd.Series) -> pd.Series:
        return words.map(lambda w: _gram_prefix(w, ranks))

    return prefix(word)


def _gram_prefix(word: str, ranks: dict[str, int]) -> list[dict]:
    rarest = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))[:PREFIX_GRAMS]
    chosen = pivots([i for _, i in rarest], [rank for rank, _ in rarest])
    return [{"place": i, "gram": word[i : i + 2], "pivot": i in chosen} for _, i in rarest]


def _surroundings(word: Column) -> Column:
    """Text outside each segment, for every length that the shorter word of a pair may have."""
    size = F.length(word)
    keys = []
    for shorter in (size - 1, size):
        for i in range(SEGMENTS):
            start, end = (F.floor(shorter * k / SEGMENTS).cast("int") for k in (i, i + 1))
            keys.append(F.xxhash64(shorter, F.lit(i), F.left(word, start), F.right(word, shorter - end)))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words one inserted, deleted or replaced letter apart, once each, with ``n_a``, ``n_b``.

    ``words`` has distinct ``word`` of four letters or more and ``n``.
    """
    grams = stored(words.withColumn("grams", gram_prefix(F.col("word"), gram_ranks(words))), "word_grams")
    keyed = grams.select("word", "n", F.explode("grams").alias("g"), _surroundings(F.col("word")).alias("around"))
    filed = keyed.select("word", "n", "g.place", "g.pivot", "g.gram", F.explode("around").alias("around")).select(
        "word", "n", "place", "pivot", F.xxhash64("gram", "around").alias("key")
    )
    a, b = filed.alias("a"), filed.alias("b")
    candidates = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.col("a.pivot") | F.col("b.pivot"))
        & (F.abs(F.col("a.place") - F.col("b.place")) <= 1)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, candidates).select(
        F.col("a.word").alias("a"), F.col("b.word").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")
    )
    return pairs.distinct()


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the ``text`` of ``docs`` with the form that it is a variant of.

    Words are runs of Latin letters, of ``min_length`` letters and ``min_count`` occurrences at
    least.  Returns ``word``, ``n`` (its occurrences), ``n_near`` (words one edit away), ``form``
    (the most frequent of them, the first in code-point order among equals, if it is ``ratio``
    times as frequent as the word), ``form_n`` and ``root`` (the form of the form, and so on; the word
    itself without a form).

    Null and empty texts hold no word, repeated rows count each time, very long texts are read
    whole, other columns are ignored and an empty table gives an empty result.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("words need four letters for two bigrams without a common one, and the ratio must be 2 or more")
    words = stored(word_counts(docs, min_length, min_count), "words")
    pairs = near_words(words)
    ends = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n")) for x, y in ("ab", "ba")]
    both = pairs.select(F.inline(F.array(*ends)))
    # The smallest of these is the most frequent word, and of equals the first by code point.
    first = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("first")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), first)
    led = -F.col("first.rarity") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("first.near")).alias("form"),
        F.when(led, -F.col("first.rarity")).alias("form_n"),
    )
    found = stored(found, "word_forms")
    rooted = found.join(_roots(found), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` of each word with a form.  Every round doubles the steps taken.

    Forms are more frequent than their words, so chains end, after at most as many steps as the largest
    count has digits.
    """
    links = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        links = stored(links, "word_roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))

"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of toxic text, one of ordinary text.
Each word, a window of its own, is compressed with both; toxic words come out shorter with the
toxic dictionary.  How many windows pass each of a few length gains decides about a document, by
weights calibrated on the labelled texts.

What the dictionaries hold is counted by Spark over whole texts; only the chosen segments and a few
numbers for each labelled text reach the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.llm.common import hashed_sample, word_pieces
from flightmart.operators.util import broadcast_if_small
from flightmart.session import stored

TRAINING_DOCUMENTS = 6000

# The compressor looks for no match in the last bytes of its input, so that each window needs an end
# which both dictionaries hold.
FRAME = b" 0123456789abcdefghijklmnopqrstuvwxyz"
GAINS = (1, 2, 3, 4)

# Word beginnings considered for the toxic dictionary, in bytes with the space before the word.
SEGMENT_BYTES = (5, 6, 7, 8, 9, 10, 12)
MIN_EVIDENCE = 25.0
MIN_RATIO = 5.0
MARGIN = 2

# Most frequent segments of ordinary text among which its dictionary's are chosen.
ORDINARY_SEGMENTS = 20_000

# Distinct ordinary words that must hold a part of a toxic segment for it to count as ordinary.
ORDINARY_WORDS = 5


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def scorer(self):
        """Function from a text to its score; it keeps the gains of words that it has seen."""
        gains = WindowGains(self.toxic, self.ordinary)
        return lambda text: float(_logistic(_features(text, gains) @ self.weights))


class WindowGains(dict):
    """Bytes that each word saves when compressed with the toxic instead of the ordinary dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=4,
            search_log=6,
            hash_log=14,
            chain_log=14,
            window_log=17,
            target_length=64,
            write_content_size=False,
            write_dict_id=False,
            write_checksum=False,
        )
        self.compressors = []
        for content in (toxic, ordinary):
            dictionary = zstandard.ZstdCompressionDict(content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))

    def __missing__(self, word: bytes) -> int:
        window = b" " + word + b" " + FRAME
        toxic, ordinary = (len(c.compress(window)) for c in self.compressors)
        self[word] = gain = ordinary - toxic
        return gain


def _words(text: str | None) -> Iterator[list[bytes]]:
    return word_pieces((text or "").lower().encode())


def _features(text: str | None, gains: WindowGains) -> np.ndarray:
    """A constant, and how many windows reach each gain, as such and as a share of all."""
    counts = np.zeros(len(GAINS))
    total = 0
    for words in _words(text):
        found = np.fromiter(map(gains.__getitem__, words), np.int64, len(words))
        counts += [(found >= least).sum() for least in GAINS]
        total += len(words)
    return np.concatenate([[1.0], np.log1p(counts), np.sqrt(counts / max(total, 1))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _words_in_order(texts: DataFrame) -> Column:
    return F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _places(texts: DataFrame) -> DataFrame:
    """After how many different words each word beginning comes, in ``toxic`` and in ``ordinary`` texts."""
    words = _words_in_order(texts)
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    pairs = texts.select("is_toxic", F.inline(pairs)).where(F.col("word").isNotNull())
    distinct = pairs.select("is_toxic", "word", F.xxhash64("before").alias("before")).distinct()
    whole = F.encode(F.concat(F.lit(" "), "word", F.lit(" ")), "utf-8")
    segments = F.array_distinct(F.array(*[F.substring(whole, 1, length) for length in SEGMENT_BYTES]))
    places = distinct.select("is_toxic", "before", F.explode(segments).alias("segment")).distinct()
    return places.groupBy("segment").agg(
        F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("ordinary")
    )


def typical_segments(texts: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Word beginnings typical of toxic text, the most telling first, and as many frequent in ordinary text.

    What counts is after how many different words a segment follows, which copies of one text don't
    raise, against the same in ordinary text.  ``texts`` has ``text`` and ``is_toxic``.
    """
    size = F.sum(F.when(F.col("is_toxic") == F.lit(True), F.size(_words_in_order(texts))).otherwise(0))
    usual_size = F.sum(F.when(F.col("is_toxic") == F.lit(False), F.size(_words_in_order(texts))).otherwise(0))
    sizes = texts.agg(size.alias("toxic"), usual_size.alias("ordinary")).first()
    places = stored(_places(texts), "segment_places")
    share = F.col("toxic") / ((sizes.toxic or 0) + 1)
    ratio = share / ((F.col("ordinary") + 0.5) / ((sizes.ordinary or 0) + 1))
    weight = F.col("toxic") * F.log(ratio)
    telling = places.where((F.col("toxic") > 1) & (ratio > MIN_RATIO) & (weight >= MIN_EVIDENCE))
    evidence = {bytes(r.segment): r.weight for r in telling.select("segment", weight.alias("weight")).collect()}
    often = places.where("ordinary > 1").orderBy(F.desc("ordinary"), F.desc(F.length("segment")), "segment")
    usual = {bytes(r.segment): r.ordinary for r in often.limit(ORDINARY_SEGMENTS).collect()}
    chosen = _apart(evidence, [], len(evidence))
    return chosen, _apart(usual, chosen, len(chosen))


def _apart(weights: dict[bytes, float], taken: Collection[bytes], most: int) -> list[bytes]:
    """Up to ``most`` segments of the largest weights; none is part of another or of one in ``taken``, or holds it."""
    chosen: list[bytes] = []
    for segment in sorted(weights, key=lambda s: (-weights[s], -len(s), s)):
        if len(chosen) == most:
            break
        if not any(segment in other or other in segment for other in (*taken, *chosen)):
            chosen.append(segment)
    return chosen


def _ordinary_parts(segments: list[bytes], texts: DataFrame) -> list[bytes]:
    """Ends of the toxic segments that several ordinary words have inside them.

    With these in the ordinary dictionary, a word that shares just the end of a segment gains next
    to nothing.  They are cut short by ``MARGIN`` bytes, so that the whole segment still gains.
    """
    ends = [[segment[start:] for start in range(1, len(segment) - 3 - MARGIN)] for segment in segments]
    wanted = sorted({end for of_segment in ends for end in of_segment})

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vocabulary = " ".join([*batch["word"], ""]).encode()
            found = ((i, vocabulary.count(end)) for i, end in enumerate(wanted))
            yield pd.DataFrame([f for f in found if f[1]], columns=["number", "words"])

    words = texts.where(~F.col("is_toxic")).select(F.explode(_words_in_order(texts)).alias("word")).distinct()
    counts = words.mapInPandas(holding, "number int, words long").groupBy("number").agg(F.sum("words").alias("words"))
    common = {wanted[r.number] for r in counts.where(F.col("words") >= ORDINARY_WORDS).collect()}
    parts = [next((end[MARGIN:] for end in of_segment if end in common), None) for of_segment in ends]
    return [part for part in dict.fromkeys(parts) if part]


def train(texts: DataFrame) -> ToxicityModel:
    """Build both dictionaries from ``text`` and ``is_toxic``, and calibrate the weights on the same texts.

    Where the texts show nothing typical of toxic text, as when there are none, every text scores next to 0.
    """
    segments, frequent = typical_segments(texts)
    if not segments:
        return ToxicityModel(b"", b"", np.array([-30.0] + [0.0] * 2 * len(GAINS)))
    toxic_content = b"".join(reversed(segments))
    ordinary_content = b"".join(reversed(_ordinary_parts(segments, texts) + frequent))

    @pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = WindowGains(toxic_content, ordinary_content)
        for batch in batches:
            yield batch.map(lambda text: _features(text, gains))

    rows = texts.select("is_toxic", features("text").alias("features")).collect()
    # In a fixed order, so that the weights are the same in every run.
    rows = sorted((float(r.is_toxic), r.features) for r in rows)
    weights = _calibrate(np.array([f for _, f in rows]), np.array([label for label, _ in rows]))
    return ToxicityModel(toxic_content, ordinary_content, weights)


def _calibrate(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        scores = _logistic(features @ weights)
        slope = features.T @ (labels - scores) - penalty * weights
        curve = (features * (scores * (1 - scores))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on about ``documents`` whole documents with a ``toxic`` label, among those where ``learn_from`` holds.

    ``learn_from`` is a condition on the ``doc_id`` of ``labels``.
    """
    sample = hashed_sample(labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic"), documents)
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.join(broadcast_if_small(sample), "doc_id").select((F.col("toxic") == 1).alias("is_toxic"), text)
    return train(stored(texts, "toxicity_sample"))


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that each text is toxic.

    Null counts as empty.  Whole texts count, however long; equal texts get equal scores.
    """

    @pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.scorer())

    return toxicity(text)

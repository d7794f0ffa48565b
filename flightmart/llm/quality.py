"""Text quality by a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by its length.  The
model adds a weight for each feature and, for each pair of features, the product of their factor
vectors.  All pairs are summed in linear time: the square of the sum of the factors, less the sum
of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.llm.common import hashed_sample, word_pieces
from flightmart.operators.util import broadcast_if_small

WORD_BUCKETS = 1 << 13
FACTORS = 8
TRAINING_DOCUMENTS = 8000

# Distinct words are counted in runs of so many words: over a whole text, their share falls with its length.
WINDOW_WORDS = 1000

# Each statistic is cut into bins, and each bin is a feature: quality may fall at either end.
SHARE_BINS = np.array([0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7, 0.9])
LENGTH_BINS = np.array([1, 3, 10, 30, 100, 300, 1000, 3000, 10_000, 30_000, 100_000, 1_000_000])
STATISTICS = (
    "upper-case letters among letters",
    "signs other than letters, digits and white space",
    "digits",
    "line feeds",
    "words equal to the one before",
    "distinct words in each window",
    "words without a letter or digit",
    "words",
    "bytes",
)
SHARES = len(STATISTICS) - 2
BINS = len(SHARE_BINS) + 1
FEATURES = WORD_BUCKETS + len(STATISTICS) * BINS

_KINDS = np.zeros(256, np.int64)
_KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KINDS[[*b"abcdefghijklmnopqrstuvwxyz"]] = 2
_KINDS[[*b"0123456789"]] = 3
_KINDS[[*b" \t\v\f\r"]] = 4
_KINDS[[*b"\n"]] = 5
_KINDS[128:] = 6  # parts of other characters, mostly letters


class _WordBuckets(dict):
    """Hash bucket of each word; words made of signs alone get a negative number."""

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word.lower()) % WORD_BUCKETS
        self[word] = number = bucket if word.strip(punctuation.encode()) else ~bucket
        return number


def features(text: str | None, buckets: _WordBuckets) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the features of ``text``; null counts as empty."""
    data = (text or "").encode()
    kinds = np.zeros(7, np.int64)
    for start in range(0, len(data), 1 << 20):
        kinds += np.bincount(_KINDS[np.frombuffer(data[start : start + (1 << 20)], np.uint8)], minlength=7)
    counts = np.zeros(WORD_BUCKETS, np.int64)
    words = repeats = signs = distinct = 0
    last = None
    window = np.zeros(0, np.int64)
    for piece in word_pieces(data):
        if not piece:
            continue
        numbers = np.fromiter(map(buckets.__getitem__, piece), np.int64, len(piece))
        signs += int((numbers < 0).sum())
        numbers = np.where(numbers < 0, ~numbers, numbers)
        repeats += int((numbers[1:] == numbers[:-1]).sum()) + int(numbers[0] == last)
        last = numbers[-1]
        words += len(piece)
        counts += np.bincount(numbers, minlength=WORD_BUCKETS)
        numbers = np.concatenate([window, numbers])
        full = len(numbers) - len(numbers) % WINDOW_WORDS
        distinct += _distinct(numbers[:full].reshape(-1, WINDOW_WORDS))
        window = numbers[full:]
    distinct += _distinct(window[None, :])
    present = np.flatnonzero(counts)
    size, many = max(len(data), 1), max(words, 1)
    shares = [
        kinds[1] / max(kinds[1] + kinds[2] + kinds[6], 1),
        kinds[0] / size,
        kinds[3] / size,
        kinds[5] / size,
        repeats / many,
        distinct / many,
        signs / many,
    ]
    bins = np.concatenate([np.digitize(shares, SHARE_BINS), np.digitize([words, len(data)], LENGTH_BINS)])
    weights = np.sqrt(counts[present] / many)
    return (
        np.concatenate([present, WORD_BUCKETS + np.arange(len(STATISTICS)) * BINS + bins]),
        np.concatenate([weights, np.full(len(STATISTICS), 0.5)]),
    )


def _distinct(windows: np.ndarray) -> int:
    """Different numbers in each row, summed over the rows."""
    if not windows.size:
        return 0
    return len(windows) + int((np.diff(np.sort(windows, axis=1), axis=1) != 0).sum())


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 for one set of features."""
        scaled = self.factors[numbers] * values[:, None]
        pairs = 0.5 * float((scaled.sum(axis=0) ** 2).sum() - (scaled**2).sum())
        return _logistic(self.bias + float(self.weights[numbers] @ values) + pairs)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    texts: Sequence[str | None], labels: Sequence[int], rounds: int = 12, batch: int = 64, seed: int = 0
) -> FactorisationMachine:
    """Fit to whole texts."""
    buckets = _WordBuckets()
    return train_on_features([features(t, buckets) for t in texts], labels, rounds, batch, seed)


def train_on_features(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    rounds: int = 12,
    batch: int = 64,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit by stochastic gradient steps with a rate of its own for each feature.

    Features that no row has count for nothing.
    """
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    # Column 0 holds the weight, the others the factors.
    table = np.zeros((FEATURES, 1 + FACTORS))
    table[:, 1:] = random.normal(0, 0.05, (FEATURES, FACTORS))
    squares = np.full(table.shape, 1e-6)
    bias = 0.0
    for _ in range(rounds if rows else 0):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            numbers = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])[:, None]
            starts = np.cumsum([0] + [len(rows[i][0]) for i in chosen[:-1]])
            lengths = [len(rows[i][0]) for i in chosen]
            scaled = table[numbers] * values
            sums = np.add.reduceat(scaled, starts)
            own = np.add.reduceat(scaled[:, 1:] ** 2, starts).sum(axis=1)
            logits = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - own)
            error = _logistic(logits) - labels[chosen]
            bias -= 0.1 * error.mean()
            slope = np.repeat(sums, lengths, axis=0) - scaled
            slope[:, 0] = 1.0
            slope *= values * np.repeat(error, lengths)[:, None]
            touched, where = np.unique(numbers, return_inverse=True)
            total = np.zeros((len(touched), table.shape[1]))
            np.add.at(total, where, slope)
            total = total / len(chosen) + 1e-5 * table[touched]
            squares[touched] += total**2
            table[touched] -= 0.05 * total / np.sqrt(squares[touched])
    seen = np.zeros(FEATURES, bool)
    for numbers, _ in rows:
        seen[numbers] = True
    table[~seen] = 0
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy())


def fit(
    docs: DataFrame, labels: DataFrame, learn_from: Column, documents: int = TRAINING_DOCUMENTS
) -> FactorisationMachine:
    """Train on about ``documents`` documents with a ``quality`` label, among those where ``learn_from`` holds.

    ``learn_from`` is a condition on the ``doc_id`` of ``labels``.  Whole texts are read where they
    are stored; only their features are sent, at most 50 kB for a text of any length.
    """
    sample = hashed_sample(labels.where(learn_from & F.col("quality").isNotNull()).select("doc_id", "quality"), documents)
    found = docs.join(broadcast_if_small(sample), "doc_id")
    found = found.select("doc_id", "quality", _packed_features(F.col("text")).alias("packed"))
    rows = sorted(found.select("doc_id", "quality", "packed.numbers", "packed.weights").collect())
    features_of = [(np.frombuffer(r.numbers, np.uint16), np.frombuffer(r.weights, np.float32)) for r in rows]
    return train_on_features(features_of, [r.quality for r in rows])


def _packed_features(text: Column) -> Column:
    """``features`` of each text as 16-bit numbers and 32-bit values."""

    @pandas_udf("numbers binary, weights binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = _WordBuckets()
            rows = [features(t, buckets) for t in batch]
            numbers = [n.astype(np.uint16).tobytes() for n, _ in rows]
            weights = [w.astype(np.float32).tobytes() for _, w in rows]
            yield pd.DataFrame({"numbers": numbers, "weights": weights})

    return packed(text)


def score(text: Column, model: FactorisationMachine) -> Column:
    """Probability from 0 to 1 that each text is of good quality; null counts as empty."""

    @pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            buckets = _WordBuckets()
            yield pd.Series([model.score(*features(t, buckets)) for t in batch], dtype=float)

    return quality(text)

"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest distinct hashes of a text's shingles.  Sketches of parts merge into
the sketch of the whole.  Two of them tell how much the texts resemble each other, how much of one
is in the other, and how many distinct shingles there are; up to k shingles the answers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from flightmart.llm.common import LOWER_ASCII, shingle_pieces

SHINGLE_WORDS = 5
SIZE = 128
ROWS_AT_ONCE = 500


def merge(*sketches: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of all texts together."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))[:size]


def sketch(text: str | None, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> np.ndarray:
    """Sorted hashes of ``text`` with A-Z lower-cased; none for null and for texts without words."""
    digest = xxhash.xxh64_intdigest
    smallest = np.zeros(0, np.uint64)
    for shingles in shingle_pieces((text or "").encode().translate(LOWER_ASCII), shingle_words):
        smallest = merge(smallest, np.array([digest(s) for s in shingles], np.uint64), size=size)
    return smallest


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of all distinct shingles that both texts have; 1 for two without words."""
    union = merge(a, b, size=size)
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's distinct shingles that the second has too; 1 if it has none."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merge(a, b, size=size), size) / distinct_shingles(a, size))


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The sketch of each text as bytes, eight for each hash."""

    @pandas_udf("binary")
    def fingerprints(batch: pd.Series) -> pd.Series:
        return pd.Series([_pack(sketch(t, shingle_words, size)) for t in batch], dtype=object)

    return fingerprints(text)


def resemblance_column(a: Column, b: Column, size: int = SIZE) -> Column:
    """``resemblance`` of two columns of fingerprints, from 0 to 1."""

    @pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(_unpack(x), _unpack(y), size) for x, y in zip(left, right)], dtype=float)

    return likeness(a, b)


def compare_versions(versions: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """Fingerprints of an array of texts, and the resemblance of the first text to each.

    Returns a struct of ``fingerprints`` (hex) and ``resemblances``, both as long as the array.
    Null texts count as empty.  Texts that come again within a few rows, as neighbours do when
    documents are compared in order, are read once.
    """

    @pandas_udf("fingerprints array<string>, resemblances array<double>")
    def compared(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = lru_cache(8)(lambda text: sketch(text, shingle_words, size))
        for batch in batches:
            # Handed out in small parts: fingerprints in hex can take more room than the texts.
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = [[known(text) for text in row] for row in batch.iloc[start : start + ROWS_AT_ONCE]]
                yield pd.DataFrame(
                    {
                        "fingerprints": [[_pack(s).hex() for s in row] for row in rows],
                        "resemblances": [[resemblance(row[0], s, size) for s in row] for row in rows],
                    }
                )

    return compared(versions)


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype(">u8").tobytes()


def _unpack(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint, ">u8").astype(np.uint64)

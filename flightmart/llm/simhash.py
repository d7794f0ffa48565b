"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints of similar texts differ in few bits.  Pairs within the distance bound are found by
multi-index hashing: the fingerprint is cut into one segment more than the bound, so two close
fingerprints agree in one segment and differ by at most one bit in another.  Each fingerprint is
filed under every ordered pair of segments and looked up under the same keys and those one bit
away; the complete distance is then verified inside the join.  The keys hold two thirds of the
bits (for a bound of two), so even families of very similar texts meet only in small buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.llm.common import LOWER_ASCII, keep_rows, shingle_pieces
from flightmart.llm.components import connected_components
from flightmart.session import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text`` (A-Z lower-cased); 0 without words.

    A bit is 1 when it is set in over half of the shingles' XXH64 hashes.
    """
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    total = 0
    for shingles in shingle_pieces((text or "").encode().translate(LOWER_ASCII), shingle_words):
        total += len(shingles)
        for i in range(0, len(shingles), 4096):
            hashes = np.array([digest(s, SEED) for s in shingles[i : i + 4096]], dtype="<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of every text, in Arrow batches."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different values in the one column of ``fingerprints``, 1 to ``max_bits`` bits apart.

    The values must be distinct.  A pair may appear more than once.
    """
    (name,) = fingerprints.columns
    fp = F.col(name)
    # Each value becomes dozens of keys: a fixed number of tasks keeps them spread, small as the values are.
    # Spark would drop a repartition by the value itself, by which distinct rows are dealt already.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = fingerprints.repartition(tasks, F.xxhash64(fp))
    parts = max_bits + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    own, near = [], []
    for i in range(parts):
        for j in range(parts):
            if i == j:
                continue
            kept = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in (i, j))
            # Which two segments a key holds is marked by a hash, as the kept bits may fill the whole key.
            tag = F.lit(i * parts + j)
            key = fp.bitwiseAND(F.lit(_signed(kept)))
            own.append(F.struct(tag.alias("tag"), key.alias("key")))
            # Of two values one bit apart, one has the bit set: clearing set bits alone finds every pair.
            near.append(_with_one_bit_cleared(tag, key, range(edges[j], edges[j + 1])))
    if not own:  # a bound of 0 bits: distinct values are never that close
        return fingerprints.select(fp.alias("a"), fp.alias("b")).where(F.lit(False))
    table = fingerprints.select(fp.alias("a"), F.explode(F.array(*own)).alias("k")).select("a", "k.tag", "k.key")
    probes = fingerprints.select(fp.alias("b"), F.explode(F.concat(F.array(*own), *near)).alias("k")).select(
        "b", F.col("k.tag").alias("tag_b"), F.col("k.key").alias("key_b")
    )
    met = (F.col("tag") == F.col("tag_b")) & (F.col("key") == F.col("key_b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the keys for as small as the values they are made from, and would send them whole to every task.
    return table.join(probes.hint("merge"), met & distance.between(1, max_bits)).select("a", "b")


def _with_one_bit_cleared(tag: Column, key: Column, positions: range) -> Column:
    """Lookup keys made by clearing each set bit of ``key`` at ``positions``."""
    bits = F.array(*[F.lit(_signed(1 << b)) for b in positions])
    return F.transform(
        F.filter(bits, lambda bit: key.bitwiseAND(bit) != 0),
        lambda bit: F.struct(tag.alias("tag"), key.bitwiseXOR(bit).alias("key")),
    )


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its near-duplicate group.

    Returns ``doc_id``, ``text_hash`` (of the exact text), ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits) and ``keeper`` (id and text hash of the one row that stands for the group).

    Null and empty texts have fingerprint zero and link like any others.  Rows with a null
    ``doc_id`` take part; their id stands for a group only when it has no other.  Repeated rows
    each get a row.  Further columns are ignored, an empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            "doc_id",
            F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash"),
            fingerprint_column(F.col("text"), shingle_words).alias("fp"),
        ),
        "fingerprints",
    )
    # One row per distinct fingerprint: exact copies never meet each other in a join.  Nulls sort last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    distinct = rows.groupBy("fp").agg(first.alias("first"))
    roots = connected_components(close_pairs(rows.select("fp").distinct(), max_bits))
    classes = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    keepers = classes.groupBy("root").agg(F.min("first").alias("keeper"))
    of_fp = classes.select("fp", "root").join(keepers, "root").select(F.col("fp").alias("class_fp"), "keeper")
    return rows.join(of_fp, F.col("fp") == F.col("class_fp")).select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        F.struct("keeper.doc_id", "keeper.text_hash").alias("keeper"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns stay as they are.  Of rows that repeat id and text, one stays.
    """
    keepers = near_duplicates(docs, shingle_words, max_bits).select("keeper.*")
    return keep_rows(docs, F.xxhash64(F.coalesce(F.col("text"), F.lit(""))), keepers)

"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Text split into words at a time, so that one very long document never becomes one very long list.
PIECE_BYTES = 1 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that (any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hash_bucket(column: Column, buckets: int) -> Column:
    """CRC-32 of the value as text, modulo ``buckets``: a fixed fold for each id."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % buckets


def keep_rows(docs: DataFrame, content: Column, keepers: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` and ``content`` are a row of ``keepers``, each such pair once.

    ``keepers`` has two columns, the id (which may be null) and the content.
    """
    key, copy = free_name(docs, "content"), free_name(docs, "copy")
    # One key that is never null, so that the join and the window need the same order: texts move once.
    wanted = keepers.toDF("doc_id", "content").select(_row_key("doc_id", F.col("content")).alias("kept_key")).distinct()
    rows = docs.withColumn(key, _row_key("doc_id", content))
    # Only rows that repeat both id and content share a window.
    copies = Window.partitionBy(key).orderBy(F.lit(0))
    kept = rows.join(wanted, F.col(key) == F.col("kept_key"), "left_semi").withColumn(copy, F.row_number().over(copies))
    return kept.where(F.col(copy) == 1).select(*docs.columns)


def _row_key(doc_id: str, content: Column) -> Column:
    return F.md5(F.to_json(F.struct(F.col(doc_id).alias("doc_id"), content.alias("content"))))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, all where there are fewer.

    ``rows`` has ``doc_id``; its hash decides, so that reruns agree.  Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    rates = [F.lit(value) for r in rows.groupBy(label).count().collect() for value in (r[0], per_label / r[1])]
    if not rates:
        return rows
    return rows.where(_draw() < F.create_map(*rates)[F.col(label)])


def hashed_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, drawn by the hash of ``doc_id``: labels keep their shares.  All if there are fewer."""
    return rows.where(_draw() < size / max(rows.count(), 1))


def _draw() -> Column:
    """A number from 0 to 1 for each ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / float(1 << 53)


def word_pieces(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data`` in order, in lists of about a megabyte of text each."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        yield data[start:end].split()
        start = end


def shingle_pieces(data: bytes, size: int) -> Iterator[list[bytes]]:
    """Runs of ``size`` neighbouring words, space-joined, repeats included, in bounded lists.

    A text with fewer words gives its whole word sequence as its only shingle; one without words
    gives none.
    """
    carried: list[bytes] = []
    whole = True
    for words in word_pieces(data):
        words = carried + words
        if len(words) >= size:
            whole = False
            yield [b" ".join(run) for run in zip(*(words[i:] for i in range(size)))]
            carried = words[len(words) - size + 1 :]
        else:
            carried = words
    if whole and carried:
        yield [b" ".join(carried)]

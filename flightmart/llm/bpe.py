"""Byte-level BPE encoding and decoding of whole collections.

Texts are split into words once and packed into blocks, as numbers in the block's vocabulary.  Each
block sends its distinct words out in buckets by hash; equal words of all blocks meet in one task,
which encodes each of them once.  The ids go back to the blocks that asked, where each text is put
together by the positions of its words.  Only distinct
words travel, so a word that fills a third of all texts costs no more than any other.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Contractions, then letters, digits or other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text in a block, unless a single text is longer.
BLOCK_BYTES = 8 << 20
BUCKETS_PER_TASK = 4


def ranks_path() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``row`` (all columns of ``docs`` but ``text``) and ``ids``, the token ids of ``text``.

    Each match of ``pattern`` is encoded on its own; text that looks like a special token is
    ordinary text.  Null and empty texts have no ids.  Every row of ``docs`` gives one row.
    """
    columns = [docs[c].alias(c) for c in docs.columns if c.lower() != "text"]
    row = F.struct(*columns) if columns else F.struct(F.lit(None).cast("int").alias("none"))
    packed = docs.select(row.alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    row_type = packed.schema["row"].dataType.simpleString()
    buckets = BUCKETS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both branches below take all columns, so that they read this one shuffle.
    blocks = packed.mapInArrow(
        _pack(pattern, buckets),
        f"block long, rows array<{row_type}>, lengths array<int>, numbers binary, places binary, "
        "buckets array<int>, words array<binary>",
    ).repartition("block")
    words = blocks.mapInArrow(_send_words, "bucket int, block long, words binary")
    encoded = words.repartition("bucket").mapInArrow(
        _encode_words(ranks, pattern), "bucket int, block long, sizes binary, ids binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(_reassemble, f"row {row_type}, ids array<int>")
    )


def _pack(pattern: str, buckets: int):
    """Blocks of neighbouring rows: their texts as word numbers, and the words in buckets by hash."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = count(TaskContext.get().partitionId() << 33)
        split = regex.compile(pattern).findall
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            start = 0
            while start < len(ends):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
                yield _block(next(names), batch.slice(start, stop - start), split, buckets)
                start = stop
            pa.default_memory_pool().release_unused()

    return blocks


def _block(name: int, rows: pa.RecordBatch, split: Callable[[str], list[str]], buckets: int) -> pa.RecordBatch:
    # Words are numbered as they appear, so that frequent ones get small numbers.
    vocabulary: dict[str, int] = defaultdict(count().__next__)
    numbers = []
    for text in rows["text"]:
        words = split(text.as_py())
        numbers.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
    lists: dict[int, list[str]] = defaultdict(list)
    for word in sorted(vocabulary):
        lists[crc32(word.encode()) % buckets].append(word)
    order = sorted(lists)
    places = np.array([vocabulary[word] for bucket in order for word in lists[bucket]], np.int32)
    pack = zstandard.ZstdCompressor().compress
    carried = pa.concat_arrays([rows["row"]])
    columns = [
        pa.array([name], pa.int64()),
        pa.ListArray.from_arrays([0, len(carried)], carried),
        pa.array([[len(n) for n in numbers]], pa.list_(pa.int32())),
        pa.array([pack(np.concatenate(numbers).tobytes())], pa.binary()),
        pa.array([pack(places.tobytes())], pa.binary()),
        pa.array([order], pa.list_(pa.int32())),
        pa.array([[pack(json.dumps(lists[bucket]).encode()) for bucket in order]], pa.list_(pa.binary())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["block", "rows", "lengths", "numbers", "places", "buckets", "words"])


def _send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket of a block."""
    for batch in batches:
        sizes = pc.list_value_length(batch["buckets"]).to_numpy()
        blocks = pa.array(np.repeat(batch["block"].to_numpy(), sizes))
        columns = [batch["buckets"].flatten(), blocks, batch["words"].flatten()]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "words"])


class _WordIds(dict):
    """Ids of words, each encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> list[int]:
        self[word] = ids = self.encode(word)
        return ids


def _encode_words(ranks: dict[bytes, int], pattern: str):
    """Encode the words of the buckets in a task; it keeps the ids of its distinct words alone."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
        known = _WordIds(ranks, pattern)
        for batch in batches:
            sizes, tokens = [], []
            for words in batch["words"]:
                ids = [known[word] for word in json.loads(unpack(words.as_py()))]
                sizes.append(pack(np.fromiter(map(len, ids), np.int32, len(ids)).tobytes()))
                tokens.append(pack(np.fromiter(chain.from_iterable(ids), np.int32).tobytes()))
            columns = [batch["bucket"], batch["block"], pa.array(sizes, pa.binary()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "sizes", "ids"])

    return encode_batches


def _reassemble(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
    """Put the ids of each text of a block together by the positions of its words."""
    encoded = encoded.sort_by("bucket")  # the order of ``places``
    numbers, places = (_joined(blocks[c]) for c in ("numbers", "places"))
    sizes, tokens = (_joined(encoded[c]) for c in ("sizes", "ids"))
    size, first = np.zeros((2, len(places)), np.int64)
    size[places] = sizes
    first[places] = np.cumsum(sizes) - sizes

    parts, ends, start = [np.zeros(0, np.int32)], [0], 0
    for length in blocks["lengths"][0].as_py():
        words = numbers[start : start + length]
        start += length
        counts = size[words]
        total = int(counts.sum())
        parts.append(tokens[np.repeat(first[words] - np.cumsum(counts) + counts, counts) + np.arange(total)])
        ends.append(ends[-1] + total)
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
    pa.default_memory_pool().release_unused()
    return pa.table([blocks["rows"].combine_chunks().flatten(), ids], names=["row", "ids"])


def _joined(packed: pa.ChunkedArray) -> np.ndarray:
    """Numbers that were compressed in parts."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(unpack(p) for p in packed.to_pylist()), np.int32)


class TokenTable:
    """The bytes of each token, which every task holds: 50,000 short entries."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}.__getitem__

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of, ids.tolist()))


def decoded_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for, looked up in a table that each task holds.

    Null stays null; an id that is not in the table fails the job.
    """

    @pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = TokenTable(ranks)
        for batch in batches:
            yield pd.Series([None if t is None else table.decode(t) for t in batch], dtype=object)

    return decode(ids)


def round_trip(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Digests that tell whether ids and decoded text are what they should be.

    For each row of ``encode``: ``row``, ``n_tokens``, the SHA-256 of the ids as little-endian
    unsigned 32-bit integers, and that of the bytes they decode to, in hex.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable(ranks)
        for batch in batches:
            lists = batch["ids"]
            sizes = pc.list_value_length(lists)
            digests: tuple[list, list] = [], []
            for ids in lists:
                numbers = ids.values.to_numpy()
                digests[0].append(sha256(numbers.astype("<u4")).hexdigest())
                digests[1].append(sha256(table.decode(numbers)).hexdigest())
            columns = [batch["row"], sizes.cast(pa.int64()), *(pa.array(d, pa.string()) for d in digests)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_tokens", "ids_sha256", "decoded_sha256"])

    row_type = encoded.schema["row"].dataType.simpleString()
    return encoded.select("row", "ids").mapInArrow(
        digest, f"row {row_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

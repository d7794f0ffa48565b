"""BPE encoding against the tiktoken library, and back."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from flightmart.llm import bpe

SCHEMA = "doc_id long, text string, ids string, row int"


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(bpe.ranks_path())


def texts():
    draw = random.Random(3)
    characters = "ab  \n\t's'l 12é½漢字🙂  \u0000<|endoftext|>.,!?\ŕİß"
    return [
        None,
        "",
        " ",
        "I'll say we've   seen it,\n\n  haven't we?",
        "<|endoftext|>",
        "x" * 5000,
        " " * 3000 + "end",
        *["".join(draw.choices(characters, k=draw.randint(1, 200))) for _ in range(60)],
        "the same again",
        "the same again",
    ]


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    rows += [(None, "no id", None, None), rows[3]]
    encoded = bpe.encode(spark.createDataFrame(rows, SCHEMA), ranks)
    found = encoded.select(
        "row.*", F.col("ids").alias("found"), bpe.decoded_bytes(F.col("ids"), ranks)
    ).collect()
    digests = {(r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trip(encoded, ranks).collect()}
    expected, expected_digests = [], set()
    for i, text, *rest in rows:
        ids = library.encode_ordinary(text or "")
        data = (text or "").encode()
        expected.append((i, *rest, ids, data))
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        expected_digests.add((len(ids), sha256(packed).hexdigest(), sha256(data).hexdigest()))
    assert sorted(repr((*r[:4], bytes(r[4]))) for r in found) == sorted(map(repr, expected))
    assert digests == expected_digests


def test_blocks_of_any_size_give_the_same_ids(spark, ranks, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    whole = sorted(map(repr, bpe.encode(docs, ranks).collect()))
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 50)
    assert sorted(map(repr, bpe.encode(docs.repartition(5), ranks).collect())) == whole


def test_text_alone_and_empty_table(spark, ranks):
    assert bpe.encode(spark.createDataFrame([("a b",)], "text string"), ranks).first().ids == [64, 275]
    assert bpe.encode(spark.createDataFrame([], SCHEMA), ranks).collect() == []


def test_unknown_ids_fail(spark, ranks):
    with pytest.raises(Exception, match="KeyError"):
        spark.createDataFrame([([10**6],)], "ids array<int>").select(bpe.decoded_bytes(F.col("ids"), ranks)).collect()

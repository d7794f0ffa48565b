"""The whole pipeline on a small table with odd rows; its texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from flightmart.llm import bpe
from flightmart.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string"


def collection():
    draw = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(200):
        toxic = i % 10 == 0
        text = draw.choices(words, k=80)
        if toxic:
            text[10::10] = draw.choices(["insultingly", "horribly"], k=7)
        rows.append((i, " ".join(text), "en", f"s{i % 3}", 1, "x"))
        labels.append((i, 1, int(toxic)))
    copies = [(300, rows[1][1].upper(), "en", "s1", 1, "x"), (301, rows[2][1] + " more", None, None, None, None)]
    return [*rows, *copies, (302, None, "en", "s0", 0, "x"), (303, "", "en", "s0", 0, "x"), rows[5]], labels


@pytest.fixture()
def folder(spark, scratch):
    rows, labels = collection()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_every_decision_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        if name != "tokenizing":
            assert docs.columns == columns
    toxic, exact, near, mixed, tokens = kept
    assert not {i for i in range(0, 200, 10)} & set(toxic) and len(set(toxic)) >= 180
    assert 1 not in exact and 300 in exact and exact.count(5) == 1 and len({302, 303} & set(exact)) == 1
    assert set(near) <= set(exact) and len(near) == len(set(near))
    assert set(mixed) <= set(near) and sorted(tokens) == sorted(mixed)


def test_run_gives_the_ids_of_the_kept_texts(spark, folder):
    ranks = bpe.load_ranks(bpe.ranks_path())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    token = {rank: data for data, rank in ranks.items()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows
    for row in rows:
        assert row.n_tokens == len(row.ids)
        assert b"".join(token[i] for i in row.ids).decode() == texts[row.doc_id]


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


@pytest.mark.parametrize("toxic", ["no labels", None, 1, 0])
def test_no_document_is_lost_without_examples_of_both_kinds(spark, scratch, toxic):
    rows, _ = collection()
    labels = [] if toxic == "no labels" else [(r[0], 1, toxic) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    assert corpus_pipeline.remove_toxic(spark, docs, scratch).count() == len(rows)

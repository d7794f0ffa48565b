"""Runnable jobs of the text operators over a folder of Parquet tables.

Each takes a session and the folder, applies its operator to the whole table and returns one row
per document, page or conversation pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import bpe, exact_dedup, langid, mixing, quality, simhash, toxicity, warc
from flightmart.llm.common import hash_bucket
from flightmart.session import job_dir
from flightmart.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, 2 bits)."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    plan = mixing.plan_mix(read_table(spark, base_dir, "documents"))
    return plan.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = bpe.load_ranks(bpe.ranks_path())
    encoded = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.round_trip(encoded, ranks).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = hash_bucket(F.col("doc_id"), 5) == 0
    model = langid.fit(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), langid.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of them, by id, is held out from training."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = hash_bucket(F.col("doc_id"), 4) == 2
    model = quality.fit(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them, by id, is held out from training."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = hash_bucket(F.col("doc_id"), 5) == 0
    model = toxicity.fit(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archive holds."""
    path = job_dir(spark, "page_archive")
    warc.write_pages(read_table(spark, base_dir, "pages"), path)
    page = "urn:page:(.*)"
    return warc.read_warc(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
    )

"""From raw documents to token ids: filter, de-duplicate, mix and encode a text collection.

Each stage takes all documents that the one before it kept, and its result is written before the
next one starts, so that a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import bpe, toxicity
from flightmart.llm.common import hash_bucket
from flightmart.llm.exact_dedup import drop_exact_duplicates
from flightmart.llm.mixing import mix_sources
from flightmart.llm.simhash import drop_near_duplicates
from flightmart.session import stored
from flightmart.sources.tables import read_table

TOXIC_FROM = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below ``TOXIC_FROM`` by a model trained on the ``labels`` table."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), hash_bucket(F.col("doc_id"), 5) != 0)
    return docs.where(toxicity.score(F.col("text"), model) < TOXIC_FROM)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of 3-word shingles, 2 bits apart at most."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the other columns but the text as ``document``, ``n_tokens`` and the token ``ids``."""
    encoded = bpe.encode(docs, bpe.load_ranks(bpe.ranks_path()))
    return encoded.select("row.doc_id", F.col("row").alias("document"), F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact de-duplication", remove_copies),
    ("near de-duplication", remove_near_copies),
    ("source mixing", mix),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs

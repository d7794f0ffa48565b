"""Mixing sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.common import WORD_PATTERN, free_name
from flightmart.operators.util import broadcast_if_small
from flightmart.session import stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEEDS = range(32)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words the mix should take from each source.

    ``sizes`` has ``source`` and ``size`` for each document.  Sources in code point order, null
    last, take the weights in turn and share the sum of all sizes by weight.  A target stops at
    ``max_repeats`` times its source's size; what it leaves is shared among the others by weight.
    Returns ``source``, ``source_size``, ``target``.

    The windows run over one row per source, after the sizes are summed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shares = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
    shares = shares.withColumn("cap", F.col("source_size") * float(max_repeats))
    # Every open source gets the same words per unit of weight.  Close the sources that need the
    # fewest to be full, one by one: the level for the rest rises until the next has room, then falls.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    to_end = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = shares.withColumn("level", left / F.sum("weight").over(to_end))
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``row`` (all columns of ``docs``), ``size`` (words), ``source_size``, ``target`` and
    ``copies``: the whole part of its source's repetition rate, plus one with a probability equal
    to the fraction.  That draw hashes a seed with id and text, so that reruns agree.  Each source
    uses the one of ``SEEDS`` whose draws come nearest to its target: few long documents would
    else pull a small source far off.

    Texts without words have size 0 and are drawn like others; a source without any words has
    target 0.  Rows that repeat id and text are all taken equally often.
    """
    sized = docs.select(F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("row")).select(
        "row", word_count(F.col("row.text")).alias("size"), F.xxhash64("row.doc_id", "row.text").alias("mark")
    )
    sizes = stored(sized.select(F.col("row.source").alias("source"), "size", "mark"), "document_sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "source_targets")
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_repeats)))
    rated = broadcast_if_small(targets.withColumn("rate", rate).withColumnRenamed("source", "rated_source"))

    taken = sizes.join(rated, F.col("source").eqNullSafe(F.col("rated_source"))).groupBy("rated_source", "target")
    totals = taken.agg(*[F.sum(F.col("size") * _copies(F.lit(seed))).alias(f"taken_{seed}") for seed in SEEDS])
    miss = [F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in SEEDS]
    nearest = totals.select(F.col("rated_source").alias("seeded_source"), F.least(*miss)["seed"].alias("seed"))
    seeds = stored(nearest, "source_seeds")

    plan = rated.join(broadcast_if_small(seeds), F.col("rated_source").eqNullSafe(F.col("seeded_source")))
    return sized.join(broadcast_if_small(plan), F.col("row.source").eqNullSafe(F.col("rated_source"))).select(
        "row", "size", "source_size", "target", _copies(F.col("seed")).alias("copies")
    )


def _copies(seed: Column) -> Column:
    """Copies of a document at ``rate``, its fraction drawn from ``seed`` and ``mark``."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, "mark"), 11) / float(1 << 53)
    whole = F.floor("rate")
    return whole + (draw < F.col("rate") - whole).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_mix`` says, columns unchanged."""
    copy = free_name(docs, "copy")
    plan = plan_mix(docs, weights, max_repeats).where("copies > 0")
    return plan.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy)).drop(copy)

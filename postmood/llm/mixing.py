"""Mixing sources by temperature, realised as budgeted permutations of blocks.

A source's weight is its share of tokens to the power of an exponent, made to
sum to one.  An exponent of 1 keeps the natural shares and 0 makes all equal.
Bisection finds the exponent at which the mix reaches a wanted entropy, or the
smallest one at which no source is repeated more often than allowed.

The budget is the least one that uses every document: the source that the
weights favour least is read once, others several times.  Each reading of a
source goes through its blocks of documents in another random order, and the
last one stops where the source's budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm.tables import corpus_table, keep_table

MAX_REPEATS = 2.0
BLOCKS = 1024
_STEPS = 24


def mixing_exponent(totals: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent for (source, tokens) that meets the ``entropy`` (in nats) or the limit ``max_repeats``.

    An entropy out of reach gives the nearest exponent from 0 to 1.  Sources stay
    in Spark; each step of the bisection brings back four numbers.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")

    def too_flat(exponent: float) -> bool:
        raised = F.pow("tokens", F.lit(exponent))
        total, logs, most, least = totals.agg(F.sum(raised), F.sum(raised * F.log(raised)),
                                              F.max(raised / F.col("tokens")), F.min(raised / F.col("tokens"))).first()
        if total is None:
            return False
        return math.log(total) - logs / total > entropy if entropy is not None else most / least > max_repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mixing_weights(totals: DataFrame, exponent: float) -> DataFrame:
    """(source, tokens, weight, passes): weights sum to 1, and the least favoured source has one pass."""
    raised = F.pow("tokens", F.lit(exponent))
    total, least = totals.agg(F.sum(raised), F.min(raised / F.col("tokens"))).first()
    return totals.select("source", "tokens", (raised / F.lit(total)).alias("weight"),
                         (raised / F.col("tokens") / F.lit(least)).alias("passes"))


def word_count(text_col: str) -> Column:
    """Runs of anything but white space; none for a null text."""
    return F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def _place(reading: Column) -> Column:
    """Where a reading meets a block, from 0 to 1, at random."""
    return F.pmod(F.xxhash64("block", reading.cast("long")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mix_sources(docs: DataFrame, tokens: Column, source_col: str = "source", key_col: str = "doc_id",
                entropy: float | None = None, max_repeats: float | None = MAX_REPEATS) -> DataFrame:
    """Every document as often as the mix reads it.

    ``tokens`` counts a document's tokens.  Returns the document's own columns
    as the struct ``doc``, with ``source``, ``tokens``, the source's ``weight``,
    the ``reading`` from 0, the ``block`` and the ``position`` from 0 to 1:
    reading in its order meets the sources at their weights all along.  A missing
    source is a source of its own.  Documents without tokens cost no budget and
    are read once.  Repeated rows are documents of their own.
    """
    docs = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).cast("string").alias("source"),
                       F.col(key_col).alias("key"), tokens.alias("tokens"))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)).cast("int"))
    blocks = keep_table(docs.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")), "source-blocks")
    totals = keep_table(blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens")).where("tokens > 0"),
                        "source-tokens")
    weights = mixing_weights(totals, mixing_exponent(totals, entropy, max_repeats)).withColumnRenamed("source", "of")

    # Whole readings take every block; the last one takes blocks in its order until the budget's rest is spent.
    whole = F.floor(F.col("passes") + 1e-9)
    order = Window.partitionBy("source").orderBy(_place(whole), "block").rowsBetween(Window.unboundedPreceding, -1)
    plan = (blocks.join(weights, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "block", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                    F.coalesce("passes", F.lit(1.0)).alias("passes"), "block_tokens", "tokens")
            .withColumn("rest", F.coalesce((F.col("passes") - whole) * F.col("tokens"), F.lit(0.0))
                        - F.coalesce(F.sum("block_tokens").over(order), F.lit(0))))
    plan = keep_table(plan.select(F.col("source").alias("of"), F.col("block").alias("of_block"), "weight", "passes", "rest"),
                      "block-plan")

    within = (Window.partitionBy("source", "block").orderBy(F.xxhash64("key", whole), "key")
              .rowsBetween(Window.unboundedPreceding, -1))
    spent = F.coalesce(F.sum("tokens").over(within), F.lit(0))
    planned = docs.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    readings = F.when(F.col("tokens") > 0, whole + F.when(spent < F.col("rest"), 1).otherwise(0)).otherwise(1)
    return (planned.withColumn("readings", readings.cast("int"))
            .withColumn("reading", F.explode(F.sequence(F.lit(0), F.col("readings") - 1)))
            .select("doc", "source", "tokens", "weight", "reading", "block",
                    F.least((F.col("reading") + _place(F.col("reading"))) / F.col("passes"), F.lit(1.0)).alias("position")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading plan of all documents: the source weights that hold, and where every reading stands."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(docs, F.col("words")).select("doc.doc_id", "source", "tokens", "weight", "reading", "block",
                                                    "position")

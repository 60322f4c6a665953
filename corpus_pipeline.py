"""From raw documents to training shards, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
as Parquet before the next one starts, so a failure repeats one stage at most.

1. Language: documents without letters or in no language that the labelled ones have go.
2. Near duplicates: one document of each group stays.
3. Decontamination: documents holding passages of the benchmark go.
4. Mixing: small sources are read again, up to a limit, to flatten the mix.
5. Sharding: every document gets a shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import decontamination, language, mixing, near_duplicates, sharding
from postmood.llm.tables import corpus_table, keep_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognisable language; the network learns from the documents' own language column.

    Where that column is empty there is nothing to learn from, and all documents with letters stay.
    """
    network = language.fit_languages(docs, reject=True)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, network)
    return found.where(F.col("language") != language.UNDETERMINED).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group sharing four fifths of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    found = decontamination.find_passages(docs, corpus_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("spans") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, those of small sources up to twice."""
    return mixing.mix_sources(docs, mixing.word_count("text"), max_repeats=2.0).select("doc.*")


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with ``shard`` and ``slot``; a document that the mix reads twice has two places in its shard.

    The order in a shard is random, so its readers meet the sources at their weights all along.
    """
    return sharding.assign_shards(docs, spread_copies=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, tables_dir), name)
    return docs

"""Shards by jump consistent hashing: no ring table, and a new shard takes rows only into itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm.tables import corpus_table

SHARDS = 40
#: Runs of rows that a shard is numbered in, so that no task sorts a whole shard.
RUNS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, from 0: the last jump that lands below ``shards``.

    The n-th jump goes from shard b to (b + 1) / u, with u the key's n-th random
    number in (0, 1].  Every jump moves on by one shard at least, so ``shards``
    jumps are enough.  With one shard more, the same jumps are made and at most
    the last one is added: a key stays or goes to the new shard.
    """
    def jump(state: Column, turn: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, turn), 11) + 1) / F.lit(float(1 << 53))
        landed = F.least(F.floor((state["next"] + 1) / u), F.lit(shards)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), landed.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def assign_shards(docs: DataFrame, key_col: str = "doc_id", shards: int = SHARDS, spread_copies: bool = False) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot`` (from 0, without gaps in each shard).

    Columns that had these names are replaced.  Rows of one key share a shard;
    null keys count as one key.  Only the keys are read to count the runs that
    the slots of a shard are made of.

    Slots follow a random order of the keys.  Rows of one key stand next to each
    other, or with ``spread_copies`` at places of their own, so that a document
    read several times is met again much later.  Those places are worked out
    from the keys alone, and the documents are shuffled once, to their places.
    """
    docs = docs.drop("shard", "slot")
    key = F.col(key_col).alias("key")

    def placed(rows: DataFrame, *apart: Column) -> DataFrame:
        return (rows.withColumn("shard", jump_shard(F.col("key"), shards))
                .withColumn("run", F.pmod(F.xxhash64("key", F.lit("run"), *apart), F.lit(RUNS)).cast("int")))

    def slots(rows: DataFrame, keys: DataFrame, *order: str) -> DataFrame:
        before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        starts = (keys.groupBy("shard", "run").agg(F.count("*").alias("n"))
                  .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
        within = F.row_number().over(Window.partitionBy("shard", "run").orderBy(*order))
        return (rows.withColumn("within", within).join(starts, ["shard", "run"])
                .withColumn("slot", F.col("start") + F.col("within") - 1))

    row = docs.select(F.struct(*docs.columns).alias("doc"), key)
    if not spread_copies:
        return slots(placed(row), placed(docs.select(key)), "key").select("doc.*", "shard", "slot")

    copies = placed(docs.select(key).groupBy("key").agg(F.count("*").alias("n"))
                    .select("key", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy")), F.col("copy"))
    # Null keys equal each other inside a struct, so they are joined like all others.
    one = F.struct("key").alias("one")
    places = (slots(copies, copies, "key", "copy").groupBy(one)
              .agg(F.any_value("shard").alias("shard"), F.sort_array(F.collect_list(F.struct("copy", "slot"))).alias("places")))
    numbered = row.select("doc", one).withColumn("copy", F.row_number().over(Window.partitionBy("one").orderBy("one")))
    return numbered.join(places, "one").select("doc.*", "shard", F.col("places")[F.col("copy") - 1]["slot"].alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards by id, with the shard each would have among 41."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                      jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))

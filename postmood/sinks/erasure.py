"""Erasing authors from what the sentiment jobs have written.

An author's statuses go, and so do retweets of them, retweets of those, and so on.
In each output only the partitions (days or batches) that hold such rows are
written anew; all others keep their files.  Erasing again finds nothing to do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.schemas import INDEX_DOCUMENT, SCORED
from postmood.session import keep_table, path_exists
from postmood.sinks.compaction import COMPACTED, mark_finished

_DAY = T.StructField("day", T.DateType())
_BATCH = T.StructField("batch_id", T.LongType())


def statuses_to_erase(statuses: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Ids of all statuses by these users, and of all retweets that lead to one of them.

    A status counts as theirs if any of its deliveries says so.  Each step looks
    for retweets of the statuses found in the step before, until there are none.
    """
    retweets = keep_table(statuses.select("id", F.col("retweeted_status.id").alias("original"))
                          .where("original is not null").distinct(), "erase-retweets")
    found = new = keep_table(statuses.where(F.col("user.id").isin(list(user_ids))).select("id").distinct(), "erase")
    while not new.isEmpty():
        reached = retweets.join(new.select(F.col("id").alias("original")), "original", "left_semi").select("id").distinct()
        new = keep_table(reached.join(found, "id", "left_anti"), "erase")
        found = found.unionByName(new)
    return found


def erase_rows(spark: SparkSession, root: str, rows: T.StructType, partitions: Sequence[T.StructField], erased: DataFrame,
               file_format: str = "parquet", key: str = "id") -> int:
    """Remove the rows whose ``key`` is in ``erased`` from a partitioned folder; returns how many.

    The rows that stay are first written aside, then replace their partitions.  A
    partition that loses all its rows is left with an empty file.
    """
    if not path_exists(spark, root):
        return 0
    names = [p.name for p in partitions]
    table = spark.read.schema(T.StructType([*rows.fields, *partitions])).format(file_format).load(root)
    gone = erased.select(F.col("id").cast(rows[key].dataType).alias(key))
    hit = table.join(gone, key, "left_semi").groupBy(*names).count().collect()
    if not hit:
        return 0
    # The list of days or batches is short; it limits what is read and written to their folders.
    within = F.struct(*names).isin([F.struct(*[F.lit(r[n]).cast(p.dataType) for n, p in zip(names, partitions)]) for r in hit]) \
        if len(names) > 1 else F.col(names[0]).isin([r[names[0]] for r in hit])
    rest = keep_table(table.where(within).join(gone, key, "left_anti"), "erase-rest")
    options = {"ignoreNullFields": "false"} if file_format == "json" else {}
    (rest.hint("rebalance", *names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(*names).format(file_format).save(root))
    kept = {tuple(r) for r in rest.select(*names).distinct().collect()}
    for r in hit:
        if tuple(r[n] for n in names) not in kept:
            folder = "/".join(f"{n}={r[n]}" for n in names)
            spark.createDataFrame([], rows).coalesce(1).write.mode("overwrite").format(file_format).save(f"{root}/{folder}")
    if file_format == "json":
        mark_finished(spark, root, [r["batch_id"] for r in hit])
    return sum(r["count"] for r in hit)


@dataclass
class SentimentOutputs:
    """Where the sentiment jobs have written: the scored table by day, the batch directories, and what is made of them."""

    archive: str | None = None
    json_root: str | None = None
    index_root: str | None = None
    compacted: str | None = None

    def erase(self, spark: SparkSession, erased: DataFrame) -> dict[str, int]:
        """Remove all rows of the erased status ids; returns how many rows each output lost.

        Stop the stream first: a batch that it is writing at the time would be missed.
        """
        erased, lost = keep_table(erased.select("id"), "erase"), {}
        if self.archive:
            lost["archive"] = erase_rows(spark, self.archive, SCORED, [_DAY], erased)
        if self.json_root:
            lost["json"] = erase_rows(spark, self.json_root, SCORED, [_BATCH], erased, "json")
        if self.index_root:
            lost["index"] = erase_rows(spark, self.index_root, INDEX_DOCUMENT, [_BATCH], erased, key="doc_id")
        if self.compacted:
            rows = T.StructType([f for f in COMPACTED if f.name not in ("day", "merge")])
            lost["compacted"] = erase_rows(spark, f"{self.compacted}/rows", rows, [_DAY, COMPACTED["merge"]], erased)
        return lost

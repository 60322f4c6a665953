"""Bringing the search index up to date after the stream has missed deliveries."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.schemas import SCORED_COLUMNS
from postmood.session import keep_table
from postmood.sinks.search_index import index_documents, index_state, index_version, read_documents, write_documents

#: Confidences closer than this count as equal.
PROBA_ERROR = 1e-9


def _same(held: str, wanted: str) -> Column:
    """Whether two scored rows agree in all fields but the time of scoring."""
    same = F.abs(F.col(f"{held}.proba") - F.col(f"{wanted}.proba")) <= PROBA_ERROR
    for name in SCORED_COLUMNS:
        if name not in ("eventDate", "proba"):
            same = same & F.col(f"{held}.{name}").eqNullSafe(F.col(f"{wanted}.{name}"))
    return same


def index_gaps(held: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The scored rows that an index lacks or holds in an outdated state, with ``received_at`` and ``change``.

    ``held`` is what the index holds, one row for each id; ``deliveries`` are all
    scored deliveries with their ``received_at``.  The last delivery of an id counts (then
    the higher retweet count).  Where several different ones share that place, any of them is up to date.
    """
    order = F.struct("received_at", "retweetCount")
    last = deliveries.groupBy("id").agg(F.max(order).alias("last"))
    wanted = (deliveries.join(last, "id").where(order == F.col("last"))
              .select("id", F.struct(*SCORED_COLUMNS, "received_at").alias("wanted")))
    compared = wanted.join(held.select("id", F.struct(*SCORED_COLUMNS).alias("held")), "id", "left")
    by_id = compared.groupBy("id").agg(F.max(F.col("held").isNotNull()).alias("known"), F.min("wanted").alias("wanted"),
                                       F.max(F.coalesce(_same("held", "wanted"), F.lit(False))).alias("current"))
    return by_id.where("not current").select("wanted.*", F.when(F.col("known"), "outdated").otherwise("missing").alias("change"))


def repair_index(spark: SparkSession, index_root: str, deliveries: DataFrame) -> DataFrame:
    """Add the missing and outdated documents to the index, and only those; returns their rows with ``change``.

    They form a batch of their own, numbered below zero by the time of the repair, so
    that no batch of the stream is replaced.  Repairing again finds nothing.
    """
    gaps = keep_table(index_gaps(index_state(read_documents(spark, index_root)), deliveries), "index-gaps")
    if not gaps.isEmpty():
        version = index_version(F.col("received_at"), F.col("retweetCount"))
        write_documents(index_documents(gaps, version=version), index_root, -time.time_ns() // 1000)
    return gaps.select(*SCORED_COLUMNS, "change")

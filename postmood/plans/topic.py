"""Jobs over the post topic's records: decoding, audits and per-language sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.wire import decode_posts
from postmood.operators import audits
from postmood.plans.common import sentiment_model
from postmood.session import keep_table, scratch_path
from postmood.sources import tables
from postmood.sources.streams import DEFAULT_TOPIC
from postmood.streaming.topic import score_decoded


def decode_posts_job(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every stored record validated: decoded post fields or a rejection reason.

    Rejected records (topic, partition, offset, reason) are also kept at
    ``quarantine``, a fresh folder under the checkpoint root by default.  Both come
    from one written table, so that every record is decoded once.
    """
    decoded = keep_table(decode_posts(tables.topic_records(spark, tables_dir)), "decoded-posts")
    rejected = decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    rejected.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "quarantine"))
    return decoded


def _decoded_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_posts(tables.topic_records(spark, tables_dir),
                        keep=("topic", "partition", "offset", "timestamp"))


def decode_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected topic records per (topic, reason), to monitor producer quality."""
    return audits.decode_reject_summary(decode_posts(tables.topic_records(spark, tables_dir)))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, record counts, gaps and append span per topic partition."""
    return audits.topic_offset_ranges(tables.topic_records(spark, tables_dir))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values stored at several offsets of one topic: the retries a consumer must tolerate."""
    return audits.producer_retry_duplicates(tables.topic_records(spark, tables_dir))


def late_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts appended more than an hour after their search run's clock."""
    return audits.late_topic_records(_decoded_with_time(spark, tables_dir))


def search_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts grouped into the search runs (topic, term, run clock) that produced them."""
    return audits.search_run_summary(_decoded_with_time(spark, tables_dir))


def topic_scored(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                 distinct: bool = False) -> DataFrame:
    """Scored rows of every valid post of one topic (batch form of the topic stream).

    With ``distinct`` each stored record counts once: copies share topic,
    partition and offset and are whole-row duplicates, so a key-only hash
    aggregate removes them before any value is decoded.
    """
    records = tables.topic_records(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    records = records.select("topic", "partition", "offset", "timestamp", "value")
    if distinct:
        records = records.distinct()
    decoded = decode_posts(records, keep=("topic", "partition", "offset", "timestamp"))
    return score_decoded(decoded, sentiment_model(spark, tables_dir))


def positive_share_by_lang(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Posts, positives, share and mean confidence per (language, search term) of topic posts.

    Stored copies of one record (same partition and offset) count once.
    """
    scored = topic_scored(spark, tables_dir, topic, distinct=True)
    agg = scored.groupBy("lang", F.col("keySearch").alias("key_search")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("predict") == 1.0, 1)).alias("positives"),
        F.avg("proba").alias("mean_proba"))
    return agg.select("lang", "key_search", "posts", "positives",
                      (F.col("positives") / F.col("posts")).cast("double").alias("positive_share"),
                      "mean_proba")




# --- reference SQL (DuckDB, tables as views under their names) --------------

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) AS stored_rows,
       (max("offset") - min("offset") + 1) - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_append, max("timestamp") AS last_append
FROM topic_records
GROUP BY topic, "partition"
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
           FROM topic_records WHERE value IS NOT NULL)
SELECT topic, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM d
GROUP BY topic, value
HAVING count(*) >= 2
"""

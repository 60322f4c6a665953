"""The scores of both streams in one table with one meaning for each field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.wire import decode_posts
from postmood.plans.archive import archive_scored
from postmood.plans.common import sentiment_model
from postmood.sources import tables
from postmood.streaming.topic import score_decoded

_COLUMNS = ["feed", "landed_at", "lang", "retweet_count", "is_retweet", "keyword", "country", "place", "proba", "predict"]


def combined_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each status id that either stream scores: the one that landed last.

    The streams fill the post record differently.  Live posts give a country, a place
    name and whether the status is a retweet.  Topic posts have a place name where live ones have the
    country, 'none' for no place, and a flag of another meaning; what they can't tell is null.
    Keywords are compared in lower case without spaces around them.  When both feeds
    landed at the same time the live one counts, then the higher retweet count.
    """
    keyword = F.trim(F.lower("keySearch")).alias("keyword")
    live = archive_scored(spark, tables_dir, keep=["received_at", "place"]).select(
        "id", F.lit("live").alias("feed"), F.col("received_at").alias("landed_at"), "lang", F.col("retweetCount").alias("retweet_count"),
        F.col("isRetweet").alias("is_retweet"), keyword, "place.country", F.col("place.name").alias("place"), "proba", "predict")
    records = tables.topic_records(spark, tables_dir).where("topic is not null")
    decoded = decode_posts(records, keep=("topic", "partition", "offset", "timestamp"))
    topic = score_decoded(decoded, sentiment_model(spark, tables_dir)).select(
        "id", F.lit("topic").alias("feed"), F.col("timestamp").alias("landed_at"), "lang", F.col("retweetCount").alias("retweet_count"),
        F.lit(None).cast("boolean").alias("is_retweet"), keyword, F.lit(None).cast("string").alias("country"),
        F.nullif("country", F.lit("none")).alias("place"), "proba", "predict")
    order = F.struct("landed_at", F.col("feed") == "live", "retweet_count")
    last = live.unionByName(topic).groupBy("id").agg(F.max_by(F.struct(*_COLUMNS), order).alias("last"))
    return last.select("id", "last.feed", "last.landed_at", "last.lang", "last.retweet_count", "last.is_retweet", "last.keyword",
                       "last.country", "last.place", "last.proba", "last.predict")

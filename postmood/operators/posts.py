"""Status -> post -> scored record, by the live and search rules.

All operators are single projections and filters over the input, so they
pipeline into one whole-stage-codegen stage with no shuffle and serve batch
and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.fields import (country_or_default, ingest_timestamp, place_or_default,
                                       retweet_flag, run_timestamp)
from postmood.functions.keywords import first_keyword, mentions_any
from postmood.schemas import SCORED_COLUMNS, SCORED_WIDE_COLUMNS

#: Default language of the live stream.
LIVE_LANGUAGE = "en"


def as_clock(clock: datetime | str | Column | None) -> Column:
    """A clock argument as a timestamp column; ``None`` means the query's start time."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    return F.lit(clock).cast("timestamp")


def drop_unusable(statuses: DataFrame, keywords: Sequence[str] | Column) -> DataFrame:
    """Statuses the live conversion can turn into a post.

    Keeps rows with non-null text, user (the struct) and retweet count whose
    text contains at least one keyword as a case-sensitive substring.
    """
    return statuses.where(
        mentions_any(F.col("text"), keywords)
        & F.col("user").isNotNull()
        & F.col("retweet_count").isNotNull())


def filter_language(df: DataFrame, lang: str = LIVE_LANGUAGE, column: str = "lang") -> DataFrame:
    """Rows whose language equals ``lang`` exactly (null never matches)."""
    return df.where(F.col(column) == F.lit(lang))


def live_post_columns(keywords: Sequence[str] | Column, clock: Column) -> list[Column]:
    """The nine post fields of a status by the live path's rules."""
    return [
        F.col("id"),
        F.col("user.name").alias("user"),
        F.col("text").alias("sentence"),
        country_or_default(F.col("place")).alias("country"),
        F.col("lang"),
        F.col("retweet_count").alias("retweetCount"),
        retweet_flag(F.col("retweeted_status")).alias("isRetweet"),
        ingest_timestamp(clock).alias("eventDate"),
        first_keyword(F.col("text"), keywords).alias("keySearch"),
    ]


def normalize_status(statuses: DataFrame, keywords: Sequence[str] | Column,
                     clock: datetime | str | Column | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Usable statuses flattened to posts by the live rules (all languages)."""
    usable = drop_unusable(statuses, keywords)
    return usable.select(*live_post_columns(keywords, as_clock(clock)), *keep)


def search_post_columns(first_term: Column, clock: Column) -> list[Column]:
    """The nine post fields of a search hit by the search path's rules."""
    return [
        F.col("id"),
        F.col("user.screen_name").alias("user"),
        F.col("text").alias("sentence"),
        place_or_default(F.col("place")).alias("country"),
        F.col("lang"),
        F.col("retweet_count").alias("retweetCount"),
        F.col("retweeted").alias("isRetweet"),
        first_term.alias("keySearch"),
        run_timestamp(clock).alias("eventDate"),
    ]


def normalize_search_hit(hits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Search hits flattened to posts; hits carry ``request_id``, ``terms``, ``requested_at``.

    ``keySearch`` is the request's first term as given and ``eventDate`` the
    request's clock, so all hits of one request share both.
    """
    return hits.select(
        "request_id",
        *search_post_columns(F.try_element_at(F.col("terms"), F.lit(1)), F.col("requested_at")),
        *keep)


def project_scored(scored: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Scored posts reduced to the scored record (user and text dropped)."""
    return scored.select(*SCORED_COLUMNS, *extra)


def scored_wide(scored: DataFrame) -> DataFrame:
    """Scored posts with author and text kept beside the scores."""
    return scored.withColumnRenamed("sentence", "text").select(*SCORED_WIDE_COLUMNS)


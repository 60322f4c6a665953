"""Audits of the landed inputs: lateness, repeats, offsets, authors, languages.

These size watermarks, deduplication and restarts for the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.fields import (country_or_default, place_or_default, retweet_flag)
from postmood.operators.summaries import first_per_id


def _micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def late_arrivals(statuses: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Rows that landed more than ``threshold_seconds`` after posting, with their delay."""
    delay = _micros_between(F.col("created_at"), F.col("received_at"))
    return (statuses.where(delay > threshold_seconds * 1_000_000)
            .select("id", "created_at", "received_at",
                    F.floor(delay / 1_000_000).cast("long").alias("delay_seconds")))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's full content (timestamps to the microsecond, nulls kept)."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"})
    return F.sha2(text, 256)


def duplicate_deliveries(statuses: DataFrame) -> DataFrame:
    """Ids delivered more than once: deliveries, exact copies, landing span, retweet gain.

    Distinct full rows are counted on a 32-byte digest of each row, so the
    distinct step shuffles digests rather than whole rows with their text.
    """
    agg = statuses.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(row_digest(statuses)).alias("_distinct_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("retweet_count").alias("_rc_max"),
        F.min("retweet_count").alias("_rc_min"),
    )
    return (agg.where(F.col("deliveries") > 1)
            .select("id", "deliveries",
                    (F.col("deliveries") - F.col("_distinct_rows")).alias("exact_copies"),
                    "first_received", "last_received",
                    F.coalesce(F.col("_rc_max") - F.col("_rc_min"), F.lit(0)).cast("int").alias("retweet_gain")))


def author_activity(statuses: DataFrame) -> DataFrame:
    """Statuses, deliveries, share and posting span per author id."""
    with_user = statuses.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
        "id", "received_at", "created_at")
    total = with_user.agg(F.count_distinct("id")).scalar()
    agg = with_user.groupBy("user_id").agg(
        F.max_by("screen_name", F.struct("received_at", "id")).alias("screen_name"),
        F.count_distinct("id").alias("statuses"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
    )
    return agg.select("user_id", "screen_name", "statuses", "deliveries",
                      (F.col("statuses") / total).cast("double").alias("share"),
                      "first_post", "last_post")


def language_mix(statuses: DataFrame) -> DataFrame:
    """Distinct statuses, deliveries and share per exact language code (null included)."""
    total = statuses.agg(F.count_distinct("id")).scalar()
    agg = statuses.groupBy("lang").agg(F.count_distinct("id").alias("statuses"),
                                       F.count(F.lit(1)).alias("deliveries"))
    return agg.select("lang", "statuses", "deliveries",
                      (F.col("statuses") / total).cast("double").alias("share"))


def viral_originals(statuses: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` originals with most distinct retweeting statuses (at least two).

    Whether an original was captured is checked only for the ``n`` winners: they
    are broadcast (at most ``n`` rows) into a semi-join with the archive ids.
    """
    firsts = first_per_id(statuses.select("id", "received_at", F.col("retweeted_status.id").alias("original_id"),
                                          F.col("user.id").alias("user_id")))
    retweets = firsts.where(F.col("original_id").isNotNull())
    agg = (retweets.groupBy("original_id")
           .agg(F.count(F.lit(1)).alias("retweets"), F.count_distinct("user_id").alias("retweeters"))
           .where(F.col("retweets") >= 2))
    top = agg.orderBy(F.col("retweets").desc(), F.col("original_id").asc()).limit(n)
    captured = (statuses.select("id")
                .join(F.broadcast(top.select(F.col("original_id").alias("id"))), "id", "left_semi")
                .distinct().select(F.col("id").alias("original_id"), F.lit(True).alias("captured")))
    return (top.join(captured, "original_id", "left")
            .select("original_id", "retweets", "retweeters",
                    F.coalesce(F.col("captured"), F.lit(False)).alias("captured")))


def live_vs_search_fields(statuses: DataFrame) -> DataFrame:
    """Rows compared and rows differing between the live and search values of three fields."""
    rows = statuses.where(F.col("user").isNotNull())
    place = F.col("place")

    def differ(a: Column, b: Column) -> Column:
        return F.count(F.when(~a.eqNullSafe(b), 1))

    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        differ(F.col("user.name"), F.col("user.screen_name")).alias("user"),
        differ(country_or_default(place), place_or_default(place)).alias("country"),
        differ(retweet_flag(F.col("retweeted_status")), F.col("retweeted")).alias("isRetweet"),
    )
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("rows").alias("rows"), F.col(f).alias("differ"))
        for f in ("user", "country", "isRetweet")])).alias("r")).select("r.*")


# --- topic records -----------------------------------------------------------

def topic_offset_ranges(records: DataFrame) -> DataFrame:
    """Offset range, distinct and stored counts, gaps and append span per topic partition."""
    agg = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"), F.count(F.lit(1)).alias("stored_rows"),
        F.min("timestamp").alias("first_append"), F.max("timestamp").alias("last_append"))
    return agg.select("topic", "partition", "min_offset", "max_offset", "records", "stored_rows",
                      ((F.col("max_offset") - F.col("min_offset") + 1) - F.col("records")).alias("missing"),
                      "first_append", "last_append")


def distinct_records(records: DataFrame) -> DataFrame:
    """Each stored record once.

    Rows equal in (topic, partition, offset) are whole-row copies, so a plain
    ``distinct`` (a hash aggregate on the row, combined map-side) removes them.
    """
    return records.distinct()


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Values stored at two or more distinct offsets of one topic (producer retries)."""
    distinct = distinct_records(records.where(F.col("value").isNotNull())
                                .select("topic", "partition", "offset", "value"))
    agg = distinct.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    return agg.where(F.col("copies") >= 2)


def decode_reject_summary(decoded: DataFrame) -> DataFrame:
    """Stored rows and distinct offsets per (topic, rejection reason); null reason = accepted."""
    return decoded.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("distinct_offsets"))


def parse_run_clock(text: Column) -> Column:
    """A search-run clock string (``yyyy-MM-ddTHH:mm:ss[.ffffff]``, UTC) as a timestamp, else null."""
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(pattern), parsed)


def late_topic_records(decoded_with_time: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Accepted posts appended more than ``threshold_seconds`` after their run clock."""
    valid = decoded_with_time.where(F.col("reason").isNull())
    timed = valid.withColumn("event_time", parse_run_clock(F.col("eventDate")))
    delay = _micros_between(F.col("event_time"), F.col("timestamp"))
    return (timed.where(F.col("event_time").isNotNull() & (delay > threshold_seconds * 1_000_000))
            .select("topic", "partition", "offset", "id", "event_time",
                    F.col("timestamp").alias("appended"),
                    F.floor(delay / 1_000_000).cast("long").alias("delay_seconds")))


def search_run_summary(decoded_with_time: DataFrame) -> DataFrame:
    """Accepted posts grouped into the search runs (topic, term, run clock) that produced them."""
    valid = distinct_records(decoded_with_time.where(F.col("reason").isNull())
                             .select("topic", "partition", "offset", "timestamp", "keySearch", "eventDate",
                                     "id", "lang"))
    return (valid.groupBy("topic", F.col("keySearch").alias("key_search"),
                          F.col("eventDate").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_ids"),
                 F.array_sort(F.collect_set("lang")).alias("langs"),
                 F.min("timestamp").alias("first_append"), F.max("timestamp").alias("last_append")))

"""Batch jobs over the status archive: the flagship backfill and its record views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.fields import country_or_default, ingest_timestamp, place_or_default, retweet_flag
from postmood.functions.keywords import first_keyword, matched_keywords, parse_keyword_config
from postmood.functions.text import tokenize
from postmood.operators.approx import (approx_confidence_quantiles, approx_distinct_authors, approx_top_tokens,
                                       sampled_sentiment_share)
from postmood.operators.cascades import retweet_cascades
from postmood.operators.classifier import class_probabilities, score
from postmood.operators.posts import (LIVE_LANGUAGE, as_clock, drop_unusable, filter_language, normalize_status,
                                      project_scored, scored_wide)
from postmood.operators.summaries import (first_per_id, hourly_keyword_volume, keyword_cooccurrence,
                                          latest_per_id, retweet_share, sentiment_alerts, sentiment_summary, sentiment_trend_daily,
                                          top_retweeted)
from postmood.operators.themes import post_themes
from postmood.plans.common import archive_clock, sentiment_model, tracked_keywords, training_lines
from postmood.plans.training import SCORES_CTE as _SCORES_CTE
from postmood.plans.training import TRAIN_TOKENS_CTE as _TRAIN_TOKENS_CTE
from postmood.schemas import SCORED_COLUMNS
from postmood.session import scratch_path
from postmood.sources import tables


def scored_live_posts(statuses: DataFrame, keywords: Sequence[str], model: PipelineModel,
                      clock: datetime | str | Column | None = None,
                      lang: str | None = LIVE_LANGUAGE, keep: Sequence[str] = ()) -> DataFrame:
    """Usable keyword posts of ``lang`` (all languages when None), scored.

    Filters run on the status columns first, so the language test and the
    null checks reach the Parquet scan; tokenising and scoring are a narrow
    map after them.
    """
    source = statuses if lang is None else filter_language(statuses, lang)
    posts = normalize_status(source, keywords, clock, keep=keep)
    return score(model, posts, "sentence")


def archive_scored(spark: SparkSession, tables_dir: str, keywords: Sequence[str] | None = None,
                   clock: datetime | str | Column | None = None,
                   model: PipelineModel | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Scored records of every usable English keyword post in the archive."""
    statuses = tables.statuses(spark, tables_dir)
    keywords = tracked_keywords(spark, tables_dir) if keywords is None else keywords
    model = sentiment_model(spark, tables_dir) if model is None else model
    clock = archive_clock(tables.statuses(spark, tables_dir)) if clock is None else as_clock(clock)
    scored = scored_live_posts(statuses, keywords, model, clock, keep=keep)
    return project_scored(scored, extra=keep)


def with_posting_day(df: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Add ``day``, the UTC calendar date of the posting time."""
    return df.withColumn("day", F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col(created_col))))


def archive_sentiment_frame(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """The backfill's rows with their posting day, not yet written."""
    scored = archive_scored(spark, tables_dir, keep=["created_at"], **kwargs)
    return with_posting_day(scored).select(*SCORED_COLUMNS, "day")


def write_by_day(df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``day``, replacing only the days present.

    Rows are gathered by day first, so that a day has few files; adaptive
    execution splits a day that is too large for one task.
    """
    (df.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day")
     .parquet(path))


def confidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both class probabilities and the confidence of each flagship post."""
    scored = scored_live_posts(tables.statuses(spark, tables_dir), tracked_keywords(spark, tables_dir),
                               sentiment_model(spark, tables_dir), clock=None)
    return class_probabilities(scored)


def archive_sentiment(spark: SparkSession, tables_dir: str, output: str | None = None, **kwargs) -> DataFrame:
    """Backfill: score the whole archive, write it partitioned by posting day, return the table.

    Only the days present in this run are replaced in ``output`` (dynamic
    partition overwrite).  Without ``output`` the table goes to a fresh folder
    under the session's checkpoint root.
    """
    output = output or scratch_path(spark, "archive-sentiment")
    scored = archive_sentiment_frame(spark, tables_dir, **kwargs)
    write_by_day(scored, output)
    return spark.read.schema(scored.schema).parquet(output).select(*SCORED_COLUMNS, "day")


# --- record views of the live path -------------------------------------------

def _statuses_and_keywords(spark: SparkSession, tables_dir: str):
    return tables.statuses(spark, tables_dir), tracked_keywords(spark, tables_dir)


def parse_keyword_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered keyword items of every tracking setting."""
    return parse_keyword_config(tables.tracking_config(spark, tables_dir))


def matched_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked keywords each status text contains (case-sensitive, list order)."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return statuses.select("id", "received_at", matched_keywords(F.col("text"), keywords).alias("matches"))


def first_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search key of each status: its first tracked keyword in list order."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return statuses.select("id", "received_at", first_keyword(F.col("text"), keywords).alias("key_search"))


def keyword_match_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked keywords each status mentions, ignoring case."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return statuses.where(F.col("text").isNotNull()).select(
        "id", "received_at",
        matched_keywords(F.col("text"), keywords, case_sensitive=False).alias("matches"),
        first_keyword(F.col("text"), keywords, case_sensitive=False).alias("key_search"))


def country_or_default_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-path country of each status: the place's country, else 'non'."""
    return tables.statuses(spark, tables_dir).select(
        "id", "received_at", country_or_default(F.col("place")).alias("country"))


def place_or_default_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-path country of each status: the place's name, else 'none'."""
    return tables.statuses(spark, tables_dir).select(
        "id", "received_at", place_or_default(F.col("place")).alias("country"))


def retweet_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-path retweet flag of each status: true when an original is embedded."""
    return tables.statuses(spark, tables_dir).select(
        "id", "received_at", retweet_flag(F.col("retweeted_status")).alias("is_retweet"))


def ingest_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status's landing time formatted as the live path's event date."""
    return tables.statuses(spark, tables_dir).select(
        "id", "received_at", ingest_timestamp(F.col("received_at")).alias("event_date"))


def drop_unusable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses the live conversion can turn into posts (text, user, retweet count, a keyword)."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return drop_unusable(statuses, keywords)


def filter_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses whose language code is exactly 'en'."""
    return filter_language(tables.statuses(spark, tables_dir), LIVE_LANGUAGE)


def normalize_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable statuses of all languages as live-path posts, stamped with the archive clock."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return normalize_status(statuses, keywords, archive_clock(tables.statuses(spark, tables_dir)))


def _all_language_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return scored_live_posts(statuses, keywords, sentiment_model(spark, tables_dir),
                             archive_clock(tables.statuses(spark, tables_dir)), lang=None)


def project_scored_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records of usable posts of all languages."""
    return project_scored(_all_language_scored(spark, tables_dir))


def scored_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide scored records (author and text kept) of usable posts of all languages."""
    return scored_wide(_all_language_scored(spark, tables_dir))


# --- summaries of the scored archive -----------------------------------------

def _archive_with_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_scored(spark, tables_dir, keep=["received_at", "created_at"])


def index_upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored record per status id: its latest delivery (landing time, then retweets)."""
    return latest_per_id(_archive_with_times(spark, tables_dir).drop("created_at")).select(*SCORED_COLUMNS)


def _latest_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_id(_archive_with_times(spark, tables_dir))


def sentiment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table: posts, positives, share and mean confidence per (keyword, country)."""
    return sentiment_summary(archive_scored(spark, tables_dir))


def sentiment_summary_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table by posting hour: posts, positives, share and confidence per (keyword, country, hour)."""
    scored = archive_scored(spark, tables_dir, keep=["created_at"])
    return sentiment_summary(scored, by_country=True, time_bucket="1 hour")


def retweet_cascades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how fast positive and negative posts spread by retweets and retweets of those."""
    return retweet_cascades(tables.statuses(spark, tables_dir), sentiment_model(spark, tables_dir))


def post_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people talk about around each tracked keyword: themes of its English posts with their typical words."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return post_themes(statuses, keywords)


def sentiment_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a keyword drew far more negative posts than in the week before."""
    return sentiment_alerts(archive_scored(spark, tables_dir, keep=["created_at"]))


def model_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of positive predictions against the training corpus's positive share.

    One row per posting day of the flagship's rows: posts, positive share,
    mean confidence, the corpus prior (share of positive training lines) and
    their difference.  A widening gap or falling confidence suggests the
    classifier no longer fits the traffic.
    """
    scored = with_posting_day(archive_scored(spark, tables_dir, keep=["created_at"]))
    prior = training_lines(spark, tables_dir).agg(F.avg("label")).scalar()
    daily = scored.groupBy("day").agg(F.count(F.lit(1)).alias("posts"),
                                      F.avg(F.col("predict")).alias("positive_share"),
                                      F.avg("proba").alias("mean_proba"))
    return daily.select("day", "posts", "positive_share", "mean_proba",
                        prior.alias("corpus_positive_share"),
                        (F.col("positive_share") - prior).alias("drift"))


def sentiment_trend_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment per keyword by posting day, one row per status id (its latest delivery)."""
    return sentiment_trend_daily(with_posting_day(_latest_scored(spark, tables_dir)))


def top_retweeted_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most retweeted scored posts of each keyword (latest delivery per id)."""
    return top_retweeted(_latest_scored(spark, tables_dir))


def retweet_share_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweet share and sentiment split by retweet or original, per keyword."""
    return retweet_share(_latest_scored(spark, tables_dir))


def hourly_keyword_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statuses and authors mentioning each keyword per posting hour, all languages."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return hourly_keyword_volume(statuses, keywords)


def keyword_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses mentioning both keywords of each pair of tracked keywords."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return keyword_cooccurrence(statuses, keywords)


def approx_distinct_authors_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per tracked keyword (HyperLogLog++)."""
    statuses, keywords = _statuses_and_keywords(spark, tables_dir)
    return approx_distinct_authors(statuses, keywords)


def approx_confidence_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of confidence per keyword."""
    return approx_confidence_quantiles(archive_scored(spark, tables_dir))


def approx_top_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent tokens of English statuses (first delivery per id)."""
    english = filter_language(tables.statuses(spark, tables_dir), LIVE_LANGUAGE) \
        .where(F.col("text").isNotNull()).select("id", "received_at", "text")
    firsts = first_per_id(english)
    return approx_top_tokens(tokenize(firsts, "text").select("tokens"))


def sampled_sentiment_share_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    """Post count and positive share per keyword estimated from a Bernoulli sample of the scored archive."""
    return sampled_sentiment_share(archive_scored(spark, tables_dir), fraction, seed)


# --- reference SQL (DuckDB, tables as views under their names) --------------

#: Keyword list of tracking setting 1 (Java ``split`` rules: trailing empty items dropped).
TRACKED_KEYWORDS_CTE = """
cfg AS (
  SELECT CASE WHEN keywords = '' THEN ['']
              WHEN regexp_replace(keywords, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(keywords, ',+$', ''), ',') END AS k
  FROM tracking_config WHERE config_id = 1)
"""

PARSE_KEYWORD_CONFIG_SQL = """
WITH items AS (
  SELECT config_id,
         CASE WHEN keywords = '' THEN ['']
              WHEN regexp_replace(keywords, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(keywords, ',+$', ''), ',') END AS k
  FROM tracking_config),
pos AS (SELECT config_id, k, unnest(generate_series(1, len(k))) AS p FROM items)
SELECT config_id, CAST(p - 1 AS INTEGER) AS position, k[p] AS keyword FROM pos
"""

MATCHED_KEYWORDS_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """
SELECT s.id, s.received_at,
       CASE WHEN s.text IS NULL THEN NULL
            ELSE list_filter(cfg.k, lambda x: contains(s.text, x)) END AS matches
FROM statuses s, cfg
"""

FIRST_KEYWORD_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """
SELECT s.id, s.received_at, list_filter(cfg.k, lambda x: contains(s.text, x))[1] AS key_search
FROM statuses s, cfg
"""

KEYWORD_MATCH_CASE_INSENSITIVE_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """
SELECT s.id, s.received_at,
       list_filter(cfg.k, lambda x: contains(lower(s.text), lower(x))) AS matches,
       list_filter(cfg.k, lambda x: contains(lower(s.text), lower(x)))[1] AS key_search
FROM statuses s, cfg
WHERE s.text IS NOT NULL
"""

COUNTRY_OR_DEFAULT_SQL = """
SELECT id, received_at, coalesce(place.country, 'non') AS country FROM statuses
"""

PLACE_OR_DEFAULT_SQL = """
SELECT id, received_at, coalesce(place.name, 'none') AS country FROM statuses
"""

RETWEET_FLAG_SQL = """
SELECT id, received_at, retweeted_status IS NOT NULL AS is_retweet FROM statuses
"""

INGEST_TIMESTAMP_SQL = """
SELECT id, received_at,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS event_date
FROM statuses
"""

DROP_UNUSABLE_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """
SELECT s.* FROM statuses s, cfg
WHERE s.text IS NOT NULL AND s."user" IS NOT NULL AND s.retweet_count IS NOT NULL
  AND len(list_filter(cfg.k, lambda x: contains(s.text, x))) > 0
"""

FILTER_LANGUAGE_SQL = """
SELECT * FROM statuses WHERE lang = 'en'
"""

NORMALIZE_STATUS_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """,
clk AS (SELECT strftime(max(received_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS c
        FROM statuses)
SELECT s.id, s."user".name AS "user", s.text AS sentence,
       coalesce(s.place.country, 'non') AS country, s.lang, s.retweet_count AS retweetCount,
       s.retweeted_status IS NOT NULL AS isRetweet, clk.c AS eventDate,
       list_filter(cfg.k, lambda x: contains(s.text, x))[1] AS keySearch
FROM statuses s, cfg, clk
WHERE s.text IS NOT NULL AND s."user" IS NOT NULL AND s.retweet_count IS NOT NULL
  AND len(list_filter(cfg.k, lambda x: contains(s.text, x))) > 0
"""

HOURLY_KEYWORD_VOLUME_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """,
firsts AS (
  SELECT id, created_at, text, user_id FROM (
    SELECT id, created_at, text, "user".id AS user_id,
           row_number() OVER (PARTITION BY id ORDER BY received_at, "user".id NULLS FIRST) AS rn
    FROM statuses WHERE text IS NOT NULL) WHERE rn = 1),
tagged AS (
  SELECT f.id, f.user_id, date_trunc('hour', f.created_at) AS hour,
         unnest(list_distinct(list_filter(cfg.k, lambda x: x <> '' AND contains(f.text, x)))) AS keyword
  FROM firsts f, cfg)
SELECT keyword, hour, count(*) AS statuses, count(DISTINCT user_id) AS authors
FROM tagged GROUP BY keyword, hour
"""

KEYWORD_COOCCURRENCE_SQL = "WITH " + TRACKED_KEYWORDS_CTE + """,
firsts AS (
  SELECT id, text FROM (
    SELECT id, text, row_number() OVER (PARTITION BY id ORDER BY received_at, text NULLS FIRST) AS rn
    FROM statuses) WHERE rn = 1),
tagged AS (
  SELECT f.id, unnest(list_distinct(list_filter(cfg.k, lambda x: x <> '' AND contains(f.text, x)))) AS kw
  FROM firsts f, cfg WHERE f.text IS NOT NULL)
SELECT a.kw AS keyword_a, b.kw AS keyword_b, count(*) AS statuses
FROM tagged a JOIN tagged b ON a.id = b.id AND a.kw < b.kw
GROUP BY a.kw, b.kw
"""

# Scored live posts: the classifier's reference SQL (tokens, buckets, model,
# scores) applied to the usable keyword posts.

_CLOCK_CTE = """
clk AS (SELECT strftime(max(received_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS c
        FROM statuses)
"""


def _scored_posts_sql(english_only: bool) -> str:
    lang = "s.lang = 'en' AND " if english_only else ""
    return ("WITH " + _TRAIN_TOKENS_CTE + "," + TRACKED_KEYWORDS_CTE + "," + _CLOCK_CTE + f""",
rows AS (
  SELECT row_number() OVER () AS rid, s.id, s.received_at, s.created_at, s.text, s.lang, s."user",
         s.retweet_count AS retweetCount, s.retweeted_status IS NOT NULL AS isRetweet,
         coalesce(s.place.country, 'non') AS country,
         list_filter(cfg.k, lambda x: contains(s.text, x))[1] AS keySearch
  FROM statuses s, cfg
  WHERE {lang}s.text IS NOT NULL AND s."user" IS NOT NULL AND s.retweet_count IS NOT NULL
    AND len(list_filter(cfg.k, lambda x: contains(s.text, x))) > 0),
""" + _SCORES_CTE + """,
scored AS (SELECT scores.*, clk.c AS eventDate FROM scores, clk)
""")


#: Usable English keyword posts of the archive, scored (the flagship's rows).
ARCHIVE_SCORED_CTE = _scored_posts_sql(english_only=True)
#: Usable keyword posts of every language, scored.
ALL_LANGUAGE_SCORED_CTE = _scored_posts_sql(english_only=False)

_SCORED_SELECT = "id, lang, retweetCount, isRetweet, eventDate, proba, predict, keySearch, country"

ARCHIVE_SENTIMENT_SQL = ARCHIVE_SCORED_CTE + f"""
SELECT {_SCORED_SELECT}, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM scored
"""

PROJECT_SCORED_SQL = ALL_LANGUAGE_SCORED_CTE + f"SELECT {_SCORED_SELECT} FROM scored"

SCORED_WIDE_SQL = ALL_LANGUAGE_SCORED_CTE + """
SELECT id, "user".name AS "user", text, country, lang, retweetCount, isRetweet, eventDate, proba, predict,
       keySearch
FROM scored
"""

CONFIDENCE_SQL = ARCHIVE_SCORED_CTE + """
SELECT id, 1.0 - p_1 AS p0, p_1 AS p1, proba FROM scored
"""

SENTIMENT_SUMMARY_SQL = ARCHIVE_SCORED_CTE + """
SELECT keySearch AS key_search, country, count(*) AS posts, count(*) FILTER (WHERE predict = 1.0) AS positives,
       CAST(count(*) FILTER (WHERE predict = 1.0) AS DOUBLE) / count(*) AS positive_share,
       avg(proba) AS mean_proba
FROM scored GROUP BY keySearch, country
"""

SENTIMENT_SUMMARY_HOURLY_SQL = ARCHIVE_SCORED_CTE + """
SELECT keySearch AS key_search, country, date_trunc('hour', created_at) AS bucket_start, count(*) AS posts,
       count(*) FILTER (WHERE predict = 1.0) AS positives,
       CAST(count(*) FILTER (WHERE predict = 1.0) AS DOUBLE) / count(*) AS positive_share,
       avg(proba) AS mean_proba
FROM scored GROUP BY ALL
"""

SENTIMENT_ALERTS_SQL = ARCHIVE_SCORED_CTE + """,
negatives AS (SELECT keySearch AS key_search, date_trunc('hour', created_at) AS hour, count(DISTINCT id) AS negatives
              FROM scored WHERE predict = 0.0 GROUP BY ALL),
baselines AS (SELECT n.key_search, n.hour, n.negatives, coalesce(sum(b.negatives), 0) / 168.0::DOUBLE AS baseline_mean,
                     coalesce(sum(b.negatives * b.negatives), 0) / 168.0::DOUBLE AS mean_square
              FROM negatives n LEFT JOIN negatives b
                ON b.key_search = n.key_search AND b.hour < n.hour AND b.hour >= n.hour - INTERVAL 168 HOURS
              GROUP BY n.key_search, n.hour, n.negatives),
judged AS (SELECT *, sqrt(greatest(mean_square - baseline_mean * baseline_mean, 0)) AS baseline_sd FROM baselines
           WHERE hour - INTERVAL 168 HOURS >= (SELECT date_trunc('hour', min(created_at)) FROM scored))
SELECT key_search, hour, negatives, baseline_mean, baseline_sd FROM judged
WHERE negatives > baseline_mean + 3 * baseline_sd + 1e-9
"""

MODEL_DRIFT_BY_DAY_SQL = ARCHIVE_SCORED_CTE + """,
corpus_share AS (SELECT avg(label) AS p FROM train)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts, avg(predict) AS positive_share,
       avg(proba) AS mean_proba, any_value(corpus_share.p) AS corpus_positive_share,
       avg(predict) - any_value(corpus_share.p) AS drift
FROM scored, corpus_share GROUP BY ALL
"""

#: Latest delivery of each id among the flagship's rows (landing time, then retweets).
_LATEST_CTE = """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, retweetCount DESC) AS rn
    FROM scored) WHERE rn = 1)
"""

INDEX_UPSERT_STATE_SQL = ARCHIVE_SCORED_CTE + _LATEST_CTE + f"SELECT {_SCORED_SELECT} FROM latest"

SENTIMENT_TREND_DAILY_SQL = ARCHIVE_SCORED_CTE + _LATEST_CTE + """
SELECT keySearch AS key_search, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE predict = 1.0) AS positives,
       CAST(count(*) FILTER (WHERE predict = 1.0) AS DOUBLE) / count(*) AS positive_share,
       avg(proba) AS mean_proba
FROM latest GROUP BY ALL
"""

TOP_RETWEETED_PER_KEYWORD_SQL = ARCHIVE_SCORED_CTE + _LATEST_CTE + """
SELECT key_search, CAST(rank AS INTEGER) AS rank, id, retweetCount, predict, proba FROM (
  SELECT keySearch AS key_search, id, retweetCount, predict, proba,
         row_number() OVER (PARTITION BY keySearch ORDER BY retweetCount DESC, id DESC) AS rank
  FROM latest) WHERE rank <= 10
"""

RETWEET_SHARE_PER_KEYWORD_SQL = ARCHIVE_SCORED_CTE + _LATEST_CTE + """
SELECT keySearch AS key_search, isRetweet AS is_retweet, count(*) AS posts,
       count(*) FILTER (WHERE predict = 1.0) AS positives,
       CAST(count(*) FILTER (WHERE predict = 1.0) AS DOUBLE) / count(*) AS positive_share,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY keySearch) AS retweet_share
FROM latest GROUP BY keySearch, isRetweet
"""

"""Audit jobs over the status archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood.operators import audits
from postmood.operators.influence import influence, retweet_links
from postmood.sources import tables


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses that landed more than an hour after posting, with their delay."""
    return audits.late_arrivals(tables.statuses(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses delivered more than once, with copies, landing span and retweet gain."""
    return audits.duplicate_deliveries(tables.statuses(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting volume per author, to find dominant and automated accounts."""
    return audits.author_activity(tables.statuses(spark, tables_dir))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statuses and deliveries per exact language code, to size the English filter."""
    return audits.language_mix(tables.statuses(spark, tables_dir))


def viral_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 originals most often retweeted, whether or not the original was captured."""
    return audits.viral_originals(tables.statuses(spark, tables_dir))


def live_vs_search_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the live and search rules flatten the same status differently, per field."""
    return audits.live_vs_search_fields(tables.statuses(spark, tables_dir))


def influential_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors by influence: who is retweeted by authors who are themselves much retweeted counts for more."""
    return influence(retweet_links(tables.statuses(spark, tables_dir)))


# --- reference SQL (DuckDB, tables as views under their names) --------------

LATE_ARRIVALS_SQL = """
SELECT id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) // 1000000 AS delay_seconds
FROM statuses
WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000
"""

DUPLICATE_DELIVERIES_SQL = """
WITH d AS (SELECT id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM statuses) GROUP BY id)
SELECT s.id, count(*) AS deliveries, count(*) - any_value(d.n_distinct) AS exact_copies,
       min(received_at) AS first_received, max(received_at) AS last_received,
       CAST(coalesce(max(retweet_count) - min(retweet_count), 0) AS INTEGER) AS retweet_gain
FROM statuses s JOIN d ON s.id = d.id
GROUP BY s.id
HAVING count(*) > 1
"""

AUTHOR_ACTIVITY_SQL = """
WITH u AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, id, received_at, created_at
           FROM statuses WHERE "user".id IS NOT NULL),
latest AS (SELECT user_id, screen_name FROM (
             SELECT user_id, screen_name,
                    row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, id DESC) AS rn
             FROM u) WHERE rn = 1),
total AS (SELECT count(DISTINCT id) AS n FROM u)
SELECT a.user_id, l.screen_name, a.statuses, a.deliveries,
       CAST(a.statuses AS DOUBLE) / total.n AS share, a.first_post, a.last_post
FROM (SELECT user_id, count(DISTINCT id) AS statuses, count(*) AS deliveries,
             min(created_at) AS first_post, max(created_at) AS last_post
      FROM u GROUP BY user_id) a
JOIN latest l ON a.user_id = l.user_id, total
"""

LANGUAGE_MIX_SQL = """
WITH total AS (SELECT count(DISTINCT id) AS n FROM statuses)
SELECT lang, count(DISTINCT id) AS statuses, count(*) AS deliveries,
       CAST(count(DISTINCT id) AS DOUBLE) / any_value(total.n) AS share
FROM statuses, total
GROUP BY lang
"""

VIRAL_ORIGINALS_SQL = """
WITH firsts AS (
  SELECT id, original_id, user_id FROM (
    SELECT id, retweeted_status.id AS original_id, "user".id AS user_id,
           row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn
    FROM statuses) WHERE rn = 1),
agg AS (
  SELECT original_id, count(*) AS retweets, count(DISTINCT user_id) AS retweeters
  FROM firsts WHERE original_id IS NOT NULL GROUP BY original_id HAVING count(*) >= 2)
SELECT original_id, retweets, retweeters,
       original_id IN (SELECT id FROM statuses) AS captured
FROM agg
ORDER BY retweets DESC, original_id ASC
LIMIT 100
"""

LIVE_VS_SEARCH_FIELDS_SQL = """
WITH r AS (SELECT * FROM statuses WHERE "user" IS NOT NULL)
SELECT 'user' AS field, count(*) AS rows,
       count(*) FILTER (WHERE "user".name IS DISTINCT FROM "user".screen_name) AS differ FROM r
UNION ALL
SELECT 'country', count(*),
       count(*) FILTER (WHERE coalesce(place.country, 'non') IS DISTINCT FROM coalesce(place.name, 'none')) FROM r
UNION ALL
SELECT 'isRetweet', count(*),
       count(*) FILTER (WHERE (retweeted_status IS NOT NULL) IS DISTINCT FROM retweeted) FROM r
"""

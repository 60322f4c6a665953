"""Search jobs: requests against the status archive, search-path posts, topic publishing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.fields import run_timestamp
from postmood.functions.wire import encode_post
from postmood.operators.posts import normalize_search_hit
from postmood.operators.search import count_matches, distinct_requests, keyword_search, search_top_n
from postmood.plans.common import sentiment_model, tracked_keywords
from postmood.schemas import POST, SCORED, SCORED_COLUMNS, SEARCH_POST_COLUMNS
from postmood.session import scratch_path
from postmood.sinks import topic as topic_sink
from postmood.sinks.json_batches import read_json_batches
from postmood.sources import tables
from postmood.streaming.fanout import FanOut
from postmood.streaming.runner import run_to_completion
from postmood.streaming.topic import TopicSentimentJob


#: Export files written at the same time.
EXPORT_WRITERS = 8


def keyword_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive statuses matching every term of each request, in the request's language."""
    return keyword_search(tables.search_requests(spark, tables_dir), tables.statuses(spark, tables_dir))


def search_posts(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Search hits flattened to posts, with the request's topic and export path kept."""
    requests = tables.search_requests(spark, tables_dir) if requests is None else requests
    hits = keyword_search(requests, tables.statuses(spark, tables_dir),
                          request_columns=("terms", "requested_at", "topic", "export_path"))
    return normalize_search_hit(hits, keep=("topic", "export_path"))


def normalize_search_hit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search hit flattened by the search path's rules."""
    return search_posts(spark, tables_dir).select("request_id", *SEARCH_POST_COLUMNS)


def encode_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON wire text of every search-path post."""
    posts = search_posts(spark, tables_dir)
    return posts.select("request_id", "id", encode_post(SEARCH_POST_COLUMNS).alias("value"))


def search_records(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Records to publish: one JSON post per (request with a topic, hit)."""
    posts = search_posts(spark, tables_dir) if posts is None else posts
    return (posts.where(F.col("topic").isNotNull())
            .select("request_id", "topic", encode_post(SEARCH_POST_COLUMNS).alias("value")))


def search_to_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the searches, publish hits to their topics and save exports; return what was published.

    Without a broker the records are landed in the topic record layout under
    ``run_dir`` (a fresh folder under the checkpoint root by default), and
    exports are written below it.
    """
    run = run_dir or scratch_path(spark, "search-to-topic")
    staged = stage_hits(spark, search_posts(spark, tables_dir))
    records = search_records(spark, tables_dir, staged)
    topic_sink.publish(records, landing_dir=f"{run}/topics")
    write_exports(tables.search_requests(spark, tables_dir), staged, f"{run}/exports")
    return records


def search_to_sentiment(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Answer the search requests with sentiment: search, publish, and score what each topic's stream then reads.

    One topic stream for each topic that a request names, side by side, each with
    its own sinks, quarantine and checkpoint below ``run_dir``.
    """
    run = run_dir or scratch_path(spark, "search-to-sentiment")
    search_to_topic(spark, tables_dir, run)
    names = [r["topic"] for r in tables.search_requests(spark, tables_dir).where("topic is not null").select("topic").distinct().collect()]
    model, started = sentiment_model(spark, tables_dir), {}
    for name in names:
        folder = f"{run}/sentiment/{name.encode().hex()}"  # a topic may hold characters that a path can't
        fan_out = FanOut(f"{folder}/json", f"{folder}/index", f"{folder}/quarantine")
        job = TopicSentimentJob(model, fan_out, f"{folder}/checkpoint", name)
        started[name] = fan_out, job.start(spark, landing=f"{run}/topics", trigger=None)
    scored = spark.createDataFrame([], SCORED).select(F.lit("").alias("topic"), *SCORED_COLUMNS)
    for name, (fan_out, query) in started.items():
        run_to_completion(query)
        scored = scored.unionByName(read_json_batches(spark, fan_out.json_root).select(F.lit(name).alias("topic"), *SCORED_COLUMNS))
    return scored


def publish_search_results(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                           landing_dir: str | None = None, export_root: str | None = None) -> DataFrame:
    """Run the searches, publish hits to their topics and save requested exports.

    Returns the published records.  Exports are written when ``export_root``
    is given (each request's relative export path resolved under it).
    """
    staged = stage_hits(spark, search_posts(spark, tables_dir))
    records = search_records(spark, tables_dir, staged)
    topic_sink.publish(records, bootstrap_servers=bootstrap_servers, landing_dir=landing_dir)
    if export_root is not None:
        write_exports(tables.search_requests(spark, tables_dir), staged, export_root)
    return records


def kafka_sink(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Publish the search records to their topics, then read the topic records back."""
    landing_dir = landing_dir or scratch_path(spark, "topic-landing")
    records = search_records(spark, tables_dir)
    topic_sink.publish(records, landing_dir=landing_dir)
    return spark.read.schema("topic string, key binary, value binary").parquet(landing_dir)


def export_target(export_root: str, export_path: str) -> str:
    """Where an export goes: absolute paths as given, relative ones under ``export_root``."""
    if "://" in export_path or export_path.startswith("/"):
        return export_path
    return f"{export_root.rstrip('/')}/{export_path}"


def stage_hits(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """Run the search once: write its posts (with topic and export path) under the checkpoint root.

    Publishing and every export then read this table instead of scanning the
    archive again; exports read only their own partition.  Hits of a request
    with neither a topic nor an export path go nowhere, so they are left out.
    """
    staging = scratch_path(spark, "search-hits")
    wanted = posts.where(F.col("topic").isNotNull() | (F.col("export_path") != ""))
    keyed = wanted.withColumn("export_key", F.coalesce(F.col("export_path"), F.lit("")))
    keyed.write.partitionBy("export_key").parquet(staging)
    return spark.read.schema(keyed.schema).parquet(staging)


def write_exports(requests: DataFrame, staged: DataFrame, export_root: str) -> list[tuple[str, str]]:
    """Save each request's hits as JSON Lines at its export path, replacing earlier content.

    ``staged`` is the output of :func:`stage_hits`.  A request that matches
    nothing gets an empty export.  Export paths come from the requests, a small
    settings table, so listing them on the driver is bounded; each export is
    one write of its own staged partition.
    """
    with_path = staged.where(F.col("export_key") != "")
    paths = sorted(r[0] for r in distinct_requests(requests).where(F.col("export_path") != "")
                   .select("export_path").distinct().collect())

    def write_one(p: str) -> tuple[str, str]:
        target = export_target(export_root, p)
        (with_path.where(F.col("export_key") == p).select(*SEARCH_POST_COLUMNS)
         .write.mode("overwrite").option("ignoreNullFields", "false").json(target))
        return p, target

    # The writes are small, independent jobs; Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=EXPORT_WRITERS) as pool:
        return list(pool.map(write_one, paths))


def search_export(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Write the exports of all requests that ask for one, then read them back."""
    export_root = export_root or scratch_path(spark, "exports")
    posts = search_posts(spark, tables_dir)
    written = write_exports(tables.search_requests(spark, tables_dir), stage_hits(spark, posts), export_root)
    reads = [spark.read.schema(POST).json(t).select(F.lit(p).alias("export_path"), *SEARCH_POST_COLUMNS)
             for p, t in written]
    if not reads:
        return posts.select("export_path", *SEARCH_POST_COLUMNS).limit(0)
    out = reads[0]
    for r in reads[1:]:
        out = out.unionByName(r)
    return out


def count_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every distinct search request over the whole archive (0 when none)."""
    return count_matches(tables.search_requests(spark, tables_dir), tables.statuses(spark, tables_dir))


def search_top_n_job(spark: SparkSession, tables_dir: str, term: str | None = None, lang: str = "fr") -> DataFrame:
    """The newest 100 hits of a term, then the French ones; the term defaults to the first tracked keyword."""
    term = term if term is not None else next(k for k in tracked_keywords(spark, tables_dir) if k != "")
    return search_top_n(tables.statuses(spark, tables_dir), term, lang)


def run_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request's clock as the search path's event date."""
    return tables.search_requests(spark, tables_dir).select(
        "request_id", run_timestamp(F.col("requested_at")).alias("event_date"))



# --- reference SQL (DuckDB, tables as views under their names) --------------

#: Distinct requests joined to the statuses they match.
_SEARCH_HITS_CTE = """
r AS (SELECT DISTINCT ON (request_id) request_id, coalesce(lang, 'en') AS slang, terms, requested_at,
             topic, export_path
      FROM search_requests),
hits AS (
  SELECT r.request_id, r.terms, r.requested_at, r.topic, r.export_path, s.*
  FROM r JOIN statuses s
    ON s.lang = r.slang AND s.text IS NOT NULL
   AND len(list_filter(r.terms, lambda t: NOT contains(lower(s.text), lower(t)))) = 0)
"""

#: Search-path post fields of a hit.
_SEARCH_POST_SELECT = """
  request_id, id, "user".screen_name AS "user", text AS sentence,
  coalesce(place.name, 'none') AS country, lang, retweet_count AS retweetCount,
  retweeted AS isRetweet, terms[1] AS keySearch,
  strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(requested_at) % 1000000 = 0 THEN ''
            ELSE '.' || strftime(requested_at AT TIME ZONE 'UTC', '%f') END AS eventDate
"""

KEYWORD_SEARCH_SQL = "WITH " + _SEARCH_HITS_CTE + """
SELECT request_id, id, text, lang, retweet_count, retweeted, "user", place, retweeted_status FROM hits
"""

NORMALIZE_SEARCH_HIT_SQL = "WITH " + _SEARCH_HITS_CTE + "SELECT " + _SEARCH_POST_SELECT + " FROM hits"

COUNT_MATCHES_SQL = "WITH " + _SEARCH_HITS_CTE + """
SELECT ids.request_id, coalesce(h.hits, 0) AS hits
FROM (SELECT DISTINCT request_id FROM search_requests) ids
LEFT JOIN (SELECT request_id, count(*) AS hits FROM hits GROUP BY request_id) h
  ON ids.request_id = h.request_id
"""

RUN_TIMESTAMP_SQL = """
SELECT request_id,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(requested_at) % 1000000 = 0 THEN ''
                 ELSE '.' || strftime(requested_at AT TIME ZONE 'UTC', '%f') END AS event_date
FROM search_requests
"""

SEARCH_TOP_N_SQL = """
WITH cfg AS (SELECT list_filter(string_split(keywords, ','), lambda x: x <> '')[1] AS term
             FROM tracking_config WHERE config_id = 1),
page AS (SELECT s.id, s.text, s.lang FROM statuses s, cfg
         WHERE s.text IS NOT NULL AND contains(lower(s.text), lower(cfg.term))
         ORDER BY s.id DESC, s.received_at DESC LIMIT 100)
SELECT id, text FROM page WHERE lang = 'fr'
"""

SEARCH_EXPORT_SQL = "WITH " + _SEARCH_HITS_CTE + """
SELECT export_path, id, "user".screen_name AS "user", text AS sentence,
  coalesce(place.name, 'none') AS country, lang, retweet_count AS retweetCount,
  retweeted AS isRetweet, terms[1] AS keySearch,
  strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(requested_at) % 1000000 = 0 THEN ''
            ELSE '.' || strftime(requested_at AT TIME ZONE 'UTC', '%f') END AS eventDate
FROM hits WHERE export_path IS NOT NULL
"""

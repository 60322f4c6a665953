"""Streaming jobs run over what has landed, returning what their sinks hold.

The live and topic streams run with their production triggers (5 and 10
seconds) until everything landed is processed, then stop; the other streams
use an ``availableNow`` trigger, which processes what has landed and stops.

Scratch output (sinks and checkpoints) goes to a fresh folder under the
session's checkpoint root unless a location is given.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.functions.fields import ingest_timestamp
from postmood.plans.archive import ARCHIVE_SCORED_CTE as _ARCHIVE_SCORED_CTE
from postmood.plans.archive import archive_sentiment
from postmood.plans.common import archive_clock, sentiment_model, tracked_keywords
from postmood.plans.training import load_or_train_model

from postmood.schemas import ARCHIVED
from postmood.session import scratch_path, shuffle_partitions
from postmood.sinks.erasure import SentimentOutputs, statuses_to_erase
from postmood.sinks.json_batches import read_json_batches
from postmood.sinks.search_index import index_state, read_documents
from postmood.sources.streams import ALL_FILES, DEFAULT_TOPIC, status_stream, topic_stream, topic_values
from postmood.sources import tables
from postmood.streaming.fanout import FanOut, live_version
from postmood.streaming.live import LIVE_TRIGGER, LiveSentimentJob, live_scored
from postmood.streaming.runner import run_to_completion, run_until_idle, with_trigger
from postmood.streaming.stateful import (first_deliveries, hourly_first_sentiment, keyword_totals, open_windows,
                                         windowed_sentiment)
from postmood.streaming.topic import TOPIC_TRIGGER, TopicSentimentJob


_log = logging.getLogger(__name__)


def table_landing(tables_dir: str, name: str) -> str:
    """Where one table lies inside a folder of landed tables, as one file or as a folder of files.

    Given as a pattern, since a stream takes a plain path for a folder.
    """
    return f"{tables.table_path(tables_dir, name)[:-1]}[t]"


def _statuses(spark: SparkSession, tables_dir: str, landing: str | None = None, lenient: bool = False) -> DataFrame:
    if landing is not None:
        return status_stream(spark, landing, lenient=lenient)
    # A table's files are in no order of time, so a watermark may only move on after all of them.
    return status_stream(spark, table_landing(tables_dir, "statuses"), max_files_per_trigger=ALL_FILES, lenient=lenient)


def _run_dir(spark: SparkSession, purpose: str, run_dir: str | None) -> str:
    return run_dir or scratch_path(spark, purpose)


def _sink_to_parquet(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append") -> None:
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    run_to_completion(with_trigger(writer, None).start())


def status_stream_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None, landing: str | None = None) -> DataFrame:
    """Landed statuses read as a stream and collected by a file sink; a field of another type than declared is null."""
    run = _run_dir(spark, "status-stream", run_dir)
    stream = _statuses(spark, tables_dir, landing, lenient=True)
    _sink_to_parquet(stream, f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def kafka_source_job(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                     run_dir: str | None = None) -> DataFrame:
    """Values of one topic's records as UTF-8 strings, key dropped."""
    run = _run_dir(spark, "topic-source", run_dir)
    stream = topic_values(topic_stream(spark, topic, landing=table_landing(tables_dir, "topic_records")))
    _sink_to_parquet(stream, f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def stream_model(spark: SparkSession, tables_dir: str, model_path: str | None):
    """The model a stream scores with, ready before the stream starts.

    With ``model_path`` the saved model is loaded, or trained and saved there
    first when the path is absent; otherwise the corpus model of the session.
    """
    if model_path is None:
        return sentiment_model(spark, tables_dir)
    return load_or_train_model(spark, tables_dir, model_path)


def run_live(spark: SparkSession, tables_dir: str, run_dir: str, landing: str | None = None,
             model_path: str | None = None, once_per_status: bool = False,
             trigger: str | None = LIVE_TRIGGER) -> FanOut:
    """Run the live sentiment stream over what has landed; returns its sink locations.

    Without a ``trigger`` interval the micro-batches follow each other at once.
    """
    fan_out = FanOut(json_root=f"{run_dir}/json", index_root=f"{run_dir}/index")
    job = LiveSentimentJob(model=stream_model(spark, tables_dir, model_path),
                           keywords=tracked_keywords(spark, tables_dir),
                           fan_out=fan_out, checkpoint=f"{run_dir}/checkpoint", once_per_status=once_per_status)
    query = job.start(_statuses(spark, tables_dir, landing), trigger=trigger)
    run_until_idle(query) if trigger else run_to_completion(query)
    return fan_out


def live_sentiment(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """All rows the live stream delivered to its JSON batch directories."""
    fan_out = run_live(spark, tables_dir, _run_dir(spark, "live-sentiment", run_dir))
    return read_json_batches(spark, fan_out.json_root)


def first_delivery_sentiment(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The live stream with each status scored once, at its first usable delivery, so that repeats don't count."""
    fan_out = run_live(spark, tables_dir, _run_dir(spark, "first-delivery", run_dir), once_per_status=True)
    return read_json_batches(spark, fan_out.json_root)


def run_erasure(spark: SparkSession, tables_dir: str, run_dir: str,
                user_ids: Sequence[int] | None = None) -> tuple[SentimentOutputs, dict[str, int]]:
    """Write the archive table and a live run's outputs, then erase authors from them.

    By default the author with most distinct statuses goes (the smallest id on ties).
    Returns where the outputs lie and how many rows each lost.
    """
    statuses = tables.statuses(spark, tables_dir)
    if user_ids is None:
        posts = statuses.where("user.id is not null").groupBy(F.col("user.id").alias("author")).agg(F.countDistinct("id").alias("n"))
        user_ids = [r["author"] for r in posts.orderBy(F.desc("n"), "author").limit(1).collect()]
    archive_sentiment(spark, tables_dir, f"{run_dir}/archive")
    fan_out = run_live(spark, tables_dir, run_dir, trigger=None)
    outputs = SentimentOutputs(f"{run_dir}/archive", fan_out.json_root, fan_out.index_root)
    return outputs, outputs.erase(spark, statuses_to_erase(statuses, user_ids))


def erase_authors(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                  user_ids: Sequence[int] | None = None) -> DataFrame:
    """The archive's scored table after every trace of the given authors was erased from all outputs."""
    outputs, lost = run_erasure(spark, tables_dir, _run_dir(spark, "erasure", run_dir), user_ids)
    _log.warning("rows erased by output: %s", lost)
    return spark.read.schema(ARCHIVED).parquet(outputs.archive)


def json_batch_sink(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows read back from every JSON batch directory of a live run."""
    return live_sentiment(spark, tables_dir, run_dir)


def search_index_sink(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Index documents (id, index, JSON source) produced by a live run."""
    fan_out = run_live(spark, tables_dir, _run_dir(spark, "live-index", run_dir))
    return read_documents(spark, fan_out.index_root).select("doc_id", "index", "source")


def live_index_state(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Final index contents after a live run: the latest document per status id."""
    fan_out = run_live(spark, tables_dir, _run_dir(spark, "live-index", run_dir))
    return index_state(read_documents(spark, fan_out.index_root))


def score_and_fan_out(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      batch_id: int = 0) -> DataFrame:
    """Deliver the live posts of the whole archive as one batch; return the JSON rows written."""
    run = _run_dir(spark, "fan-out", run_dir)
    statuses = tables.statuses(spark, tables_dir)
    scored = live_scored(statuses, tracked_keywords(spark, tables_dir), sentiment_model(spark, tables_dir))
    # One clock for the batch: the archive's latest landing time.
    clock = archive_clock(tables.statuses(spark, tables_dir))
    scored = scored.withColumn("eventDate", ingest_timestamp(clock))
    fan_out = FanOut(json_root=f"{run}/json", index_root=f"{run}/index")
    fan_out.deliver(scored, batch_id, version=live_version())
    return read_json_batches(spark, fan_out.json_root)


def run_topic(spark: SparkSession, tables_dir: str, run_dir: str, topic: str = DEFAULT_TOPIC,
              landing: str | None = None, model_path: str | None = None) -> FanOut:
    """Run the topic sentiment stream over the landed records; returns its sink locations."""
    fan_out = FanOut(json_root=f"{run_dir}/json", index_root=f"{run_dir}/index",
                     quarantine_root=f"{run_dir}/quarantine")
    job = TopicSentimentJob(model=stream_model(spark, tables_dir, model_path), fan_out=fan_out,
                            checkpoint=f"{run_dir}/checkpoint", topic=topic)
    landing = landing or table_landing(tables_dir, "topic_records")
    run_until_idle(job.start(spark, landing=landing, trigger=TOPIC_TRIGGER))
    return fan_out


def topic_sentiment(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """All rows the topic stream delivered to its JSON batch directories."""
    fan_out = run_topic(spark, tables_dir, _run_dir(spark, "topic-sentiment", run_dir))
    return read_json_batches(spark, fan_out.json_root)


def windowed_sentiment_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              include_open: bool = True) -> DataFrame:
    """Hourly posts and positives per keyword by posting time, each window emitted once.

    The stream appends a window when the watermark passes its end.  Once the
    landed input is exhausted the last windows are still open; with
    ``include_open`` they are read from the checkpointed state and added, which
    gives the table as it reads after the watermark has passed every window.
    """
    run = _run_dir(spark, "windowed", run_dir)
    stream = _statuses(spark, tables_dir)
    scored = live_scored(stream, tracked_keywords(spark, tables_dir), sentiment_model(spark, tables_dir))
    windows = windowed_sentiment(scored)
    _sink_to_parquet(windows, f"{run}/out", f"{run}/checkpoint")
    emitted = spark.read.schema(windows.schema).parquet(f"{run}/out")
    if not include_open:
        return emitted
    return emitted.unionByName(open_windows(spark, f"{run}/checkpoint"))


@dataclass
class HourlySentimentJob:
    """Hourly sentiment of first deliveries that may land up to ``lateness`` behind the newest post.

    Repeats are dropped before the hours are counted, under one watermark on
    ``created_at``: what is older than the newest post by ``lateness`` is left
    out, and neither ids nor hours are remembered for longer than it takes to
    decide that.  ``run_dir`` holds the emitted hours and the checkpoint.

    Every micro-batch reads and commits each partition of this state, however few
    rows it has.  So there are ``state_partitions`` of them, by default one for
    each core, fixed when the checkpoint is made.
    """
    model: PipelineModel
    keywords: Sequence[str]
    run_dir: str
    lateness: str = "48 hours"
    state_partitions: int | None = None

    def start(self, statuses: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start on a stream of statuses; without a trigger interval it stops after what has landed."""
        posts = live_scored(statuses, self.keywords, self.model,
                            once=lambda p: first_deliveries(p, self.lateness, event_time="created_at"))
        writer = (hourly_first_sentiment(posts).writeStream.format("parquet")
                  .option("path", f"{self.run_dir}/out").option("checkpointLocation", f"{self.run_dir}/checkpoint"))
        spark = statuses.sparkSession
        with shuffle_partitions(spark, self.state_partitions or spark.sparkContext.defaultParallelism):
            return with_trigger(writer, trigger).start()

    def table(self, spark: SparkSession) -> DataFrame:
        """All hours so far, those still open included; read it while the stream is stopped."""
        still_open = open_windows(spark, f"{self.run_dir}/checkpoint", ("posts", "positives", "late_posts"))
        return spark.read.schema(still_open.schema).parquet(f"{self.run_dir}/out").unionByName(still_open)


def keyword_counts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running totals per keyword; the table after the last micro-batch."""
    run = _run_dir(spark, "keyword-counts", run_dir)
    stream = _statuses(spark, tables_dir)
    scored = live_scored(stream, tracked_keywords(spark, tables_dir), sentiment_model(spark, tables_dir))
    out = f"{run}/out"

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    totals = keyword_totals(scored)
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{run}/checkpoint").foreachBatch(replace_table))
    run_to_completion(with_trigger(writer, None).start())
    return spark.read.schema(totals.schema).parquet(out)


def streaming_dedupe_statuses(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """First delivery of each status id from the landed stream."""
    run = _run_dir(spark, "dedupe", run_dir)
    stream = _statuses(spark, tables_dir)
    _sink_to_parquet(first_deliveries(stream), f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{run}/out")




# --- reference SQL (DuckDB, tables as views under their names) --------------

STATUS_STREAM_SQL = """
SELECT id, created_at, received_at, text, lang, retweet_count, retweeted, "user", place, retweeted_status
FROM statuses
"""

SCORE_AND_FAN_OUT_SQL = _ARCHIVE_SCORED_CTE + """
SELECT id, lang, retweetCount, isRetweet, eventDate, proba, predict, keySearch, country FROM scored
"""

KEYWORD_COUNTS_STREAM_SQL = _ARCHIVE_SCORED_CTE + """
SELECT keySearch AS key_search, count(*) AS posts, count(*) FILTER (WHERE predict = 1.0) AS positives,
       avg(proba) AS mean_proba
FROM scored GROUP BY keySearch
"""

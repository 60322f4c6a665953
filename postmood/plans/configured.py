"""The two sentiment streams run by tracking settings.

A setting names the keywords of the live stream, and the topic of the topic stream
if that is switched on.  Each stream of each setting has its own sinks and
checkpoint, so settings can run side by side and restart on their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.operators.classifier import load_model, save_model
from postmood.plans.common import sentiment_model, tracked_keywords
from postmood.plans.streams import table_landing
from postmood.schemas import SCORED_COLUMNS
from postmood.session import path_exists, scratch_path
from postmood.sinks.json_batches import read_json_batches
from postmood.sources import tables
from postmood.sources.streams import status_stream
from postmood.streaming.fanout import FanOut
from postmood.streaming.live import LiveSentimentJob
from postmood.streaming.runner import run_to_completion
from postmood.streaming.topic import TopicSentimentJob

STREAMS = ("live", "topic")


def configured_topic(spark: SparkSession, tables_dir: str, config_id: int) -> str:
    """The topic of a setting; an error if it has none or hasn't switched it on (unset means off)."""
    row = tables.tracking_config(spark, tables_dir).where(F.col("config_id") == config_id).first()
    if row is None:
        raise ValueError(f"no tracking setting with config_id {config_id}")
    if not row["use_topic"] or row["topic"] is None:
        raise ValueError(f"tracking setting {config_id} has no topic switched on")
    return row["topic"]


def model_path(output: str) -> str:
    """Where the streams below ``output`` keep the model that they share."""
    return f"{output.rstrip('/')}/model"


def saved_model(spark: SparkSession, tables_dir: str, path: str) -> PipelineModel:
    """The model saved at ``path``, after fitting one on the whole corpus there if none was."""
    if not path_exists(spark, path):
        save_model(sentiment_model(spark, tables_dir), path)
    return load_model(path)


@dataclass
class ConfiguredStream:
    """One stream of one setting, with its folder below ``output``.

    ``landing`` is where statuses or topic records land as files, by default the
    table in ``tables_dir``; the topic stream can read ``brokers`` instead, and take another
    ``topic`` than the setting's.  ``index_resource`` also sends each batch to the search index.
    A ``lenient`` live stream reads fields of another type than declared as null instead of failing.
    """

    stream: str
    config_id: int
    tables_dir: str
    output: str
    landing: str | None = None
    brokers: str | None = None
    topic: str | None = None
    index_resource: str | None = None
    index_options: dict[str, str] = field(default_factory=dict)
    lenient: bool = False

    @property
    def folder(self) -> str:
        return f"{self.output.rstrip('/')}/{self.stream}/config_id={self.config_id}"

    def start(self, spark: SparkSession, trigger: str | None, model: PipelineModel | None = None) -> StreamingQuery:
        """Start the stream, or go on where it last stopped.

        It scores with ``model``, by default the one saved below ``output``.
        An unknown stream or setting, or a topic that is off, is an error before anything is started or written.
        """
        if self.stream not in STREAMS:
            raise ValueError(f"unknown stream {self.stream!r}; choose one of {', '.join(STREAMS)}")
        keywords = tracked_keywords(spark, self.tables_dir, self.config_id)
        topic = self.stream == "topic" and (self.topic or configured_topic(spark, self.tables_dir, self.config_id))
        fan_out = FanOut(json_root=f"{self.folder}/json", index_root=f"{self.folder}/index",
                         quarantine_root=f"{self.folder}/quarantine", index_resource=self.index_resource,
                         index_options=self.index_options)
        model = model or saved_model(spark, self.tables_dir, model_path(self.output))
        landing = self.landing or table_landing(self.tables_dir, "topic_records" if topic else "statuses")
        if topic:
            job = TopicSentimentJob(model, fan_out, f"{self.folder}/checkpoint", topic)
            return job.start(spark, self.brokers, landing, trigger=trigger)
        return LiveSentimentJob(model, keywords, fan_out, f"{self.folder}/checkpoint").start(
            status_stream(spark, landing, lenient=self.lenient), trigger)

    def delivered(self, spark: SparkSession) -> DataFrame:
        """All rows delivered so far."""
        return read_json_batches(spark, f"{self.folder}/json").select(
            F.lit(self.config_id).cast("long").alias("config_id"), F.lit(self.stream).alias("stream"), *SCORED_COLUMNS)


def configured_streams(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """What both streams deliver under every setting from all that has landed.

    The streams run side by side.  A setting whose topic is off or missing has no topic stream.
    """
    output = output or scratch_path(spark, "configured")
    settings = tables.tracking_config(spark, tables_dir).collect()
    streams = [ConfiguredStream("live", s["config_id"], tables_dir, output) for s in settings]
    streams += [ConfiguredStream("topic", s["config_id"], tables_dir, output) for s in settings
                if s["use_topic"] and s["topic"] is not None]
    model = saved_model(spark, tables_dir, model_path(output))
    for query in [s.start(spark, None, model) for s in streams]:
        run_to_completion(query)
    return reduce(DataFrame.unionByName, [s.delivered(spark) for s in streams])

"""The live stream with keywords that change while it runs.

Each status is matched against the keywords in force when it landed.  The
schedule is read anew in every micro-batch, so a change takes effect without a restart,
also for statuses that are read late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.functions.keywords import keyword_array
from postmood.schemas import SCORED, SCORED_COLUMNS
from postmood.sinks.json_batches import read_json_batches
from postmood.streaming.fanout import FanOut, live_version
from postmood.streaming.live import LIVE_TRIGGER, live_scored
from postmood.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class Setting:
    """Keywords that apply from a time on, until the next setting does; None is the beginning."""

    config_id: int
    keywords: tuple[str, ...]
    since: datetime | None = None


def in_force(settings: Sequence[Setting], value: Callable[[Setting], Column]) -> Column:
    """For each status the ``value`` of the setting in force when it landed; null if there was none."""
    values = []
    for setting, following in zip(settings, [*settings[1:], None]):
        landed = F.lit(True)
        if setting.since is not None:
            landed = landed & (F.col("received_at") >= F.lit(setting.since))
        if following is not None:
            landed = landed & (F.col("received_at") < F.lit(following.since))
        values.append(F.when(landed, value(setting)))
    return F.coalesce(*values)


@dataclass
class ScheduledSentimentJob:
    """``schedule`` returns the settings in order of their times; ``folder`` gets sinks for each of them, and the checkpoint."""

    model: PipelineModel
    schedule: Callable[[], Sequence[Setting]]
    folder: str

    def _sinks(self, config_id: int) -> FanOut:
        root = f"{self.folder}/config_id={config_id}"
        return FanOut(json_root=f"{root}/json", index_root=f"{root}/index")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Score the batch in one pass, each status with its own keywords, then deliver what each setting got."""
        settings = list(self.schedule())
        if not settings:
            return
        scored = live_scored(batch, in_force(settings, lambda s: keyword_array(s.keywords)), self.model)
        scored = scored.withColumn("config_id", in_force(settings, lambda s: F.lit(s.config_id))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for row in scored.select("config_id").distinct().collect():
                mine = scored.where(F.col("config_id") == row["config_id"])
                self._sinks(row["config_id"]).write(mine, batch_id, live_version())
        finally:
            scored.unpersist()

    def start(self, statuses: DataFrame, trigger: str | None = LIVE_TRIGGER) -> StreamingQuery:
        return start_foreach_batch(statuses, self.handle, f"{self.folder}/checkpoint", trigger)

    def delivered(self, spark: SparkSession) -> DataFrame:
        """All rows delivered so far, with the setting that each was matched against."""
        rows = spark.createDataFrame([], SCORED).select(F.lit(0).cast("long").alias("config_id"), *SCORED_COLUMNS)
        for config_id in sorted({s.config_id for s in self.schedule()}):
            found = read_json_batches(spark, self._sinks(config_id).json_root)
            rows = rows.unionByName(found.select(F.lit(config_id).cast("long").alias("config_id"), *SCORED_COLUMNS))
        return rows

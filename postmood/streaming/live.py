"""The flagship stream: landed statuses -> usable English keyword posts -> scores -> sinks.

Per micro-batch: statuses are filtered (usable, English, mentioning a tracked
keyword), flattened by the live rules with the batch's processing time as
``eventDate``, scored by the sentiment model (loaded once before the stream
starts) and delivered to a JSON directory per batch and to the search index.
Progress is checkpointed, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from postmood.operators.classifier import score
from postmood.operators.posts import LIVE_LANGUAGE, filter_language, normalize_status
from postmood.schemas import SCORED_COLUMNS
from postmood.streaming.fanout import FanOut, live_version
from postmood.streaming.runner import start_foreach_batch
from postmood.streaming.stateful import first_deliveries

#: Micro-batch interval of the live stream.
LIVE_TRIGGER = "5 seconds"


def live_scored(statuses: DataFrame, keywords: Sequence[str] | Column, model: PipelineModel,
                lang: str = LIVE_LANGUAGE, once: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Scored live rows (Scored columns plus ``received_at`` and ``created_at``).

    ``eventDate`` is ``current_timestamp()``, which Spark fixes once per query
    execution: one value per micro-batch on a stream.  ``once`` drops repeated
    deliveries of usable posts before they are scored (see
    :func:`postmood.streaming.stateful.first_deliveries`).  ``keywords`` may be a
    column that holds the list for each row.
    """
    posts = normalize_status(filter_language(statuses, lang), keywords, clock=None,
                             keep=["received_at", "created_at"])
    return score(model, once(posts) if once else posts).select(*SCORED_COLUMNS, "received_at", "created_at")


@dataclass
class LiveSentimentJob:
    """The live stream with its settings.

    With ``once_per_status`` each status is scored and delivered at its first
    usable delivery only, remembered for 24 hours across restarts.  A checkpoint
    belongs to one choice: start a new one when changing it.
    """
    model: PipelineModel
    keywords: Sequence[str]
    fan_out: FanOut
    checkpoint: str
    lang: str = LIVE_LANGUAGE
    once_per_status: bool = False

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.fan_out.deliver(batch, batch_id, version=live_version())

    def start(self, statuses: DataFrame, trigger: str | None = LIVE_TRIGGER) -> StreamingQuery:
        """Start on a streaming DataFrame of statuses (see :func:`status_stream`)."""
        scored = live_scored(statuses, self.keywords, self.model, self.lang,
                             once=first_deliveries if self.once_per_status else None)
        return start_foreach_batch(scored, self.handle, self.checkpoint, trigger)

"""Starting and finishing streaming queries.

Production runs use a processing-time trigger; a run over what has already
landed uses ``availableNow``, which processes every pending file or offset in
bounded micro-batches and stops.  Progress is always checkpointed.
"""

from __future__ import annotations

import signal
import threading
import time
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger=None`` processes what is available and stops; else a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: str | None, name: str | None = None,
                        output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_until_idle(query: StreamingQuery) -> None:
    """Let a running query process everything that has landed, then stop it.

    Keeps the query's own trigger interval; each micro-batch is committed to
    the checkpoint before this returns.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_until_stopped(query: StreamingQuery, patience_seconds: float = 600) -> None:
    """Keep a query running until SIGTERM or Ctrl-C; then let its micro-batch finish and stop it.

    A micro-batch that takes longer than ``patience_seconds`` is given up; the next start repeats it.
    """
    asked = threading.Event()
    before = {s: signal.signal(s, lambda *_: asked.set()) for s in (signal.SIGTERM, signal.SIGINT)}
    try:
        while query.isActive and not asked.is_set():
            asked.wait(0.5)
        until = time.monotonic() + patience_seconds
        while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
            time.sleep(0.05)
        query.stop()
    finally:
        for s, handler in before.items():
            signal.signal(s, handler)
    if not asked.is_set():
        run_to_completion(query)


class OverdueRows(StreamingQueryListener):
    """Counts the rows that streams left out because the watermark had passed them.

    Add it to the session before a stream starts: ``spark.streams.addListener(overdue)``.
    """

    def __init__(self):
        self._rows = Counter()
        self._ended = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._rows[str(event.progress.runId)] += sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, timeout_seconds: float = 60) -> int:
        """Rows that a stopped query left out; waits until its last progress report has come."""
        if not self._ended[str(query.runId)].wait(timeout_seconds):
            raise TimeoutError(f"no end reported for streaming query {query.runId}")
        return self._rows[str(query.runId)]

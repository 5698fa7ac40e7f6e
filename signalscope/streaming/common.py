"""Running a stream of micro-batches through an idempotent batch handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``handler`` with a checkpoint.

    ``foreachBatch`` is at-least-once: a batch may be handed over again after a
    failure, so every handler in this package is idempotent (it merges by key).
    With ``available_now`` the query processes what has arrived and stops; otherwise
    it runs on ``processing_time`` until stopped.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now, then return."""
    query = start_batches(stream, handler, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Running streaming queries until all is read, or on and on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Takes a batch's rows and its id.
Store = Callable[[DataFrame, int], None]


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. ``available_now`` drains what the
    source holds (in as many micro-batches as its rate cap allows) and stops;
    otherwise the query runs on a processing-time ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_until_read(writer: DataStreamWriter, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Without an ``interval``, process everything available and return the ended query
    (errors are raised); otherwise return the query that runs on."""
    query = start(writer, checkpoint, available_now=interval is None, interval=interval)
    if interval is None:
        query.awaitTermination()
    return query


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then return; errors are raised."""
    run_until_read(writer, checkpoint)


def for_each_batch(stream: DataFrame, handler, mode: str = "append") -> DataStreamWriter:
    """A writer that hands every micro-batch and its id to ``handler``."""
    return stream.writeStream.outputMode(mode).foreachBatch(handler)

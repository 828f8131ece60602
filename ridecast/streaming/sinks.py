"""Streaming sinks that write to a warehouse.

Streaming jobs return an unstarted writer so that the caller can choose the trigger. Checkpoints are
stored in the warehouse, so restarting a job against the same warehouse resumes it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ridecast.session import materialized
from ridecast.sources.warehouse import Transform, TableSpec, Warehouse

BATCHES_BETWEEN_TIDYING = 32


def batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    tidy: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Pass each micro-batch to ``write_batch`` with a load key that is stable across retries.

    ``tidy`` is called every ``BATCHES_BETWEEN_TIDYING`` batches to compact the small files they appended.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"stream-{batch_id}")
        if tidy and (batch_id + 1) % BATCHES_BETWEEN_TIDYING == 0:
            tidy()

    checkpoint_dir = warehouse.folder / "_checkpoints" / name
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_dir.path
    ).foreachBatch(process_batch)


def summary_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    combine: Transform,
    summarize: Transform | None = None,
) -> DataStreamWriter:
    """Incrementally update a summary table: ``summarize`` each batch, then ``combine`` it with the existing rows.

    If ``summarize`` is omitted, ``combine`` is also used to aggregate the batch.
    """
    table, summarize = warehouse.table(spec), summarize or combine

    def write_batch(batch: DataFrame, load_key: str) -> None:
        with materialized(summarize(batch)) as summary:
            table.merge(summary, combine, change_id=load_key)

    return batch_writer(stream, warehouse, spec.name, write_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Streaming file sources for the raw feeds."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridecast.schemas import FEEDS, to_ddl
from ridecast.sources.feeds import Feeds
from ridecast.sources.files import Folder

REPLAY_BATCHES = 3

# Minimum on-disk input size that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 512 * 1024


def read_feed_stream(
    spark: SparkSession, feed: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files as they arrive in ``path``, using the feed's declared schema."""
    reader = spark.readStream.schema(to_ddl(FEEDS[feed]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_feed(
    feeds: Feeds,
    feed: str,
    replay_root: Folder,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay ``columns`` of a stored feed as a stream of about ``num_batches`` micro-batches, for backfills.

    A directory is streamed in place, however few files it has, so new files are always picked up. A single file
    cannot be streamed directly, so it is split once into files under ``replay_root`` and must not change afterwards.
    """
    source = Folder(feeds.spark, feeds.path(feed))
    replay_dir = replay_root / feed
    if source.is_file() or replay_dir.exists():
        _split_feed_into_files(feeds, feed, columns, replay_dir, num_batches)
        source = replay_dir
    num_files = len(
        feeds.spark.read.schema(to_ddl(FEEDS[feed])).parquet(source.path).inputFiles()
    )
    return read_feed_stream(
        feeds.spark, feed, source.path, math.ceil(num_files / num_batches)
    ).select(*columns)


def _split_feed_into_files(
    feeds: Feeds,
    feed: str,
    columns: Sequence[str],
    replay_dir: Folder,
    num_batches: int,
) -> None:
    version_marker = f"_OF_{Folder(feeds.spark, feeds.path(feed)).version()}"
    if not replay_dir.exists():
        staging_dir = Folder(feeds.spark, f"{replay_dir.path}-{uuid.uuid4().hex}")
        df = feeds[feed].select(*columns)
        df.write.option(
            "maxRecordsPerFile", _rows_per_file(feeds, feed, num_batches)
        ).parquet(staging_dir.path)
        staging_dir.touch(version_marker)
        staging_dir.move_to(replay_dir)
    elif not (replay_dir / version_marker).exists():
        raise ValueError(
            f"{feeds.path(feed)} has changed since it was streamed. A feed that grows must be a folder."
        )


def _rows_per_file(feeds: Feeds, feed: str, num_batches: int) -> int:
    """Return the row limit that yields one file per batch, or up to one per core for batches worth parallelizing."""
    tasks_by_size = math.ceil(feeds.size(feed) / num_batches / _MIN_BYTES_PER_TASK)
    files_per_batch = max(
        min(tasks_by_size, feeds.spark.sparkContext.defaultParallelism), 1
    )
    return math.ceil(feeds[feed].count() / num_batches / files_per_batch)

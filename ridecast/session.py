"""Spark session setup, shared scratch storage and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridecast.sources.files import Folder

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. They affect performance only, never results."""
    builder = SparkSession.builder.appName("ridecast").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Folder(spark, _get_checkpoint_root(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridecast-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared scratch storage, and return a DataFrame that reads them back.

    The copy survives executor loss. Unlike a checkpoint, it also has accurate size statistics, so
    Spark chooses a broadcast join based on its actual size.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy on exit so that files don't accumulate across streaming batches."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.discard()


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all, then raise the first error or return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

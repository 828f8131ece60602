"""Reader for the raw feeds, each stored as a Parquet file or folder named ``<feed>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridecast.schemas import FEEDS, to_ddl
from ridecast.sources.files import Folder

# A task reads whole row groups of about 128 MB, so with less than this per core most cores would stay idle.
_MIN_BYTES_PER_CORE = 32 * 2**20


@dataclass(frozen=True)
class Feeds:
    """Reads feeds from a folder by name, e.g. ``feeds["trip_records"]``."""

    spark: SparkSession
    folder: str

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.parquet"

    def __contains__(self, feed: str) -> bool:
        return Folder(self.spark, self.path(feed)).exists()

    def size(self, feed: str) -> int:
        """Return the feed's stored size in bytes."""
        return Folder(self.spark, self.path(feed)).size()

    def __getitem__(self, feed: str) -> DataFrame:
        """Read the feed with its declared schema. Columns missing from older files are read as null."""
        return self.spark.read.schema(to_ddl(FEEDS[feed])).parquet(self.path(feed))

    def as_filed(self, feed: str) -> DataFrame:
        """Read the feed with the schema inferred from its files, so that referencing a missing column fails."""
        return self.spark.read.parquet(self.path(feed))

    def for_parsing(self, feed: str) -> DataFrame:
        """Read a raw text feed, repartitioning it across all cores if it is too small for one input split per core.

        Raw text compresses well and is slow to parse, so even a few row groups can take minutes to process.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = self.size(feed) < num_cores * _MIN_BYTES_PER_CORE
        return self[feed].repartition(num_cores) if is_small else self[feed]

    def named(self, *feeds: str) -> dict[str, DataFrame]:
        return {feed: self[feed] for feed in feeds}

    def with_row_key(self, feed: str) -> DataFrame:
        """Read the feed with a ``row_key`` (source file and row index) that distinguishes duplicate rows."""
        relative_path_sql = (
            f"substring_index(_metadata.file_path, '/{feed}.parquet/', -1)"
        )
        file_sql = (
            "''" if Folder(self.spark, self.path(feed)).is_file() else relative_path_sql
        )
        return self[feed].selectExpr(
            "*", f"struct({file_sql} AS file, _metadata.row_index) AS row_key"
        )

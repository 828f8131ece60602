"""Read and write CSV with headers. Values round-trip unchanged, except that NaN and empty strings become null."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ridecast.schemas import Columns, to_ddl
from ridecast.sources.files import Folder, escape_glob
from ridecast.sources.warehouse import create_empty_df

# Quoted fields may contain newlines, so files are not splittable. This keeps each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Output format by column type. Casting timestamp_ntz to string writes fractional seconds only when they are nonzero.
_FORMAT_EXPRS_BY_TYPE = {
    "timestamp_ntz": "string({})",
    "string": "nullif({}, '')",
    "double": "nanvl({}, NULL)",
    "float": "nanvl({}, NULL)",
}


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write ``df`` as one CSV dataset, overwriting any existing data."""
    _build_csv_writer(df).csv(folder.path)


def write_csv_slices(
    df: DataFrame,
    folder: Folder,
    partition_by: str,
    always_overwrite: Collection[str] = (),
) -> None:
    """Write CSV partitioned by ``partition_by``, overwriting the partitions in ``df`` and preserving the others.

    Partitions listed in ``always_overwrite`` are overwritten even if ``df`` has no rows for them.
    """
    existing_partitions = {
        name.removeprefix(f"{partition_by}=") for name in folder.names()
    } & set(always_overwrite)
    if existing_partitions:
        incoming_partitions = {
            value
            for (value,) in df.selectExpr(f"string(`{partition_by}`)")
            .distinct()
            .collect()
        }
        for value in existing_partitions - incoming_partitions:
            write_csv(
                df.drop(partition_by).limit(0), folder / f"{partition_by}={value}"
            )
    _build_csv_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).csv(folder.path)


@contextmanager
def unsorted_slices(spark: SparkSession, open_files: int = 256) -> Iterator[None]:
    """Temporarily enable concurrent writers, so a task keeps a file open per output partition instead of sorting.

    A task that writes more than ``open_files`` partitions falls back to sorting its remaining rows.
    """
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, open_files)
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_value)


def read_csv(folder: Folder, columns: Columns) -> DataFrame:
    """Read a CSV dataset by column position, ignoring header names. Fails on values that don't match the schema.

    For a partitioned dataset, ``columns`` must end with the partition column. A missing folder yields no rows.
    """
    if not folder.exists():
        return create_empty_df(folder.spark, columns)
    reader = folder.spark.read.schema(to_ddl(columns)).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(escape_glob(folder.path)).select(*columns)


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    format_exprs = (
        _FORMAT_EXPRS_BY_TYPE.get(data_type, "{}").format(f"`{name}`") + f" AS `{name}`"
        for name, data_type in df.dtypes
    )
    return (
        df.selectExpr(*format_exprs)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    )

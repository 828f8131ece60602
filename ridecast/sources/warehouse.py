"""Parquet tables stored under one directory and registered in one database of the session catalog.

Each table supports a single writer at a time. All write operations except ``append`` are idempotent,
so they are safe to retry after a failure.
"""

from __future__ import annotations

import atexit
import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from ridecast.schemas import Columns, to_ddl
from ridecast.session import create_scratch_folder
from ridecast.sources.files import Folder

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]
Transform = Callable[[DataFrame], DataFrame]

# Success marker in the table directory. An overwrite clears the directory first, so an interrupted one leaves none.
_OVERWRITE_FINISHED_MARKER = "_OVERWRITE_FINISHED"

# Files below this size are candidates for compaction.
SMALL_FILE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TableSpec:
    """The declared schema and layout of a table.

    Partition values must not be null. Writes may omit the ``optional`` columns, which default to null.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


class Warehouse:
    """A directory of tables that persist when it is reopened, including in a new session."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.database = (
            database
            or f"ridecast_{hashlib.sha256(self.folder.path.encode()).hexdigest()[:12]}"
        )
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.folder.uri())}"
        )
        if (
            database
            and Folder(spark, spark.catalog.getDatabase(database).locationUri).uri()
            != self.folder.uri()
        ):
            raise ValueError(
                f"The database {database} already belongs to another folder."
            )

    @staticmethod
    def temporary(spark: SparkSession) -> TemporaryWarehouse:
        return TemporaryWarehouse(spark)

    def section(self, name: str) -> Warehouse:
        """Return a separate warehouse in a subdirectory, to avoid table name collisions with this one."""
        return Warehouse(
            self.spark, (self.folder / name).path, f"{self.database}_{name}"
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has been created, in this session or an earlier one."""
        return (self.folder / spec.name).exists()

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating it with its declared schema if it does not exist."""
        if spec.name not in self._tables:
            self._attach(spec, {})
        return self._tables[spec.name]

    def describe(self, spec: TableSpec, comments: Mapping[str, str]) -> None:
        """Re-register the table with column comments. Its data files are unchanged."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")
        self._attach(spec, comments)

    def recreate(self, spec: TableSpec) -> Table:
        """Drop the table if it exists and recreate it empty."""
        has_files = self.holds(spec)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")
        table = self._register(spec, {})
        if has_files:
            table.overwrite(create_empty_df(self.spark, spec.columns))
        return table

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def next_number(self, sequence: str) -> int:
        """Return the next unallocated value of ``sequence`` without reserving it."""
        return max(map(int, (self.folder / "_sequences" / sequence).names()), default=0)

    def reserve_numbers(self, sequence: str, count: int) -> int:
        """Reserve the next ``count`` values of ``sequence`` and return the first."""
        sequence_dir = self.folder / "_sequences" / sequence
        start = self.next_number(sequence)
        sequence_dir.touch(str(start))
        (sequence_dir / str(start)).move_to(sequence_dir / str(start + count))
        return start

    def _attach(self, spec: TableSpec, comments: Mapping[str, str]) -> None:
        has_files = self.holds(spec)
        self._register(spec, comments)
        if has_files and spec.partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(spec.name))

    def _register(self, spec: TableSpec, comments: Mapping[str, str]) -> Table:
        commented_cols = {
            name: f"{spec.columns[name]} COMMENT {_quote_sql_string(text)}"
            for name, text in comments.items()
        }
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({to_ddl({**spec.columns, **commented_cols})}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string((self.folder / spec.name).create().uri())}"
        )
        self._tables[spec.name] = Table(self, spec)
        return self._tables[spec.name]


class TemporaryWarehouse(Warehouse):
    """An initially empty warehouse in shared scratch space that lasts until it is closed or the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, create_scratch_folder(spark, "warehouse").path)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self.close)

    def section(self, name: str) -> Warehouse:
        return TemporaryWarehouse(self.spark)

    def close(self) -> None:
        """Drop the temporary database so that it is not left behind in a persistent catalog."""
        if self.spark.sparkContext._jsc:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")


class Table:
    """A warehouse table. Writes resolve columns by name."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.qualified(spec.name)
        self._folder = warehouse.folder / spec.name
        self._journal = warehouse.folder / "_journal" / spec.name
        self._pending = self._journal / "pending"

    def read(self) -> DataFrame:
        """Read the current rows. Partitions affected by an interrupted rewrite are read from the journal."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        for marker in self._pending.names():
            partitions, staged_df = self._journaled(marker)
            df = df.filter(f"NOT {self._is_in(partitions)}").unionByName(staged_df)
        return df.select(*self.spec.columns)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        partition_values = df.select(*self.spec.partition_by).distinct()
        return {
            tuple(row)
            for row in partition_values.selectExpr(*self._partition_texts()).collect()
        }

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing or opening any other files."""
        return self.read().filter(self._is_in(partitions))

    def append(self, df: DataFrame) -> None:
        self.finish_interrupted()
        # Randomize the attempt ID: a commit includes all finished tasks with that ID, even those left by a killed run.
        self._insert(
            "INTO",
            df,
            "mapreduce.job.application.attempt.id",
            str(uuid.uuid4().int % 2**31),
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows that are not already in their target partitions. ``df`` is evaluated twice."""
        if affected_partitions := self.partitions_of(df):
            missing_df = self._conformed(df).exceptAll(
                self._conformed(self.read_partitions(affected_partitions))
            )
            self.append(self.gathered(missing_df))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition gets one task (and one file) and a large one is split by runtime size."""
        return df.hint("rebalance", *self.spec.partition_by)

    def overwrite(self, df: DataFrame) -> None:
        self.finish_interrupted()
        self._insert_overwrite(df, "static")
        self._folder.touch(_OVERWRITE_FINISHED_MARKER)

    def is_built(self) -> bool:
        """Return whether the last overwrite completed and the table is non-empty."""
        return (
            self._folder / _OVERWRITE_FINISHED_MARKER
        ).exists() and not self.read().isEmpty()

    def replace_partitions(
        self, df: DataFrame, even_if_empty: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``even_if_empty``.

        ``df`` must not be derived from this table; use ``rewrite_partitions`` in that case.
        """
        self.finish_interrupted()
        self._replace(df, even_if_empty)

    def rewrite_partitions(
        self,
        partitions: set[Partition],
        transform: Transform,
        change_id: str | None = None,
    ) -> None:
        """Overwrite partitions with the result of applying ``transform`` to their rows. This is crash-safe.

        The new rows are staged in a write-ahead journal so that an interrupted overwrite can be completed
        later. ``transform`` must not produce rows outside these partitions. A change with a ``change_id`` is
        applied only once, even if it is resubmitted.
        """
        self.finish_interrupted()
        if not partitions or (
            change_id and (self._journal / "applied" / change_id).exists()
        ):
            return
        attempt_id = uuid.uuid4().hex
        staging_dir = self._journal.make_new(attempt_id)
        self._conformed(transform(self.read_partitions(partitions))).write.parquet(
            (staging_dir / "rows").path
        )
        staging_dir.write_bytes(
            "partitions.json", json.dumps(sorted(partitions)).encode()
        )
        marker = f"{change_id or attempt_id}@{attempt_id}"
        self._pending.touch(marker)
        self._publish(marker)
        staging_dir.discard()

    def merge(
        self, changes: DataFrame, combine: Transform, change_id: str | None = None
    ) -> None:
        """Merge ``changes`` into the table, rewriting only the affected partitions.

        ``combine`` receives the union of the existing rows and the changes, and reduces it to one row per key.
        ``changes`` is evaluated twice, so materialize it if it is expensive to compute.
        """
        self.rewrite_partitions(
            self.partitions_of(changes),
            lambda df: combine(df.unionByName(changes)),
            change_id,
        )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows matching ``condition`` by rewriting the partitions that contain them."""
        is_deleted = condition.eqNullSafe(True)
        self.rewrite_partitions(
            self.partitions_of(self.read().filter(is_deleted)),
            lambda df: df.filter(~is_deleted),
        )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> set[Partition]:
        """Compact partitions that contain small files from multiple writes into a few sorted files.

        The data is unchanged. Returns the compacted partitions, which a second call will skip.
        """
        self.finish_interrupted()
        self.spark.catalog.refreshTable(self.name)
        # Spark names output files part-<task>-<write ID>.
        write_id = (
            r"regexp_extract(_metadata.file_name, '^part-[0-9]+-(.{36})') AS write_id"
        )
        small_files = self.spark.table(self.name).filter(
            f"_metadata.file_size < {small_file_bytes}"
        )
        writes = small_files.selectExpr(*self.spec.partition_by, write_id).distinct()
        fragmented_partitions = self.partitions_of(
            writes.groupBy(*self.spec.partition_by).count().filter("count > 1")
        )
        self.rewrite_partitions(fragmented_partitions, lambda df: df)
        return fragmented_partitions

    def finish_interrupted(self) -> None:
        """Complete any interrupted rewrite that is already staged in the journal. Runs before every write."""
        for marker in self._pending.names():
            self._publish(marker)

    def _replace(self, df: DataFrame, even_if_empty: Collection[Partition]) -> None:
        # Each write generates new file names, so a file that survives it is in a partition that received no rows.
        files_before = self._files_of(even_if_empty)
        self._insert_overwrite(df, "dynamic")
        if files_before and files_before & self._files_of(even_if_empty):
            for partition in self.partitions_of(
                self._stored(even_if_empty)
            ) - self.partitions_of(df):
                self._empty(partition)

    def _stored(self, partitions: Collection[Partition]) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).filter(self._is_in(partitions))

    def _files_of(self, partitions: Collection[Partition]) -> set[str]:
        return set(self._stored(partitions).inputFiles()) if partitions else set()

    def _is_in(self, partitions: Iterable[Partition]) -> str:
        in_list = ", ".join(
            _quote_sql_string("/".join(partition)) for partition in partitions
        )
        return (
            f"concat_ws('/', {', '.join(self._partition_texts())}) IN ({in_list})"
            if in_list
            else "false"
        )

    def _insert_overwrite(self, df: DataFrame, mode: str) -> None:
        self._insert("OVERWRITE", df, "partitionOverwriteMode", mode)

    def _insert(self, insert_mode: str, df: DataFrame, option: str, value: str) -> None:
        # Only SQL supports per-write options; insertInto would read the option from the session config.
        statement = f"INSERT {insert_mode} {self.name} WITH ('{option}' = '{value}') SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=self._laid_out(df))

    def _journaled(self, marker: str) -> tuple[set[Partition], DataFrame]:
        """Read a rewrite's target partitions and staged rows from the journal."""
        staging_dir = self._journal / marker.rsplit("@", 1)[1]
        partitions = set(
            map(tuple, json.loads(staging_dir.read_bytes("partitions.json")))
        )
        return partitions, self.spark.read.schema(to_ddl(self.spec.columns)).parquet(
            (staging_dir / "rows").path
        )

    def _publish(self, marker: str) -> None:
        change_id, _ = marker.rsplit("@", 1)
        partitions, staged_df = self._journaled(marker)
        self._replace(self.gathered(staged_df), partitions)
        (self._pending / marker).move_to(self._journal / "applied" / change_id)

    def _empty(self, partition: Partition) -> None:
        partition_values = dict(zip(self.spec.partition_by, partition))
        partition_spec = ", ".join(
            f"`{name}` = {_quote_sql_string(value)}"
            for name, value in partition_values.items()
        )
        nulls = ", ".join(
            "NULL" for name in self.spec.columns if name not in partition_values
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def _partition_texts(self) -> list[str]:
        return [f"string(`{name}`)" for name in self.spec.partition_by]

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast and reorder columns to match the table schema, with the partition columns last."""
        spec = self.spec
        missing_cols = set(spec.optional) - set(df.columns)
        ordered_cols = [
            *(name for name in spec.columns if name not in spec.partition_by),
            *spec.partition_by,
        ]
        exprs = {
            name: "NULL" if name in missing_cols else f"`{name}`"
            for name in ordered_cols
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {spec.columns[name]}) AS `{name}`"
                for name in ordered_cols
            )
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        spec, conformed = self.spec, self._conformed(df)
        return (
            conformed.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
            if spec.sort_by
            else conformed
        )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

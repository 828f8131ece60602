"""Publish a stored model with its data dictionary, keys and statistics, and register it from its location alone."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from ridecast.model.dictionary import DESCRIPTIONS, FOREIGN_KEYS, PRIMARY_KEYS
from ridecast.model.matching import create_trip_weather_view
from ridecast.model.tables import MODEL_TABLES
from ridecast.operators.frames import union_all
from ridecast.session import run_concurrently
from ridecast.sources.files import Folder
from ridecast.sources.warehouse import Table, TableSpec, Warehouse

_COLUMN = {"table_name": "string", "column_name": "string"}

DATA_DICTIONARY = TableSpec(
    "data_dictionary", {**_COLUMN, "data_type": "string", "description": "string"}
)
DECLARED_KEYS = TableSpec(
    "declared_keys",
    {
        **_COLUMN,
        "kind": "string",
        "referenced_table": "string",
        "referenced_column": "string",
    },
)
COLUMN_STATISTICS = TableSpec(
    "column_statistics",
    {
        **_COLUMN,
        "row_count": "bigint",
        "null_count": "bigint",
        "distinct_count": "bigint",
    },
)

# HyperLogLog sketches with 2 ** 15 buckets have a relative error of about 0.6 percent.
_SKETCH_BITS = 15


def publish(warehouse: Warehouse) -> None:
    """Overwrite the model's data dictionary, declared keys and column statistics, then register its tables and view."""
    dictionary_rows = [
        (spec.name, column, spec.columns[column], description)
        for spec in MODEL_TABLES
        for column, description in DESCRIPTIONS[spec.name].items()
    ]
    key_rows = [
        (table, column, "primary_key", None, None)
        for table, column in PRIMARY_KEYS.items()
    ]
    key_rows += [
        (*child, "foreign_key", parent, PRIMARY_KEYS[parent])
        for child, parent in FOREIGN_KEYS.items()
    ]
    statistics = union_all(
        _compute_column_statistics(warehouse.table(spec)) for spec in MODEL_TABLES
    )
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_rows(warehouse.table(DATA_DICTIONARY), dictionary_rows),
        lambda: _overwrite_rows(warehouse.table(DECLARED_KEYS), key_rows),
        lambda: warehouse.table(COLUMN_STATISTICS).overwrite(statistics),
    )
    _register(warehouse)


def register_published_model(
    spark: SparkSession, location: str, database: str | None = None
) -> Warehouse:
    """Register a published model's tables, with their stored column descriptions, and its view in this session."""
    if not (Folder(spark, location) / COLUMN_STATISTICS.name).exists():
        raise FileNotFoundError(f"No model has been published in {location}")
    warehouse = Warehouse(spark, location, database)
    _register(warehouse)
    return warehouse


def _register(warehouse: Warehouse) -> None:
    for spec in (DECLARED_KEYS, COLUMN_STATISTICS):
        warehouse.table(spec)
    entries = warehouse.table(DATA_DICTIONARY).read().collect()
    for spec in MODEL_TABLES:
        warehouse.describe(
            spec,
            {
                row.column_name: row.description
                for row in entries
                if row.table_name == spec.name
            },
        )
    create_trip_weather_view(warehouse)


def _compute_column_statistics(table: Table) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts for the public columns in one scan."""

    def build_stats_struct(name: str) -> Column:
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        metrics = [count("*"), count_if(isnull(name)), hll_sketch_estimate(sketch)]
        values = [lit(table.spec.name), lit(name), *metrics]
        return struct(
            *(
                value.alias(column)
                for value, column in zip(values, COLUMN_STATISTICS.columns)
            )
        )

    column_stats = array(*map(build_stats_struct, DESCRIPTIONS[table.spec.name]))
    return table.read().agg(column_stats.alias("columns")).select(inline("columns"))


def _overwrite_rows(table: Table, rows: list[tuple]) -> None:
    arrow_table = pa.table(dict(zip(table.spec.columns, map(list, zip(*rows)))))
    table.overwrite(table.spark.createDataFrame(arrow_table).coalesce(1))

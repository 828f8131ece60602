"""Bulk load externally landed CSV objects with strict schema validation.

Fields map to columns by position. A line is loaded only if every field is valid for its column; invalid values
are never coerced to null. Malformed lines go to a quarantine table with their object key and rejection reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from ridecast.functions.csv_fields import split_record, typed_value_sql
from ridecast.model.tables import (
    LOCATION_COLUMNS,
    STAGING_TAXI,
    STAGING_WEATHER,
    TAXI_LOCATIONS,
)
from ridecast.schemas import (
    MAX_FLAG_LENGTH,
    MAX_TEXT_LENGTH,
    TRIP_COLUMNS,
    WEATHER_COLUMNS,
    Columns,
)
from ridecast.session import materialized, run_concurrently
from ridecast.sources.files import Folder
from ridecast.sources.objects import read_lines, drop_headers
from ridecast.sources.warehouse import TableSpec, Warehouse

_QUARANTINE_COLUMNS = {
    "object_key": "string",
    "problem": "string",
    "line_text": "string",
}


@dataclass(frozen=True)
class LoadTarget:
    """A target table, the key prefix of its source objects, and the field types to validate against."""

    table: TableSpec
    prefix: str
    fields: Columns

    def holds(self, object_key_col: str) -> Column:
        return col(object_key_col).startswith(self.prefix)

    @property
    def quarantine(self) -> TableSpec:
        return TableSpec(f"{self.table.name}_malformed", _QUARANTINE_COLUMNS)


def _apply_type_limits(columns: Columns, max_text_length: int) -> Columns:
    narrow_types = {"bigint": "smallint", "string": f"varchar({max_text_length})"}
    return {name: narrow_types.get(dtype, dtype) for name, dtype in columns.items()}


# Load targets for the three feeds, with the key prefixes they are landed under.
TRIPS = LoadTarget(
    STAGING_TAXI,
    "raw/taxi/New_York/yellow_trip",
    _apply_type_limits(TRIP_COLUMNS, MAX_FLAG_LENGTH),
)
WEATHER = LoadTarget(
    STAGING_WEATHER,
    "raw/weather/New_York",
    {
        **_apply_type_limits(WEATHER_COLUMNS, MAX_TEXT_LENGTH),
        "valid_time_gmt": "bigint",
    },
)
ZONES = LoadTarget(
    TAXI_LOCATIONS,
    "raw/taxi/New_York/taxi_zone_lookup",
    _apply_type_limits(LOCATION_COLUMNS, MAX_TEXT_LENGTH),
)
LOAD_TARGETS = (TRIPS, WEATHER, ZONES)


def parse_lines(lines: DataFrame, target: LoadTarget) -> DataFrame:
    """Parse ``line_text`` into the target's typed columns, with the first validation error, if any, in ``problem``."""
    field_indexes = {name: index for index, name in enumerate(target.fields)}
    value_exprs = (
        typed_value_sql(f"get(_fields, {index})", target.fields[name]) + f" AS {name}"
        for name, index in field_indexes.items()
    )
    type_checks_sql = " ".join(
        f"WHEN {name} IS NULL AND _filled[{index}] THEN 'bad {name}'"
        for name, index in field_indexes.items()
    )
    error_sql = f"""CASE
        WHEN _filled IS NULL THEN 'broken quoting'
        WHEN size(_filled) != {len(field_indexes)} THEN 'wrong number of fields'
        {type_checks_sql} END"""

    # The lambda also excludes this projection from whole-stage codegen, where it would be too large to JIT-compile.
    non_empty_sql = "transform(_fields, text -> text != '') AS _filled"
    parsed = lines.withColumn("_fields", split_record("line_text")).selectExpr(
        *lines.columns, *value_exprs, non_empty_sql
    )
    return parsed.withColumn("problem", expr(error_sql)).drop("_filled")


def bulk_load(warehouse: Warehouse, landing_folder: Folder, target: LoadTarget) -> None:
    """Overwrite the target table with the well-formed lines of its source objects, and quarantine the rest."""
    parsed = parse_lines(
        drop_headers(read_lines(landing_folder, target.prefix)), target
    )
    # Parsing costs far more than materializing the result, so parse once for both writes.
    with materialized(
        parsed.withColumn("line_text", when(isnotnull("problem"), col("line_text")))
    ) as lines:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(target.table).overwrite(
                lines.filter("problem IS NULL")
            ),
            lambda: warehouse.table(target.quarantine).overwrite(
                lines.filter("problem IS NOT NULL")
            ),
        )


def read_staged(warehouse: Warehouse, target: LoadTarget) -> DataFrame:
    """Read a staging table's ``object_key`` and fields, cast to the narrow types they were validated against."""
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in target.fields.items()
    )
    return warehouse.table(target.table).read().selectExpr("object_key", *cast_exprs)

"""Checks of the model's declared constraints before and after a load. They report violations without removing rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ridecast.functions.clock import from_epoch_seconds, to_instant
from ridecast.model.tables import TAXI_FACTS, TAXI_LOCATIONS, TIME_TABLE, WEATHER_FACTS
from ridecast.operators.constraints import (
    count_column_violations,
    find_key_violations,
    count_orphans,
)
from ridecast.operators.frames import union_all
from ridecast.schemas import (
    MAX_FLAG_LENGTH,
    MAX_TEXT_LENGTH,
    TRIP_LOCATION_COLUMNS,
    TRIP_REQUIRED_COLUMNS,
    TRIP_TIME_COLUMNS,
    WEATHER_COLUMNS,
    ZONE_COLUMNS,
)
from ridecast.sources.warehouse import Warehouse

# DataFrames of the same entity, keyed by the table name shown in reports.
NamedTables = Mapping[str, DataFrame]


def build_column_report(
    trips: NamedTables, observations: NamedTables, zones: NamedTables
) -> DataFrame:
    """Count the rows that violate each not-null and maximum-length constraint."""
    zone_string_columns = [
        name for name, data_type in ZONE_COLUMNS.items() if data_type == "string"
    ]
    rules = [
        (trips, TRIP_REQUIRED_COLUMNS, {"store_and_fwd_flag": MAX_FLAG_LENGTH}),
        (observations, list(WEATHER_COLUMNS), {"wx_phrase": MAX_TEXT_LENGTH}),
        (zones, [], dict.fromkeys(zone_string_columns, MAX_TEXT_LENGTH)),
    ]
    return union_all(
        count_column_violations(df, required_columns, max_lengths).select(
            lit(name).alias("table_name"), "*"
        )
        for tables, required_columns, max_lengths in rules
        for name, df in tables.items()
    )


def build_primary_key_report(
    observations: NamedTables, zones: NamedTables
) -> DataFrame:
    """Report duplicate or null observation times and zone IDs. The key includes ``station_code`` where present."""

    def build_table_report(
        table_name: str, df: DataFrame, columns: list[str]
    ) -> DataFrame:
        station = col("station_code") if "station_code" in df.columns else lit("")
        key_column, *value_columns = columns
        keyed_df = df.select(
            station.alias("station_code"),
            col(key_column).alias("key_value"),
            *value_columns
        )
        return find_key_violations(keyed_df, ["station_code", "key_value"]).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(
        build_table_report(name, df, list(columns))
        for tables, columns in [(observations, WEATHER_COLUMNS), (zones, ZONE_COLUMNS)]
        for name, df in tables.items()
    )


def build_foreign_key_report(
    trips: NamedTables,
    observations: NamedTables,
    times_from: Collection[str],
    zones: DataFrame,
) -> DataFrame:
    """Count orphaned foreign keys against ``zones`` and a time dimension built from the ``times_from`` tables."""
    trip_times = [to_instant(column).alias(column) for column in TRIP_TIME_COLUMNS]
    observation_time = from_epoch_seconds("valid_time_gmt").alias("valid_time_gmt")
    timestamps = {name: df.select(*trip_times) for name, df in trips.items()}
    timestamps |= {
        name: df.select(observation_time) for name, df in observations.items()
    }
    zone_ids = {name: df.select(*TRIP_LOCATION_COLUMNS) for name, df in trips.items()}
    return union_all(
        [
            count_orphans(times_from, timestamps),
            count_orphans(zones.select("location_id"), zone_ids),
        ]
    )


def build_stored_key_report(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows and values that violate each of the model's four primary and five foreign keys."""
    rides, weather, times, zones = (
        warehouse.table(spec).read()
        for spec in (TAXI_FACTS, WEATHER_FACTS, TIME_TABLE, TAXI_LOCATIONS)
    )

    def check_primary_key(table_name: str, keys: DataFrame) -> DataFrame:
        return find_key_violations(keys, keys.columns).agg(
            lit(table_name).alias("table_name"),
            lit(keys.columns[-1]).alias("column_name"),
            lit("primary_key").alias("rule"),
            coalesce(F.sum("row_count"), lit(0)).alias("broken_rows"),
            count("*").alias("broken_values"),
        )

    def check_foreign_keys(
        parent_keys: DataFrame, child_tables: NamedTables
    ) -> DataFrame:
        counts = (
            count_orphans(parent_keys, child_tables)
            .withColumn("rule", lit("foreign_key"))
            .drop("checked")
        )
        return counts.withColumnsRenamed(
            {"orphans": "broken_rows", "orphan_values": "broken_values"}
        )

    timestamps = {
        TAXI_FACTS.name: rides.select("pickup_timestamp", "dropoff_timestamp"),
        WEATHER_FACTS.name: weather.select("time_column"),
    }
    zone_ids = {
        TAXI_FACTS.name: rides.select("pickup_location_id", "drop_off_location_id")
    }
    return union_all(
        [
            check_primary_key(TAXI_FACTS.name, rides.select("ride_id")),
            check_primary_key(
                WEATHER_FACTS.name, weather.select("station_code", "time_column")
            ),
            check_primary_key(TIME_TABLE.name, times.select("time_column")),
            check_primary_key(TAXI_LOCATIONS.name, zones.select("location_id")),
            check_foreign_keys(times.select("time_column"), timestamps),
            check_foreign_keys(zones.select("location_id"), zone_ids),
        ]
    )

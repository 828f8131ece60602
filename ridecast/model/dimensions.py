"""Build the time and zone dimensions and join facts to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from ridecast.functions.clock import (
    calendar_fields,
    from_epoch_seconds,
    to_instant,
    to_wall_clock,
)
from ridecast.model.tables import LOCATION_COLUMNS
from ridecast.operators.instant_sets import (
    pack_timestamps,
    estimate_unpack_tasks,
    unpack_timestamps,
)
from ridecast.schemas import TRIP_TIME_COLUMNS, ZONE_COLUMNS
from ridecast.session import materialize


def extract_trip_timestamps(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract pickup and drop-off timestamps as ``time_column`` in a single scan, without deduplicating."""
    local_times = trips.select(
        explode(array(*TRIP_TIME_COLUMNS)).alias("clock"), *extra_cols
    ).filter("clock IS NOT NULL")
    return local_times.select(to_instant("clock").alias("time_column"), *extra_cols)


def extract_observation_timestamps(observations: DataFrame) -> DataFrame:
    return observations.select(
        from_epoch_seconds("valid_time_gmt").alias("time_column")
    ).dropna()


def extract_staged_timestamps(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Extract all pickup, drop-off and observation timestamps, including duplicates and those of rejected rows."""
    return extract_trip_timestamps(trips).unionByName(
        extract_observation_timestamps(observations)
    )


def with_calendar_fields(timestamps: DataFrame) -> DataFrame:
    local_times = timestamps.withColumn("_local", to_wall_clock("time_column"))
    return local_times.withColumns(calendar_fields("_local")).drop("_local")


def build_time_dim(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Build one row per distinct staged timestamp, with local calendar fields. Each task covers one time range."""
    packed_df = materialize(
        pack_timestamps(extract_staged_timestamps(trips, observations))
    )
    return with_calendar_fields(
        unpack_timestamps(packed_df, estimate_unpack_tasks(packed_df)).select(
            "time_column"
        )
    )


def build_zone_dim(raw_zones: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the zone file columns under their dimension names, followed by ``extra_cols``."""
    return raw_zones.select(*ZONE_COLUMNS, *extra_cols).toDF(
        *LOCATION_COLUMNS, *extra_cols
    )


def with_zone(df: DataFrame, zones: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_borough``, ``<prefix>_zone`` and ``<prefix>_service_zone``; null for an unknown ``<prefix>_location_id``."""
    prefixed_zones = zones.select(*LOCATION_COLUMNS).toDF(
        *(f"{prefix}_{col_name}" for col_name in LOCATION_COLUMNS)
    )
    return df.join(prefixed_zones, f"{prefix}_location_id", "left").select(
        *df.columns, *prefixed_zones.columns[1:]
    )


def with_pickup_and_dropoff_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zone(with_zone(df, zones, "pickup"), zones, "drop_off")

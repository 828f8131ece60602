"""Validate staged trips and transform them into rides. Trips have no natural key, so they are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from ridecast.functions.clock import to_instant
from ridecast.schemas import TRIP_REQUIRED_COLUMNS

# Staging columns used to build the trip facts.
RIDE_SOURCE_COLUMNS = (
    *TRIP_REQUIRED_COLUMNS,
    "passenger_count",
    "fare_amount",
    "total_amount",
)


def has_negative_amount() -> Column:
    """Return whether the fare or total amount is negative, even if the other is null."""
    return expr("fare_amount < 0 OR total_amount < 0")


def has_valid_amounts() -> Column:
    """Return whether both amounts are non-negative. A null amount satisfies neither this nor ``has_negative_amount``."""
    return expr("fare_amount >= 0 AND total_amount >= 0")


def has_negative_distance() -> Column:
    return expr("trip_distance < 0")


def has_required_values() -> Column:
    return expr(
        " AND ".join(
            [
                *(f"{col_name} IS NOT NULL" for col_name in TRIP_REQUIRED_COLUMNS),
                "NOT isnan(trip_distance)",
            ]
        )
    )


def is_passenger_count_missing() -> Column:
    return expr("passenger_count IS NULL OR isnan(passenger_count)")


def is_ride() -> Column:
    return has_valid_amounts() & has_required_values()


def rejection_reason() -> Column:
    """Return the first validation failure for a trip, or null if it is valid."""
    return (
        when(has_negative_amount(), "negative_amount")
        .when(has_valid_amounts().isNull(), "null_amount")
        .when(~has_required_values(), "missing_required")
    )


def to_trip_facts(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Map valid trips to the trip fact schema, followed by ``extra_cols``.

    The original wall-clock pickup time is included as ``pickup_time`` for jobs that only need local time.
    Trips with unknown zones, implausible dates, missing passenger counts or a drop-off before pickup are retained.
    """
    return trips.filter(is_ride()).select(
        to_instant("tpep_pickup_datetime").alias("pickup_timestamp"),
        to_instant("tpep_dropoff_datetime").alias("dropoff_timestamp"),
        expr("try_cast(passenger_count AS smallint) AS passenger_count"),
        "trip_distance",
        expr("pulocationid AS pickup_location_id"),
        expr("dolocationid AS drop_off_location_id"),
        "fare_amount",
        expr("total_amount AS paid_amount"),
        expr("tpep_pickup_datetime AS pickup_time"),
        *extra_cols,
    )


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that fail validation, with their original columns and a rejection ``reason``."""
    return trips.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")

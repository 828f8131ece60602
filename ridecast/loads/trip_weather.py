"""Incrementally maintain the trip-weather join as a table that is equivalent to a full recompute.

A ride's nearest observation may arrive after the ride. Rides are therefore stored whether or not
they have a match, and are rematched when a closer observation arrives.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from ridecast.functions.clock import local_date, to_micros, start_of_month
from ridecast.model.matching import MATCH_TOLERANCE, with_nearest_weather
from ridecast.model.tables import OBSERVATION_COLUMNS, RIDE_COLUMNS
from ridecast.operators.layout import repartition_by_date
from ridecast.sources.ledger import LoadLedger
from ridecast.sources.warehouse import Table, TableSpec, Warehouse

TRIP_WEATHER = TableSpec(
    "trip_weather",
    {
        "service_date": "date",
        **RIDE_COLUMNS,
        **OBSERVATION_COLUMNS,
        "load_key": "string",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    sort_by=("pickup_timestamp",),
    optional=("service_date",),
)
TRIP_WEATHER_OBSERVATIONS = TableSpec(
    "trip_weather_observations",
    {**OBSERVATION_COLUMNS, "local_month": "date"},
    partition_by=("local_month",),
)


def update_trip_weather(
    warehouse: Warehouse,
    rides: DataFrame,
    weather: DataFrame,
    replacing: Collection[str],
) -> None:
    """Apply a batch of weather facts and rides to the trip-weather table. Rides must have a ``load_key``.

    Existing rides for the load keys in ``replacing`` are replaced. A date partition is read only if it is
    within the match tolerance of the new weather, and rewritten only if one of its matches changes. The update
    is idempotent, including when retried after a failure.
    """
    trip_weather_table = warehouse.table(TRIP_WEATHER)
    observation_table = warehouse.table(TRIP_WEATHER_OBSERVATIONS)
    LoadLedger(warehouse, TRIP_WEATHER).begin(replacing)
    observation_table.append_missing(
        weather.withColumn("local_month", start_of_month(local_date("time_column")))
    )

    candidate_rides = trip_weather_table.read_partitions(
        trip_weather_table.partitions_of(
            _get_candidate_pickup_dates(weather, "time_column")
        )
    )
    if not candidate_rides.isEmpty():
        candidate_weather = _read_weather_within_days(
            observation_table, weather, "time_column", days=2
        )
        match_struct = struct(*OBSERVATION_COLUMNS)
        changed_rides = _rematch_weather(
            candidate_rides.withColumn("before", match_struct), candidate_weather
        ).filter(~match_struct.eqNullSafe(col("before")))
        trip_weather_table.rewrite_partitions(
            trip_weather_table.partitions_of(changed_rides),
            lambda existing_df: _rematch_weather(existing_df, candidate_weather),
        )

    dated_rides = rides.withColumn("pickup_date", local_date("pickup_timestamp"))
    trip_weather_table.append(
        repartition_by_date(
            _rematch_weather(
                dated_rides,
                _read_weather_within_days(
                    observation_table, rides, "pickup_timestamp", days=1
                ),
            ),
            "pickup_date",
        )
    )


def read_trip_weather(warehouse: Warehouse) -> DataFrame:
    """Read the rides that have a weather match. ``late_weather`` flags observations dated after ``service_date``."""
    matched_rides = (
        warehouse.table(TRIP_WEATHER).read().filter("time_column IS NOT NULL")
    )
    return matched_rides.withColumn(
        "late_weather", local_date("time_column") > col("service_date")
    )


def _rematch_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    return with_nearest_weather(rides.drop(*OBSERVATION_COLUMNS), weather, how="left")


def _get_candidate_pickup_dates(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return every ``pickup_date`` within the match tolerance of a timestamp in ``df``."""
    epoch_micros = unix_micros(timestamp_col)
    tolerance_micros = to_micros(MATCH_TOLERANCE)
    candidate_dates = sequence(
        local_date(timestamp_micros(epoch_micros - tolerance_micros)),
        local_date(timestamp_micros(epoch_micros + tolerance_micros)),
    )
    return df.select(explode(candidate_dates).alias("pickup_date"))


def _read_weather_within_days(
    observation_table: Table, df: DataFrame, timestamp_col: str, days: int
) -> DataFrame:
    """Read only the monthly weather partitions within ``days`` days of the timestamps in ``df``."""
    dates = df.select(local_date(timestamp_col).alias("day")).distinct()
    months = array(
        *(start_of_month(date_add("day", offset)) for offset in (-days, days))
    )
    return observation_table.read_partitions(
        observation_table.partitions_of(
            dates.select(explode(months).alias("local_month"))
        )
    )

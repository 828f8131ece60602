"""Match each ride to the nearest weather observation within one hour before or after pickup."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from ridecast.functions.clock import to_micros
from ridecast.model.tables import (
    OBSERVATION_COLUMNS,
    RIDE_COLUMNS,
    TAXI_FACTS,
    WEATHER_FACTS,
)
from ridecast.model.weather import is_rain
from ridecast.operators.time_joins import (
    in_range_sql,
    nearest_join,
    build_nearest_ranges_sql,
)
from ridecast.sources.warehouse import Warehouse

MATCH_TOLERANCE = timedelta(hours=1)
VIEW_NAME = "taxi_weather_facts"


def with_nearest_weather(
    rides: DataFrame, weather: DataFrame, how: str = "inner", **derived_cols: Column
) -> DataFrame:
    """Join each ride to its nearest weather fact and add a ``rain`` flag. An inner join drops unmatched rides.

    Ties resolve to the earlier observation, and duplicate observations never cause join fan-out. Any
    ``derived_cols`` are also added, computed once per observation rather than once per ride.
    """
    observations = weather.select(*OBSERVATION_COLUMNS).withColumns(
        {"rain": is_rain(), **derived_cols}
    )
    return nearest_join(
        rides, observations, "pickup_timestamp", "time_column", MATCH_TOLERANCE, how
    )


def create_trip_weather_view(warehouse: Warehouse) -> None:
    """Create the ``taxi_weather_facts`` SQL view, which joins each ride to its nearest weather observation.

    Filtering the view on ``pickup_date`` prunes the partitions of the trip facts.
    """
    ride_table = warehouse.table(TAXI_FACTS)
    weather_table = warehouse.table(WEATHER_FACTS)
    observation_cols_sql = ", ".join(OBSERVATION_COLUMNS)
    city_weather_sql = (
        f"(SELECT {observation_cols_sql} FROM {weather_table.name} WHERE is_city)"
    )
    query = f"""
        SELECT ride_id, {", ".join(RIDE_COLUMNS)}, {observation_cols_sql}, 1 AS ranking, pickup_date
        FROM {ride_table.name}
        JOIN ({build_nearest_ranges_sql(city_weather_sql, "time_column", MATCH_TOLERANCE)})
        ON {in_range_sql("unix_micros(pickup_timestamp)", to_micros(MATCH_TOLERANCE))}"""
    warehouse.create_view(VIEW_NAME, query)


def read_trip_weather_view(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.sql(f"SELECT * FROM {warehouse.qualified(VIEW_NAME)}")

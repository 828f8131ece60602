"""Input datasets shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.loads.star_schema import load_star_schema
from ridecast.model.dimensions import build_zone_dim
from ridecast.model.matching import create_trip_weather_view, with_nearest_weather
from ridecast.model.tables import TAXI_FACTS, TAXI_LOCATIONS
from ridecast.model.trips import to_trip_facts
from ridecast.model.weather import union_station_observations, to_weather_facts
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_trip_facts(Feeds(spark, data_dir)["trip_records"])


def city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_weather_facts(Feeds(spark, data_dir)["weather_observations"])


def read_rides_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return rides(spark, data_dir), city_weather(spark, data_dir)


def matched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_nearest_weather(*read_rides_and_weather(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_zone_dim(Feeds(spark, data_dir)["zone_lookup"])


def ensure_zones(feeds: Feeds, warehouse: Warehouse) -> None:
    """Build the zone dimension if it is not built yet and the zone lookup feed is available."""
    zone_dim = warehouse.table(TAXI_LOCATIONS)
    if "zone_lookup" in feeds and not zone_dim.is_built():
        zone_dim.overwrite(build_zone_dim(feeds["zone_lookup"]))


def read_station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return union_station_observations(
        feeds["weather_observations"], feeds["station_observations"]
    )


def get_or_build_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    """Return the warehouse with its trip-weather view, building the model from the feeds if it has no trip facts."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    if warehouse.holds(TAXI_FACTS):
        create_trip_weather_view(warehouse)
    else:
        warehouse.table(TAXI_LOCATIONS).overwrite(zones(spark, data_dir))
        load_star_schema(
            warehouse, feeds["trip_records"], feeds["weather_observations"]
        )
    return warehouse

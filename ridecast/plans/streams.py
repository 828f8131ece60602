"""Streaming jobs that ingest all available files of a feed into a table and return that table.

When rerun on the same warehouse, a job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ridecast.loads.trip_weather import read_trip_weather
from ridecast.model.tables import RIDE_COLUMNS, TAXI_FACTS
from ridecast.model.trips import RIDE_SOURCE_COLUMNS
from ridecast.plans import inputs
from ridecast.schemas import WEATHER_COLUMNS
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse
from ridecast.streaming import facts, summaries
from ridecast.streaming.sinks import run_available_now
from ridecast.streaming.sources import replay_feed


def _replay_feed(data_dir: str, feed_name: str, warehouse: Warehouse) -> DataFrame:
    return replay_feed(
        Feeds(warehouse.spark, data_dir), feed_name, warehouse.folder / "inboxes"
    )


def _stream_ride_source_columns(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Stream the trip records with only the columns needed to build trip facts."""
    return replay_feed(
        Feeds(warehouse.spark, data_dir),
        "trip_records",
        warehouse.folder / "inboxes/narrow",
        RIDE_SOURCE_COLUMNS,
    )


def stream_trip_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the trip files into the trip facts and the time dimension with exactly-once semantics."""
    warehouse = warehouse or Warehouse.temporary(spark)
    inputs.ensure_zones(Feeds(spark, data_dir), warehouse)
    run_available_now(
        facts.trip_facts_writer(
            _replay_feed(data_dir, "trip_records", warehouse), warehouse
        )
    )
    return warehouse.table(TAXI_FACTS).read().select("file_month", *RIDE_COLUMNS)


def stream_trip_weather_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match each streamed trip to its nearest streamed observation, which may arrive after the trip."""
    warehouse = warehouse or Warehouse.temporary(spark)
    trips = _stream_ride_source_columns(data_dir, warehouse)
    observations = _replay_feed(data_dir, "weather_observations", warehouse)
    run_available_now(facts.trip_weather_writer(trips, observations, warehouse))
    ride_columns = [
        "pickup_timestamp",
        "pickup_location_id",
        "drop_off_location_id",
        "paid_amount",
    ]
    return read_trip_weather(warehouse).select(
        *ride_columns, "time_column", "temperature", "precipitation"
    )


def stream_weather_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Consume raw weather responses and upsert their observations by station and observation time."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_available_now(
        facts.observations_writer(
            _replay_feed(data_dir, "station_responses", warehouse), warehouse
        )
    )
    return (
        warehouse.table(facts.REPORTED_OBSERVATIONS)
        .read()
        .select("station_code", *WEATHER_COLUMNS, "response_id")
    )


def stream_hourly_zone_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain ride counts per pickup zone over a one-hour sliding window."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_available_now(
        summaries.moving_counts_writer(
            _stream_ride_source_columns(data_dir, warehouse), warehouse
        )
    )
    return warehouse.table(summaries.MOVING_ZONE_COUNTS).read().drop("local_date")


def stream_delivery_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor the daily trip feed, maintaining error counts and a quality status for each delivery."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_available_now(
        summaries.delivery_quality_writer(
            _replay_feed(data_dir, "trip_deliveries", warehouse), warehouse
        )
    )
    return warehouse.table(summaries.DELIVERY_QUALITY).read().drop("month")


def stream_rides_per_hour_by_rain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily wet and dry rides per hour by matching streaming trips to static weather data."""
    warehouse = warehouse or Warehouse.temporary(spark)
    trips = _stream_ride_source_columns(data_dir, warehouse)
    run_available_now(
        summaries.rain_rates_writer(
            trips, inputs.city_weather(spark, data_dir), warehouse
        )
    )
    return warehouse.table(summaries.DAILY_RAIN_RATES).read().drop("hour_bits", "month")

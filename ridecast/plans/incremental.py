"""Incremental load jobs. Each processes its input in ascending batches to simulate scheduled runs.

A job bootstraps its table only if it is missing from the warehouse. Reruns are idempotent: they resume
from the stored state without creating duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridecast.functions.clock import from_epoch_seconds, local_date
from ridecast.loads import (
    daily,
    hourly_counts,
    monthly,
    observations,
    star_schema,
    trip_weather,
    weather_days,
    zones,
)
from ridecast.model.tables import RIDE_COLUMNS, TAXI_FACTS, TIME_TABLE, load_key
from ridecast.model.trips import to_trip_facts
from ridecast.model.weather import with_city_station_code
from ridecast.operators.batches import (
    split_into_range_batches,
    compute_batch_boundaries,
    split_at_boundaries,
)
from ridecast.plans import inputs
from ridecast.schemas import FEEDS, WEATHER_COLUMNS
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse, create_empty_df

BATCHES = 2


def _split_delivery_batches(feeds: Feeds, batches: int) -> list[DataFrame]:
    return split_into_range_batches(feeds["trip_deliveries"], "delivered_at", batches)


def _bootstrap_from_monthly_files(feeds: Feeds, warehouse: Warehouse) -> None:
    """Load the monthly files' rides and both dimensions, unless the warehouse already has trip facts."""
    if not star_schema.has_trip_facts(warehouse):
        trips = feeds["trip_records"]
        empty_weather = create_empty_df(feeds.spark, WEATHER_COLUMNS)
        dimension_loaders = [
            lambda: inputs.ensure_zones(feeds, warehouse),
            lambda: daily.initialize_time_dimension(warehouse, trips, empty_weather),
        ]
        star_schema.store_monthly_rides(warehouse, trips, after=dimension_loaders)


def _load_days_in_batches(
    feeds: Feeds, warehouse: Warehouse, zone_releases: DataFrame, batches: int
) -> None:
    boundaries = compute_batch_boundaries(
        feeds["trip_deliveries"], "service_date", batches
    )
    for batch_inputs in zip(
        split_at_boundaries(
            feeds["trip_deliveries"], local_date("delivered_at"), boundaries
        ),
        split_at_boundaries(
            feeds["weather_observations"],
            local_date(from_epoch_seconds("valid_time_gmt")),
            boundaries,
        ),
        split_at_boundaries(zone_releases, col("release_date"), boundaries),
    ):
        daily.load_days(warehouse, *batch_inputs)


def monthly_scheduled_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate and append each monthly file that has no recorded run yet, and return the run history."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    inputs.ensure_zones(feeds, warehouse)
    return monthly.load_unfinished_months(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )


def daily_scheduled_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Bootstrap the model from the monthly files, run the full daily load, and return daily control totals."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    zones.write_baseline_zones(warehouse, feeds["zone_lookup"])
    _bootstrap_from_monthly_files(feeds, warehouse)
    _load_days_in_batches(feeds, warehouse, feeds["zone_releases"], batches)
    metric_columns = [
        "instants",
        "observations",
        "rides",
        "zoned_rides",
        "matched_rides",
        "paid_total",
    ]
    return star_schema.compute_control_totals(warehouse).select(
        "local_date", *metric_columns
    )


def compact_model_by_time(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Append the monthly and daily loads, compact the resulting small files, and return a report by pickup date."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    _bootstrap_from_monthly_files(feeds, warehouse)
    _load_days_in_batches(
        feeds, warehouse, create_empty_df(spark, FEEDS["zone_releases"]), batches
    )
    star_schema.compact_model(warehouse)
    return star_schema.build_pickup_date_report(warehouse)


def daily_append_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Bootstrap the trip facts from the monthly files, apply the daily deliveries, and return the facts."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    _bootstrap_from_monthly_files(feeds, warehouse)
    for batch in _split_delivery_batches(feeds, batches):
        daily.append_deliveries(warehouse, batch)
    return (
        warehouse.table(TAXI_FACTS)
        .read()
        .select("ride_id", "service_date", *RIDE_COLUMNS)
    )


def daily_append_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Overwrite stored weather by station and day from the daily responses, and return daily control totals."""
    feeds = Feeds(spark, data_dir)
    warehouse = inputs.get_or_build_model(spark, data_dir, warehouse)
    responses = with_city_station_code(feeds["weather_responses"]).unionByName(
        feeds.for_parsing("station_responses")
    )
    for batch in split_into_range_batches(responses, "request_date", batches):
        weather_days.append_weather_days(warehouse, batch)
    return star_schema.compute_control_totals(warehouse)


def extend_time_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Bootstrap the time dimension from the monthly load, then insert and return the deliveries' new timestamps."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    daily.initialize_time_dimension(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )
    for batch in _split_delivery_batches(feeds, batches):
        daily.extend_time_dimension(warehouse, batch)
    return warehouse.table(TIME_TABLE).read().filter("added_at IS NOT NULL")


def reload_zone_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the zone dimension to the latest release, and return each release's changes and affected trips."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    zones.write_baseline_zones(warehouse, feeds["zone_lookup"])
    zones.reload_zones(warehouse, feeds["zone_releases"], feeds["trip_records"])
    return warehouse.table(zones.ZONE_CHANGES).read()


def upsert_weather_observations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert fetched observations by station and observation time, and return the resulting table."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    for batch in split_into_range_batches(
        feeds["station_observations"], "fetched_at", batches
    ):
        observations.upsert_observations(warehouse, batch)
    return warehouse.table(observations.CURRENT_OBSERVATIONS).read().drop("week")


def maintain_trip_weather_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Load each day's latest delivery and weather into a materialized join, and return the matched rides."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    trips = daily.get_latest_delivery_rows(feeds["trip_deliveries"]).withColumn(
        "load_key", load_key("day", "service_date")
    )
    boundaries = compute_batch_boundaries(
        feeds["trip_deliveries"], "service_date", batches
    )
    trip_batches = split_at_boundaries(trips, col("service_date"), boundaries)
    weather_batches = split_at_boundaries(
        inputs.city_weather(spark, data_dir), local_date("time_column"), boundaries
    )
    for trip_batch, weather_batch in zip(trip_batches, weather_batches):
        load_keys = {
            key for (key,) in trip_batch.select("load_key").distinct().collect()
        }
        trip_weather.update_trip_weather(
            warehouse,
            to_trip_facts(trip_batch, "service_date", "load_key"),
            weather_batch,
            load_keys,
        )
    return trip_weather.read_trip_weather(warehouse).select(
        "service_date",
        "pickup_timestamp",
        "pickup_location_id",
        "paid_amount",
        "time_column",
        "precipitation",
        "late_weather",
    )


def maintain_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Bootstrap hourly counts per zone from the monthly files, merge the deliveries, and return the counts."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    if (
        warehouse.table(hourly_counts.CONTRIBUTIONS)
        .read()
        .filter("service_date IS NOT NULL")
        .isEmpty()
    ):
        hourly_counts.initialize_hourly_counts(warehouse, feeds["trip_records"])
    for batch in _split_delivery_batches(feeds, batches):
        hourly_counts.merge_deliveries(warehouse, batch)
    return warehouse.table(hourly_counts.HOURLY_COUNTS).read().drop("month")

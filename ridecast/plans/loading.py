"""Jobs that land the feeds, stage them and build the star schema."""

import calendar
import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc

from ridecast.loads import clustered, publishing, refresh, staging, star_schema
from ridecast.loads.inferred import NON_RECORDS, LandedFiles
from ridecast.loads.landing import LandingArea
from ridecast.model.matching import read_trip_weather_view
from ridecast.model.tables import (
    RIDE_COLUMNS,
    TAXI_FACTS,
    TAXI_LOCATIONS,
    TIME_COLUMNS,
    TIME_TABLE,
    WEATHER_FACTS,
)
from ridecast.operators.keys import with_dense_ids
from ridecast.plans import inputs
from ridecast.quality.gate import QualityGateError
from ridecast.schemas import MAX_TEXT_LENGTH
from ridecast.session import create_scratch_folder
from ridecast.sources.feeds import Feeds
from ridecast.sources.files import Folder
from ridecast.sources.objects import put_objects
from ridecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default date range for landing weather data.
SEASON_START = date(2020, 11, 1)
SEASON_END = date(2021, 4, 30)


def _landing_area(warehouse: Warehouse) -> LandingArea:
    return LandingArea(warehouse.folder / "landing")


def _read_raw_feeds(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        feeds["weather_responses"],
        feeds.as_filed("trip_records"),
        feeds["zone_lookup"],
    )


def _run_and_get_failed_check(load_fn: Callable[[], None]) -> Column:
    """Run a load and return the failed quality check's number as a literal column, or null on success."""
    try:
        load_fn()
    except QualityGateError as error:
        log.error("%s", error)
        return lit(error.check_no)
    return lit(None).cast("int")


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full refresh from the raw feeds, and return each object's row count and the failed check, if any."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    failed_check = _run_and_get_failed_check(
        partial(
            refresh.refresh,
            warehouse,
            _landing_area(warehouse),
            *_read_raw_feeds(feeds),
        )
    )
    return refresh.count_rows_by_object(warehouse).withColumn(
        "failed_check", failed_check
    )


def refresh_period(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Rebuild the model from each monthly file in the range, using only that month's weather; return run metrics."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh_month = partial(
        refresh.refresh_month,
        warehouse,
        _landing_area(warehouse),
        *_read_raw_feeds(feeds),
    )
    runs_table = warehouse.recreate(refresh.PERIOD_RUNS)
    month_starts = (
        feeds["trip_records"].select(trunc("file_month", "month")).distinct().collect()
    )
    for month_start in sorted(
        day for (day,) in month_starts if start.replace(day=1) <= day <= end
    ):
        year, month = month_start.year, month_start.month
        month_end = month_start.replace(day=calendar.monthrange(year, month)[1])
        failed_check = _run_and_get_failed_check(
            partial(refresh_month, month_start, month_end, year, month)
        )
        run_metadata = {
            "period": lit(f"{year:04}-{month:02}"),
            "failed_check": failed_check,
        }
        runs_table.append(
            refresh.compute_period_metrics(warehouse).withColumns(run_metadata)
        )
    return runs_table.read()


def land_weather_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Land the station responses for a date range as one CSV dataset per day, and read that range back."""
    weather_landing = _landing_area(
        warehouse or Warehouse.temporary(spark)
    ).station_weather
    weather_landing.land(
        Feeds(spark, data_dir).for_parsing("station_responses"), start, end
    )
    return weather_landing.read_numbered(start, end)


def land_trip_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land every monthly trip file as CSV, rewrite the latest to simulate a correction, and read them all back."""
    trips = Feeds(spark, data_dir).as_filed("trip_records")
    trip_landing = _landing_area(warehouse or Warehouse.temporary(spark)).trips
    trip_landing.land(trips)
    if latest_month := trips.agg(F.max("file_month")).first()[0]:
        trip_landing.land_month(trips, latest_month.year, latest_month.month)
    return trip_landing.read()


def land_and_load_zones(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the zone file unchanged, load it into the zone dimension, and return the dimension."""
    warehouse = warehouse or Warehouse.temporary(spark)
    landing = _landing_area(warehouse)
    landing.zones.land(Feeds(spark, data_dir)["zone_lookup"])
    refresh.load_zones(warehouse, landing)
    return warehouse.table(TAXI_LOCATIONS).read()


def load_staging_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bulk-load the landed trip objects into ``staging_taxi``, quarantining malformed lines."""
    return _bulk_load(
        Feeds(spark, data_dir), warehouse or Warehouse.temporary(spark), staging.TRIPS
    )


def load_staging_weather(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bulk-load the daily weather objects of all runs into ``staging_weather``, quarantining malformed lines."""
    return _bulk_load(
        Feeds(spark, data_dir), warehouse or Warehouse.temporary(spark), staging.WEATHER
    )


def read_landed_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read every landed CSV file using its header and inferred types, and return each field of each record."""
    landed_files = LandedFiles(_prepare_landed_objects(Feeds(spark, data_dir)))
    (warehouse or Warehouse.temporary(spark)).table(NON_RECORDS).overwrite(
        landed_files.non_records()
    )
    return landed_files.fields()


def _prepare_landed_objects(feeds: Feeds) -> Folder:
    scratch_folder = create_scratch_folder(feeds.spark, "objects")
    put_objects(feeds["landing_lines"], scratch_folder)
    return scratch_folder


def _bulk_load(
    feeds: Feeds, warehouse: Warehouse, target: staging.LoadTarget
) -> DataFrame:
    staging.bulk_load(warehouse, _prepare_landed_objects(feeds), target)
    return staging.read_staged(warehouse, target)


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build both dimensions, both fact tables and the view from staged rows, and return daily control totals."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.table(TAXI_LOCATIONS).overwrite(inputs.zones(spark, data_dir))
    star_schema.load_star_schema(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )
    return star_schema.compute_control_totals(warehouse)


def publish_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the model with its data dictionary and keys for other sessions, and return its column statistics."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.table(TAXI_LOCATIONS).overwrite(
        inputs.zones(spark, data_dir).replace("", None)
    )
    star_schema.load_star_schema(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )
    publishing.publish(warehouse)
    return warehouse.table(publishing.COLUMN_STATISTICS).read()


def build_trip_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid trips to ``taxi_facts`` with unique ride IDs, quarantine the rest, and return the facts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    star_schema.store_monthly_rides(warehouse, Feeds(spark, data_dir)["trip_records"])
    return warehouse.table(TAXI_FACTS).read().select("ride_id", *RIDE_COLUMNS)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based ride IDs, for export to systems with narrow identity columns."""
    return with_dense_ids(
        inputs.rides(spark, data_dir).select(*RIDE_COLUMNS), "ride_id"
    )


def build_weather_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every station's complete observations to ``weather_facts``, quarantine the rest, and return the facts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    star_schema.store_weather(
        warehouse,
        inputs.read_station_observations(spark, data_dir),
        max_phrase_length=MAX_TEXT_LENGTH,
    )
    return warehouse.table(WEATHER_FACTS).read().drop(*WEATHER_FACTS.partition_by)


def build_time_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return ``time_table``: every distinct staged timestamp with its local calendar fields."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    star_schema.write_time_dimension(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )
    return warehouse.table(TIME_TABLE).read().select(*TIME_COLUMNS)


def trip_weather_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write both fact tables, create the view that joins each ride to its nearest observation, and query it."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    star_schema.write_facts(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )
    return read_trip_weather_view(warehouse).drop("pickup_date")


def write_clustered_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the facts and time dimension partitioned by local date and sorted by time; return a per-date report."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    clustered_warehouse = warehouse.section("by_date")
    clustered.write_clustered(
        clustered_warehouse, feeds["trip_records"], feeds["weather_observations"]
    )
    return clustered.build_layout_report(clustered_warehouse)

"""Full refresh: build a validated star schema from the raw feeds in one call."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from ridecast.functions.clock import is_in_dates
from ridecast.loads.landing import LandingArea, is_in_file_month
from ridecast.loads.star_schema import forget_rides, validate_and_load_star_schema
from ridecast.model.matching import (
    VIEW_NAME,
    create_trip_weather_view,
    read_trip_weather_view,
)
from ridecast.model.tables import (
    MODEL_TABLES,
    STAGING_TABLES,
    STAGING_TAXI,
    STAGING_WEATHER,
    TAXI_FACTS,
    TAXI_LOCATIONS,
)
from ridecast.operators.frames import count_rows
from ridecast.quality.gate import MAX_HOURS_PER_MONTH
from ridecast.session import run_concurrently
from ridecast.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

PERIOD_RUNS = TableSpec(
    "period_runs",
    {
        "period": "string",
        **dict.fromkeys(("staged_trips", "staged_observations"), "bigint"),
        "failed_check": "int",
        **dict.fromkeys(
            ("rides", "observations", "matched_rides", "instants"), "bigint"
        ),
    },
)


def refresh(
    warehouse: Warehouse,
    landing: LandingArea,
    responses: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    min_observations: int = MAX_HOURS_PER_MONTH,
    start: date = date.min,
    end: date = date.max,
) -> None:
    """Land the feeds, recreate the tables, stage and validate this run's data, and populate the model.

    Weather is loaded from ``start`` to ``end``. Other partitions landed by earlier runs are kept but not read.
    Every step overwrites its output, so reruns are idempotent, even after an interruption. If a check fails,
    ``QualityGateError`` is raised, the fact tables stay empty and the staged rows remain for inspection.
    To preserve the existing facts in that case, call ``validate_and_load_star_schema`` on staged rows instead.
    """
    log.info("Landing the weather, the trips and the zones")
    days, months, _ = run_concurrently(
        warehouse.spark,
        lambda: landing.city_weather.land(responses, start, end),
        lambda: landing.trips.land(trips),
        lambda: landing.zones.land(zones),
    )

    log.info(
        "Recreating the tables of %s and staging what has landed", warehouse.database
    )
    reset(warehouse)
    staged_trips = warehouse.table(STAGING_TAXI)
    staged_weather = warehouse.table(STAGING_WEATHER)
    landed_trips = landing.trips.read().filter(col("month_label").isin(months))
    run_concurrently(
        warehouse.spark,
        lambda: staged_weather.overwrite(
            landing.city_weather.read().filter(is_in_dates("request_date", days))
        ),
        lambda: staged_trips.overwrite(
            landed_trips.withColumn("file_month", to_date("month_label"))
        ),
        lambda: load_zones(warehouse, landing),
    )

    log.info("Checking the staged rows and populating the model")
    validate_and_load_star_schema(
        warehouse, staged_trips.read(), staged_weather.read(), min_observations
    )


def refresh_month(
    warehouse: Warehouse,
    landing: LandingArea,
    responses: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    start: date,
    end: date,
    year: int,
    month: int,
) -> None:
    """Run ``refresh`` on one month's trip file and the weather from ``start`` to ``end``.

    The minimum observation count is 24 times the number of days in the range.
    """
    min_observations = 24 * ((end - start).days + 1)
    refresh(
        warehouse,
        landing,
        responses,
        trips.filter(is_in_file_month(year, month)),
        zones,
        min_observations,
        start,
        end,
    )


def reset(warehouse: Warehouse) -> None:
    """Drop the view and the six tables if they exist, and recreate them empty."""
    warehouse.drop_view(VIEW_NAME)
    recreate_tasks = [
        partial(warehouse.recreate, spec)
        for spec in (*STAGING_TABLES, *MODEL_TABLES)
        if spec != TAXI_FACTS
    ]
    run_concurrently(warehouse.spark, partial(forget_rides, warehouse), *recreate_tasks)
    create_trip_weather_view(warehouse)


def load_zones(warehouse: Warehouse, landing: LandingArea) -> None:
    """Overwrite the zone dimension with the landed zone file. No staging table is needed."""
    warehouse.table(TAXI_LOCATIONS).overwrite(landing.zones.read())


def count_rows_by_object(warehouse: Warehouse) -> DataFrame:
    """Return ``object_name`` and ``row_count`` for the six tables and the view."""
    return _count_warehouse_rows(warehouse).unpivot(
        [], None, "object_name", "row_count"
    )


def compute_period_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of counts for ``PERIOD_RUNS``, computed from the warehouse tables and view."""
    return _count_warehouse_rows(warehouse).selectExpr(
        "staging_taxi AS staged_trips",
        "staging_weather AS staged_observations",
        "taxi_facts AS rides",
        "weather_facts AS observations",
        f"{VIEW_NAME} AS matched_rides",
        "time_table AS instants",
    )


def _count_warehouse_rows(warehouse: Warehouse) -> DataFrame:
    tables = {
        spec.name: warehouse.table(spec).read()
        for spec in (*STAGING_TABLES, *MODEL_TABLES)
    }
    return count_rows(**tables, **{VIEW_NAME: read_trip_weather_view(warehouse)})

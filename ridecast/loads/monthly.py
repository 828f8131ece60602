"""Monthly load: validate one month's trip file and weather, append them to the model, and record the outcome.

The month filter is pushed down to the Parquet scan, so each run reads only the rows of its own file.
"""

import calendar
import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, lit, unix_seconds

from ridecast.functions.clock import start_of_day
from ridecast.loads.ownership import check_month_ownership
from ridecast.loads.star_schema import (
    append_unseen_instants,
    replace_weather_days,
    store_rides,
)
from ridecast.model.dimensions import extract_staged_timestamps
from ridecast.model.matching import create_trip_weather_view
from ridecast.model.tables import MONTHLY_RUNS, TAXI_FACTS
from ridecast.model.trips import to_trip_facts
from ridecast.model.weather import with_city_station_code, to_weather_facts
from ridecast.operators.frames import count_rows
from ridecast.quality.gate import (
    QualityGateError,
    enforce_quality_gate,
    build_gate_report,
)
from ridecast.session import run_concurrently
from ridecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_month(
    warehouse: Warehouse,
    trips: DataFrame,
    observations: DataFrame,
    year: int,
    month: int,
    day: int = 1,
) -> None:
    """Load the trips whose ``file_month`` equals the given date, and the observations for that local month.

    A month that fails the quality gate loads nothing and is recorded with its ``failed_check``; it can be
    rerun once its data is fixed. A month that is already loaded is skipped. The run record is
    written last, so an interrupted month has no record and is loaded again.
    """
    file_month = date(year, month, day)
    first_day = date(year, month, 1)
    runs = warehouse.table(MONTHLY_RUNS)
    previous_run = runs.read().filter(col("file_month") == file_month).first()
    if previous_run and previous_run.failed_check is None:
        return

    log.info("Loading the file of %s", file_month)
    staged_trips = trips.filter(col("file_month") == file_month)
    staged_weather = observations.filter(_observed_in_month(first_day))
    try:
        enforce_quality_gate(
            build_gate_report(
                staged_weather,
                staged_trips,
                min_observations=24 * calendar.monthrange(year, month)[1],
            )
        )
        failed_check = None
    except QualityGateError as error:
        log.error("%s: %s", file_month, error)
        failed_check = error.check_no
    if previous_run and previous_run.failed_check == failed_check:
        return

    if failed_check is None:
        check_month_ownership(warehouse, [file_month], by="month")
        load_key = f"month-{file_month}"
        append_unseen_instants(
            warehouse, extract_staged_timestamps(staged_trips, staged_weather)
        )
        run_concurrently(
            warehouse.spark,
            lambda: store_rides(warehouse, staged_trips, lit(load_key), [load_key]),
            lambda: replace_weather_days(
                warehouse, with_city_station_code(staged_weather)
            ),
        )
        create_trip_weather_view(warehouse)

    gate_passed = lit(failed_check is None)
    run_metrics = count_rows(
        staged_trips=staged_trips,
        staged_observations=staged_weather,
        rides_added=to_trip_facts(staged_trips).filter(gate_passed),
        observations_added=to_weather_facts(staged_weather).filter(gate_passed),
        rides_stored=warehouse.table(TAXI_FACTS).read(),
    )
    runs.replace_partitions(
        run_metrics.withColumns(
            {"file_month": lit(file_month), "failed_check": lit(failed_check)}
        )
    )


def load_unfinished_months(
    warehouse: Warehouse, trips: DataFrame, observations: DataFrame
) -> DataFrame:
    """Run ``load_month`` for each monthly file without a run record, oldest first, and return all run records."""
    runs = warehouse.table(MONTHLY_RUNS)
    pending_months = (
        trips.select("file_month")
        .distinct()
        .join(runs.read(), "file_month", "left_anti")
    )
    for (file_month,) in sorted(pending_months.collect()):
        load_month(
            warehouse,
            trips,
            observations,
            file_month.year,
            file_month.month,
            file_month.day,
        )
    return runs.read()


def _observed_in_month(first_day: date) -> Column:
    start, end = (
        unix_seconds(start_of_day(add_months(lit(first_day), offset)))
        for offset in (0, 1)
    )
    return (col("valid_time_gmt") >= start) & (col("valid_time_gmt") < end)

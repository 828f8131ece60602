"""Maintain one current observation per station and timestamp from overlapping and late-arriving fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ridecast.functions.clock import local_date, start_of_month
from ridecast.model.tables import QUARANTINED_OBSERVATIONS, load_key
from ridecast.model.weather import epoch_week
from ridecast.operators.frames import nans_as_nulls
from ridecast.schemas import WEATHER_COLUMNS
from ridecast.session import run_concurrently
from ridecast.sources.warehouse import TableSpec, Warehouse

CURRENT_OBSERVATIONS = TableSpec(
    "current_observations",
    {
        "station_code": "string",
        **WEATHER_COLUMNS,
        "fetched_at": "timestamp",
        "first_fetched_at": "timestamp",
        "week": "bigint",
    },
    partition_by=("week",),
    sort_by=("station_code", "valid_time_gmt"),
)


def upsert_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Upsert a batch of fetched rows into the affected week partitions, quarantining rows without a timestamp.

    For each key, the entire row from the latest fetch is kept; ties go to the smallest row, nulls last. This
    depends only on row values, so batches may be split arbitrarily, arrive out of order or be replayed.
    """
    valid_rows = nans_as_nulls(observations.filter("valid_time_gmt IS NOT NULL"))
    updates = valid_rows.withColumns(
        {"first_fetched_at": col("fetched_at"), "week": epoch_week()}
    )
    quarantine_cols = {
        "reason": lit("no_time"),
        "load_key": load_key("fetches", start_of_month(local_date("fetched_at"))),
    }
    quarantined_rows = observations.filter("valid_time_gmt IS NULL").withColumns(
        quarantine_cols
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CURRENT_OBSERVATIONS).merge(
            updates, _deduplicate_by_latest_fetch
        ),
        lambda: warehouse.table(QUARANTINED_OBSERVATIONS).append_missing(
            quarantined_rows
        ),
    )


def _deduplicate_by_latest_fetch(rows: DataFrame) -> DataFrame:
    time_col, *measure_cols = WEATHER_COLUMNS
    tiebreakers_sql = ", ".join(f"isnull({name}), {name}" for name in measure_cols)
    latest = rows.groupBy(time_col, "station_code", "week").agg(
        expr(
            f"min(struct(-unix_micros(fetched_at), {tiebreakers_sql}, fetched_at)) AS best"
        ),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return latest.select(
        "*", *(f"best.{name}" for name in (*measure_cols, "fetched_at"))
    )

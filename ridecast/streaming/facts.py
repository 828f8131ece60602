"""Streaming writers for trip facts, trips joined with weather, and the latest observations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter

from ridecast.functions.clock import start_of_month
from ridecast.loads.ownership import check_month_ownership
from ridecast.loads.star_schema import (
    append_unseen_instants,
    compact_model,
    store_rides,
)
from ridecast.loads.trip_weather import (
    TRIP_WEATHER_OBSERVATIONS,
    TRIP_WEATHER,
    update_trip_weather,
)
from ridecast.model.dimensions import extract_trip_timestamps
from ridecast.model.tables import TAXI_FACTS
from ridecast.model.trips import RIDE_SOURCE_COLUMNS, to_trip_facts
from ridecast.model.weather import epoch_week, to_weather_facts
from ridecast.operators.frames import union_all
from ridecast.schemas import FEEDS, WEATHER_COLUMNS
from ridecast.session import materialized, run_concurrently
from ridecast.sources.responses import (
    flatten_records,
    extract_record_json,
    get_unusable_responses,
)
from ridecast.sources.warehouse import TableSpec, Warehouse
from ridecast.streaming.sinks import batch_writer

# Reserve ride IDs for at most this many tasks, so a stream can run for millions of batches without exhausting them.
_MAX_TASKS_PER_BATCH = 4096

_RECENCY_COLUMNS = {
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "record_no": "int",
}

REPORTED_OBSERVATIONS = TableSpec(
    "reported_observations",
    {"station_code": "string", **WEATHER_COLUMNS, **_RECENCY_COLUMNS, "week": "bigint"},
    partition_by=("week",),
    sort_by=("station_code", "valid_time_gmt"),
)
UNUSABLE_RESPONSES = TableSpec(
    "unusable_responses",
    {**FEEDS["station_responses"], "request_month": "date"},
    partition_by=("request_month",),
)


def trip_facts_writer(trips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each batch's timestamps to ``time_table`` and valid trips to ``taxi_facts``, and quarantine the rest.

    The stream fails with ``MixedLoadError`` if a batch contains trips from a monthly file already loaded in full.
    """

    def write_batch(batch: DataFrame, load_key: str) -> None:
        check_month_ownership(
            warehouse,
            [month for (month,) in batch.select("file_month").distinct().collect()],
            by="streamed",
        )
        append_timestamps = partial(
            append_unseen_instants, warehouse, extract_trip_timestamps(batch)
        )
        store_rides(
            warehouse,
            batch,
            lit(load_key),
            [load_key],
            _MAX_TASKS_PER_BATCH,
            after=[append_timestamps],
        )

    return batch_writer(
        trips,
        warehouse,
        TAXI_FACTS.name,
        write_batch,
        tidy=lambda: compact_model(warehouse),
    )


def trip_weather_writer(
    trips: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update the stored trip-weather join from two streams, regardless of which one lags."""

    def write_batch(batch: DataFrame, load_key: str) -> None:
        trip_facts = to_trip_facts(batch).withColumn("load_key", lit(load_key))
        with materialized(to_weather_facts(batch)) as weather_facts:
            update_trip_weather(
                warehouse, trip_facts, weather_facts, replacing=[load_key]
            )

    def compact_tables() -> None:
        run_concurrently(
            warehouse.spark,
            warehouse.table(TRIP_WEATHER).compact,
            warehouse.table(TRIP_WEATHER_OBSERVATIONS).compact,
        )

    # After the union, each row has nulls in the other feed's columns, so each feed's filter selects only its own rows.
    combined_stream = union_all(
        [trips.select(*RIDE_SOURCE_COLUMNS), observations.select(*WEATHER_COLUMNS)]
    )
    return batch_writer(
        combined_stream, warehouse, TRIP_WEATHER.name, write_batch, compact_tables
    )


def observations_writer(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert one observation per station and timestamp from raw responses, and quarantine unusable responses.

    Duplicates are resolved by latest fetch time, then highest response ID, then last position in the array.
    """
    observations_table = warehouse.table(REPORTED_OBSERVATIONS)
    quarantine_table = warehouse.table(UNUSABLE_RESPONSES)

    def upsert_observations(batch: DataFrame) -> None:
        records = flatten_records(
            batch, extract_record_json(), ["station_code", "fetched_at", "response_id"]
        )
        with materialized(records.withColumn("week", epoch_week())) as parsed:
            observations_table.merge(
                parsed.filter("valid_time_gmt IS NOT NULL"), _get_latest_observations
            )

    def quarantine_unusable(batch: DataFrame) -> None:
        with materialized(
            get_unusable_responses(batch).withColumn(
                "request_month", start_of_month("request_date")
            )
        ) as unusable:
            quarantine_table.append_missing(unusable)

    def write_batch(batch: DataFrame, _: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_observations(batch),
            lambda: quarantine_unusable(batch),
        )

    return batch_writer(responses, warehouse, REPORTED_OBSERVATIONS.name, write_batch)


def _get_latest_observations(records: DataFrame) -> DataFrame:
    time_col, *measure_cols = WEATHER_COLUMNS
    latest = records.groupBy(time_col, "station_code", "week").agg(
        F.max(struct(*_RECENCY_COLUMNS, *measure_cols)).alias("winner")
    )
    return latest.select(time_col, "station_code", "week", "winner.*")

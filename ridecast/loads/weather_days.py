"""Load daily weather from raw responses, each expected to cover one full day for one station.

Each response is validated independently and logged, and the latest accepted one supplies the day's facts. Duplicate
and out-of-order responses are therefore safe: a stale, incomplete or invalid response never overwrites a valid one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from ridecast.functions.clock import (
    HOUR,
    from_epoch_seconds,
    local_date,
    micros_between,
    start_of_month,
    start_of_day,
)
from ridecast.loads.star_schema import append_unseen_instants, replace_weather_days
from ridecast.model.dimensions import extract_observation_timestamps
from ridecast.model.tables import QUARANTINED_OBSERVATIONS, RESPONSE_LOG, load_key
from ridecast.model.weather import rejection_reason
from ridecast.operators.frames import union_all
from ridecast.quality.gate import has_implausible_temperature
from ridecast.session import materialized
from ridecast.sources.responses import flatten_records, extract_record_json
from ridecast.sources.warehouse import Warehouse

_STATION_DAY_KEY = ["station_code", "request_date"]
_RESPONSE_KEY = [*_STATION_DAY_KEY, "fetched_at", "response_id"]


def append_weather_days(
    warehouse: Warehouse, responses: DataFrame, min_records: int | None = None
) -> None:
    """Replace the weather facts for each station and day with those from its latest accepted response.

    A response is rejected if it is ``unusable``, has an ``implausible_temperature``, or has ``too_few_records``
    for its date: fewer than ``min_records`` (default: the number of hours in that day), or none that are complete.
    All records of a rejected response are quarantined, as are incomplete or wrong-date records of an accepted one.
    The log is written last, so a retry after a failure reapplies the unlogged responses idempotently.
    """
    response_log = warehouse.table(RESPONSE_LOG)
    incoming_keys = responses.select(
        *_RESPONSE_KEY, start_of_month("request_date").alias("request_month")
    )
    logged_responses = response_log.read_partitions(
        response_log.partitions_of(incoming_keys)
    )
    new_responses = responses.join(logged_responses, _RESPONSE_KEY, "left_anti")
    with materialized(
        _parse_and_validate_records(new_responses)
    ) as records, materialized(
        _build_response_log_rows(records, logged_responses, min_records)
    ) as new_log_rows:
        validated_df = records.filter("is_record").join(new_log_rows, _RESPONSE_KEY)
        latest_valid_df = validated_df.filter("holds_day AND reason IS NULL")
        append_unseen_instants(
            warehouse, extract_observation_timestamps(latest_valid_df)
        )
        replace_weather_days(warehouse, latest_valid_df)

        reason = when(col("verdict") == "accepted", col("reason")).otherwise(
            col("verdict")
        )
        quarantine_candidates = validated_df.withColumns(
            {"reason": reason, "load_key": load_key("responses", "request_month")}
        )
        warehouse.table(QUARANTINED_OBSERVATIONS).append_missing(
            quarantine_candidates.filter("reason IS NOT NULL")
        )
        response_log.append(response_log.gathered(new_log_rows))


def _parse_and_validate_records(responses: DataFrame) -> DataFrame:
    """Return one row per record with its rejection ``reason``, if any. An empty response yields a placeholder row."""
    parsed_df = responses.withColumn("texts", extract_record_json()).withColumns(
        {
            "is_usable": isnotnull("texts"),
            "is_record": coalesce(size("texts") > 0, lit(False)),
        }
    )
    json_records = when(col("is_record"), col("texts")).otherwise(array(lit("{}")))
    records = flatten_records(
        parsed_df, json_records, [*_RESPONSE_KEY, "is_usable", "is_record"]
    )
    flagged_df = records.withColumn(
        "is_of_day",
        local_date(from_epoch_seconds("valid_time_gmt")) == col("request_date"),
    )
    return flagged_df.withColumn(
        "reason",
        coalesce(rejection_reason(records), when(~col("is_of_day"), "other_date")),
    )


def _build_response_log_rows(
    records: DataFrame, logged_responses: DataFrame, min_records: int | None
) -> DataFrame:
    """Build log rows for new responses. ``holds_day`` flags the latest accepted response per station and day."""
    required_count = (
        _hours_in_day("request_date") if min_records is None else lit(min_records)
    )
    validation_status = (
        when(~bool_and("is_usable"), "unusable")
        .when(count_if(has_implausible_temperature()) > 0, "implausible_temperature")
        .when(
            (count_if("is_of_day") < required_count)
            | (count_if(isnull("reason")) == 0),
            "too_few_records",
        )
        .otherwise("accepted")
    )
    new_log_rows = records.groupBy(
        *_RESPONSE_KEY, start_of_month("request_date").alias("request_month")
    ).agg(
        count_if("is_record").alias("records"),
        validation_status.alias("verdict"),
        lit(True).alias("is_new"),
    )
    recency_key = when(
        col("verdict") == "accepted", struct("fetched_at", "response_id")
    )
    is_latest_accepted = recency_key == F.max(recency_key).over(
        Window.partitionBy(*_STATION_DAY_KEY)
    )
    return (
        union_all([new_log_rows, logged_responses])
        .withColumn("holds_day", is_latest_accepted)
        .filter("is_new")
    )


def _hours_in_day(date_col: str) -> Column:
    return (
        micros_between(start_of_day(date_col), start_of_day(date_add(date_col, 1)))
        / HOUR
    )

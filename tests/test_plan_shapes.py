"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridecast.operators.time_joins import nearest_join
from ridecast.plans import checks, loading, modelling, profiling, reports
from tests.rows import NAN, trip, values, write_feeds

ONE_PASS_JOBS = [
    reports.rides_per_hour_by_rain,
    reports.rides_by_weather_class,
    reports.rain_rate_by_clock_mode,
    reports.ride_economics_by_rain,
    reports.top_routes_by_rain,
    reports.rain_onset_response,
    reports.borough_flow_rollup,
    profiling.assess_trip_feed,
    profiling.approx_trip_quartiles,
    profiling.negative_amount_share,
    profiling.faulty_ride_crosstab,
    checks.load_reconciliation,
    modelling.rain_rush_regression,
]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, omitting the initial plans replaced by AQE."""
    df.collect()
    lines, skipped_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if skipped_indent is not None and indent >= skipped_indent:
            continue
        skipped_indent = indent if "== Initial Plan ==" in line else None
        lines.append(line)
    return "\n".join(lines)


def extract_shuffle_keys(plan: str) -> set[str]:
    return set(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_job_scans_trips_once_without_nested_loop_joins(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*fare_amount", plan)) == 1
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)


def test_rides_per_hour_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_executed_plan(reports.rides_per_hour_by_rain(spark, small_dir))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fare_amount" in line
    ]
    assert "PushedFilters: [IsNotNull(fare_amount)" in scan
    assert "tip_amount" not in scan and "passenger_count" not in scan


@pytest.mark.parametrize(
    "job",
    [
        loading.trip_weather_view,
        reports.trip_weather_candidates,
        reports.rides_with_zones,
    ],
)
def test_weather_and_zone_joins_do_not_shuffle_rides(spark, data_root, job):
    plan = get_executed_plan(job(spark, str(data_root / "sf0.01")))
    assert "SortMergeJoin" not in plan
    assert extract_shuffle_keys(plan) <= {"time_column", "range_block"}


def test_duplicate_detection_is_exact_without_map_side_aggregation(spark, tmp_path):
    january = date(2021, 1, 1)
    march = date(2021, 3, 1)
    duplicates = [
        trip(passenger_count=NAN, trip_distance=0.0, file_month=january),
        trip(passenger_count=None, trip_distance=-0.0, file_month=march),
    ]
    # Hashing skips nulls, so these two distinct rows have the same hash.
    hash_collisions = [
        trip(pulocationid=7, dolocationid=None),
        trip(pulocationid=None, dolocationid=7),
    ]
    duplicates_df = checks.duplicate_trips(
        spark,
        write_feeds(tmp_path, trip_records=[*duplicates, *hash_collisions, trip()]),
    )
    assert values(
        duplicates_df, "passenger_count", "copies", "first_month", "last_month"
    ) == [(None, 2, january, march)]
    operators = re.findall(
        "Aggregate|Exchange|LeftSemi|FileScan", get_executed_plan(duplicates_df)
    )
    assert operators[: operators.index("FileScan")][-2:] == ["Exchange", "LeftSemi"]


def test_nearest_join_splits_skewed_partition_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    left = session.range(100_000).select(
        "id", expr("timestamp_seconds(if(id % 4 = 0, id * 4, 0)) AS asked")
    )
    right = session.range(200).select(expr("timestamp_seconds(id * 3600) AS seen"))
    assert "skew=true" in get_executed_plan(
        nearest_join(left, right, "asked", "seen", timedelta(hours=1))
    )

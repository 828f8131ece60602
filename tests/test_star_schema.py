from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ridecast.analysis import demand
from ridecast.loads import clustered, publishing, star_schema
from ridecast.model.dictionary import DESCRIPTIONS
from ridecast.model.matching import (
    VIEW_NAME,
    read_trip_weather_view,
    with_nearest_weather,
)
from ridecast.model.tables import (
    QUARANTINED_OBSERVATIONS,
    QUARANTINED_TRIPS,
    TAXI_FACTS,
    TIME_TABLE,
)
from ridecast.operators.layout import repartition_by_date
from ridecast.plans import checks, loading, reports
from ridecast.quality.constraints import build_stored_key_report
from ridecast.quality.gate import QualityGateError, build_gate_report
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse
from tests.rows import (
    NAN,
    make_df,
    make_hourly_observations,
    local_to_utc,
    observation,
    record,
    make_response,
    trip,
    values,
    write_feeds,
)
from tests.support import list_data_files, stopping_at

MORNING_WEATHER = [
    observation("2021-01-04 07:51"),
    observation("2021-01-04 08:51", 0.5),
    observation("2021-01-04 09:51"),
    observation("2021-01-04 13:51", 1.2),
    observation("2021-01-04 08:00", wspd=None),
]
MORNING_TRIPS = [
    trip("2021-01-04 08:00"),
    trip("2021-01-04 08:21"),
    trip("2021-01-04 08:21:01"),
    trip("2021-01-04 08:51", passenger_count=None),
    trip("2021-01-04 08:51", passenger_count=None),
    trip("2021-01-04 10:51", fare="0.00", total="0.00"),
    trip("2021-01-04 10:51:01"),
    trip("2021-01-04 13:30"),
    trip(fare="-2.50"),
    trip(fare=None),
    trip(trip_distance=NAN),
]


@pytest.fixture(scope="module")
def morning_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("morning")
    return write_feeds(
        folder, trip_records=MORNING_TRIPS, weather_observations=MORNING_WEATHER
    )


@pytest.fixture(scope="module")
def morning_model(spark, morning_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        loading.build_star_schema(spark, morning_dir, warehouse)
    return warehouse


def test_rides_match_nearest_observation_preferring_earlier_on_tie(morning_model):
    pairs = [
        ("08:00", "07:51"),
        ("08:21", "07:51"),
        ("08:21:01", "08:51"),
        ("08:51", "08:51"),
        ("08:51", "08:51"),
    ]
    pairs += [("10:51", "09:51"), ("13:30", "13:51")]
    expected = [
        tuple(local_to_utc(f"2021-01-04 {time}") for time in pair) for pair in pairs
    ]
    assert (
        values(read_trip_weather_view(morning_model), "pickup_timestamp", "time_column")
        == expected
    )


def test_rides_per_hour_counts_mixed_hour_as_both_rainy_and_dry(spark, morning_dir):
    assert values(reports.rides_per_hour_by_rain(spark, morning_dir)) == [
        (False, 3, 2, 1),
        (True, 4, 2, 2),
    ]


def test_compute_rides_per_hour_accepts_stored_facts(morning_model):
    matched_df = with_nearest_weather(*star_schema.read_facts(morning_model))
    assert values(demand.compute_rides_per_hour(matched_df)) == [
        (False, 3, 2, 1),
        (True, 4, 2, 2),
    ]


def test_local_times_stored_as_utc_match_weather_five_hours_later(spark, morning_dir):
    rates_df = reports.rain_rate_by_clock_mode(spark, morning_dir).filter(
        "clock_mode = 'as_written'"
    )
    assert values(rates_df) == [("as_written", True, 5, 1, 5)]


def test_view_and_time_dimension_are_queryable_from_another_session(
    spark, morning_model
):
    view = morning_model.qualified(VIEW_NAME)
    time_table = morning_model.qualified(TIME_TABLE.name)
    query = f"SELECT hour, count(*) FROM {view} v JOIN {time_table} t ON pickup_timestamp = t.time_column GROUP BY hour"
    assert values(spark.newSession().sql(query)) == [(8, 5), (10, 1), (13, 1)]


def test_rejected_rows_are_quarantined_with_reason(morning_model):
    reasons = values(morning_model.table(QUARANTINED_TRIPS).read(), "reason")
    assert reasons == ["missing_required", "negative_amount", "null_amount"]
    assert values(morning_model.table(QUARANTINED_OBSERVATIONS).read(), "reason") == [
        "missing_required"
    ]


def test_rejected_load_reports_first_failed_check_and_writes_nothing(
    spark, morning_dir, morning_model
):
    files_before = list_data_files(morning_model.folder)
    trips_df = make_df(spark, "trip_records", [trip(trip_distance=-0.1)] * 2)
    with pytest.raises(QualityGateError, match="check 2 gave 2"):
        star_schema.validate_and_load_star_schema(
            morning_model,
            trips_df,
            make_df(spark, "weather_observations", MORNING_WEATHER),
        )
    checks.staging_quality_gate(spark, morning_dir, morning_model)
    assert list_data_files(morning_model.folder) == files_before


def test_load_populates_warehouse_when_quality_gate_passes(spark, small_dir, warehouse):
    checks.staging_quality_gate(spark, small_dir, warehouse)
    assert not read_trip_weather_view(warehouse).isEmpty()


@pytest.mark.parametrize("minimum, too_few", [(5, 0), (6, 1)])
def test_quality_gate_accepts_boundary_and_missing_values(spark, minimum, too_few):
    observations_df = make_df(
        spark,
        "weather_observations",
        [observation(temp_c=t) for t in (-101, -100, 100, 101, None)],
    )
    trips_df = make_df(
        spark,
        "trip_records",
        [trip(trip_distance=miles) for miles in (-0.1, 0.0, None, NAN)],
    )
    report_df = build_gate_report(observations_df, trips_df, minimum)
    assert values(report_df, "check_no", "result", "stops_load") == [
        (1, 2, True),
        (2, 1, False),
        (3, too_few, False),
    ]


def test_stored_key_report_detects_constraint_violations(spark, morning_dir, warehouse):
    loading.build_trip_facts(spark, morning_dir, warehouse)
    fact_table = warehouse.table(TAXI_FACTS)
    fact_table.append(fact_table.read().filter("paid_amount = 0"))
    report_df = build_stored_key_report(warehouse).filter(
        "column_name IN ('ride_id', 'pickup_timestamp')"
    )
    assert values(report_df, "rule", "broken_rows", "broken_values") == [
        ("foreign_key", 9, 7),
        ("primary_key", 2, 1),
    ]


def test_full_refresh_can_be_rerun_after_interruption_and_rejected_load(
    spark, tmp_path, warehouse
):
    def run_refresh(name: str, trips: list[dict]) -> dict:
        responses = [
            make_response(
                1,
                "2021-01-01",
                [record(obs) for obs in make_hourly_observations("2021-01-01", 744)],
            )
        ]
        data_dir = write_feeds(
            tmp_path / name, trip_records=trips, weather_responses=responses
        )
        return {
            table: outcome
            for table, *outcome in values(
                loading.full_refresh(spark, data_dir, warehouse)
            )
        }

    with stopping_at(star_schema, "store_weather"):
        run_refresh("clean", MORNING_TRIPS)
    loaded = run_refresh("clean", MORNING_TRIPS)
    assert (loaded["staging_taxi"], loaded["taxi_facts"], loaded[VIEW_NAME]) == (
        [11, None],
        [8, None],
        [8, None],
    )

    rejected = run_refresh("faulty", [trip(trip_distance=-1.0)])
    assert (rejected["staging_taxi"], rejected["taxi_facts"], rejected[VIEW_NAME]) == (
        [1, 2],
        [0, 2],
        [0, 2],
    )
    assert run_refresh("clean", MORNING_TRIPS) == loaded


def test_full_refresh_drops_months_and_days_removed_from_feeds(
    spark, tmp_path, warehouse
):
    trips = [trip(), trip(file_month=date(2021, 2, 1))]
    responses = [
        make_response(day, f"2021-01-0{day}", [record(observation())]) for day in (1, 2)
    ]
    for size in (2, 1):
        data_dir = write_feeds(
            tmp_path / str(size),
            trip_records=trips[:size],
            weather_responses=responses[:size],
        )
        counts_df = loading.full_refresh(spark, data_dir, warehouse).filter(
            "object_name LIKE 'staging%'"
        )
        assert values(counts_df, "row_count") == [size, size]


def test_date_filter_on_view_prunes_ride_partitions(spark, tmp_path, warehouse):
    trips = [
        trip("2021-01-04 08:30"),
        trip("2021-01-04 08:00"),
        trip("2021-01-05 08:00"),
    ]
    data_dir = write_feeds(
        tmp_path, trip_records=trips, weather_observations=MORNING_WEATHER
    )
    loading.trip_weather_view(spark, data_dir, warehouse)
    (other_day_file,) = Path(
        warehouse.folder.path, TAXI_FACTS.name, "pickup_date=2021-01-05"
    ).glob("part-*")
    # Corrupt the file so the read below fails unless its partition is pruned.
    other_day_file.write_bytes(b"not parquet")
    day_df = read_trip_weather_view(warehouse).filter("pickup_date = DATE '2021-01-04'")
    assert day_df.toArrow()["pickup_timestamp"].to_pylist() == [
        local_to_utc("2021-01-04 08:00"),
        local_to_utc("2021-01-04 08:30"),
    ]


def test_time_dimension_has_one_file_per_month_regardless_of_task_count(
    spark, morning_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path))
    loading.build_time_dimension(session, morning_dir, warehouse)
    assert len(list_data_files(warehouse.folder)) == 1


def test_repartition_by_date_splits_only_skewed_dates(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "date_from_unix_date(if(id < 20, 1, 0)) AS day"
    )
    date_partitions_df = (
        repartition_by_date(df, "day", rows_per_file=(100, 200))
        .select("day", spark_partition_id())
        .distinct()
    )
    (_, skewed_date_tasks), (_, small_date_tasks) = values(
        date_partitions_df.groupBy("day").count()
    )
    assert skewed_date_tasks > 4 and small_date_tasks == 1


def test_repartition_by_date_balances_equally_sized_dates(spark):
    num_dates = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_dates).selectExpr(
        "id", f"date_from_unix_date(int(id % {num_dates})) AS day"
    )
    repartitioned_df = repartition_by_date(
        df, "day", rows_per_file=(200, 200)
    ).withColumn("task", spark_partition_id())
    assert set(values(repartitioned_df.groupBy("task").count(), "count")) == {200}


def test_published_model_can_be_registered_from_its_folder_alone(
    spark, awkward_dir, warehouse
):
    loading.publish_model(spark, awkward_dir, warehouse)
    publishing.publish(warehouse)
    registered = publishing.register_published_model(
        spark.newSession(), warehouse.folder.path, f"{warehouse.database}_attached"
    )

    def read_table(name: str):
        return registered.spark.table(registered.qualified(name))

    assert (
        read_table(VIEW_NAME).count() == read_trip_weather_view(warehouse).count() > 0
    )
    assert (
        read_table(TAXI_FACTS.name).schema["fare_amount"].metadata["comment"]
        == "Metered fare"
    )
    assert values(read_table("declared_keys").groupBy("kind").count()) == [
        ("foreign_key", 5),
        ("primary_key", 4),
    ]
    statistics = values(read_table("column_statistics"))
    arrow_tables = {name: read_table(name).toArrow() for name in DESCRIPTIONS}
    assert len(statistics) == read_table("data_dictionary").count() == 29
    for table_name, column_name, row_count, null_count, distinct_count in statistics:
        column = arrow_tables[table_name][column_name]
        assert (row_count, null_count) == (len(column), column.null_count)
        assert distinct_count == pytest.approx(
            len(column.drop_null().unique()), rel=0.02
        )


def test_clustered_files_are_sorted_and_date_range_prunes_partitions(
    spark, awkward_dir, warehouse
):
    feeds = Feeds(spark, awkward_dir)
    clustered.write_clustered(
        warehouse, feeds["trip_records"], feeds["weather_observations"]
    )

    for spec in clustered.CLUSTERED_TABLES:
        for path in Path(warehouse.folder.path, spec.name).rglob("part-*"):
            timestamps = pq.ParquetFile(path).read()[spec.sort_by[0]].to_pylist()
            assert timestamps == sorted(timestamps)
            if "local_date=2021-01-0" not in str(path):
                # Corrupt the file so the read below fails unless its partition is pruned.
                path.write_bytes(b"not parquet")
        week_df = clustered.read_date_range(
            warehouse, spec, date(2021, 1, 4), date(2021, 1, 9)
        )
        assert week_df.agg(F.min(spec.sort_by[0])).toArrow()[0][
            0
        ].as_py() >= local_to_utc("2021-01-04")

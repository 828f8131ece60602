"""Tests that incremental loads are idempotent, recover from interruptions and preserve unaffected data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ridecast.loads import (
    daily,
    hourly_counts,
    monthly,
    observations,
    refresh,
    star_schema,
    trip_weather,
    zones,
)
from ridecast.loads.weather_days import append_weather_days
from ridecast.model.dimensions import extract_trip_timestamps
from ridecast.model.matching import read_trip_weather_view
from ridecast.model.tables import (
    DELIVERY_LOG,
    MONTHLY_RUNS,
    QUARANTINED_OBSERVATIONS,
    RESPONSE_LOG,
    TAXI_FACTS,
    TAXI_LOCATIONS,
    TIME_TABLE,
    WEATHER_FACTS,
)
from ridecast.model.trips import to_trip_facts
from ridecast.model.weather import with_city_station_code, to_weather_facts
from ridecast.plans import incremental, loading
from ridecast.quality.constraints import build_stored_key_report
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Table
from tests.rows import (
    parse_local_time,
    make_delivery,
    make_df,
    make_hourly_observations,
    local_to_utc,
    observation,
    record,
    make_response,
    trip,
    values,
    make_zone,
)
from tests.support import list_data_files, stopping_at

FEBRUARY = date(2021, 2, 1)
MARCH = date(2021, 3, 1)


def make_deliveries_df(spark, *deliveries):
    return make_df(spark, "trip_deliveries", sum(deliveries, []))


def make_table_matcher(spec):
    return lambda table, *_: table.spec == spec


def count_orphaned_time_keys(warehouse) -> list[int]:
    time_key_checks = build_stored_key_report(warehouse).filter(
        "rule = 'foreign_key' AND column_name LIKE '%time%'"
    )
    return values(time_key_checks, "broken_rows")


class TestMonthlyLoad:
    @pytest.fixture
    def weather(self, spark):
        return make_df(
            spark,
            "weather_observations",
            make_hourly_observations("2021-01-01", 24 * 90) * 2,
        )

    def test_resumes_after_interruption_and_continues_past_failed_month(
        self, spark, warehouse, weather
    ):
        rows = [
            trip(),
            trip(),
            trip(file_month=FEBRUARY, trip_distance=-1.0),
            trip(file_month=MARCH),
        ]
        trips = make_df(spark, "trip_records", rows)
        with stopping_at(Table, "replace_partitions", make_table_matcher(MONTHLY_RUNS)):
            monthly.load_unfinished_months(warehouse, trips, weather)

        runs = monthly.load_unfinished_months(warehouse, trips, weather)
        assert [row[3:] for row in values(runs)] == [
            (None, 2, 1488, 2),
            (2, 0, 0, 2),
            (None, 1, 1486, 3),
        ]
        assert len(set(values(warehouse.table(TAXI_FACTS).read(), "ride_id"))) == 3

        files_before = list_data_files(warehouse.folder)
        for month in (1, 2, 3):
            monthly.load_month(warehouse, trips, weather, 2021, month)
        assert list_data_files(warehouse.folder) == files_before

    def test_reloads_month_after_data_fix_and_after_reset(
        self, spark, warehouse, weather
    ):
        monthly.load_month(
            warehouse,
            make_df(spark, "trip_records", [trip(trip_distance=-1.0)]),
            weather,
            2021,
            1,
        )
        for _ in range(2):
            monthly.load_month(
                warehouse, make_df(spark, "trip_records", [trip()]), weather, 2021, 1
            )
            assert values(
                warehouse.table(MONTHLY_RUNS).read(), "failed_check", "rides_stored"
            ) == [(None, 1)]
            assert warehouse.table(TAXI_FACTS).read().count() == 1
            refresh.reset(warehouse)

    def test_preserves_referential_integrity_and_other_stations(
        self, spark, warehouse, weather
    ):
        other_station_df = make_df(
            spark, "station_observations", make_hourly_observations("2021-01-04", 5)
        )
        star_schema.store_weather(warehouse, other_station_df)
        monthly.load_month(
            warehouse,
            make_df(spark, "trip_records", [trip("2021-01-04 08:07")]),
            weather,
            2021,
            1,
        )

        station_counts = (
            warehouse.table(WEATHER_FACTS).read().groupBy("station_code").count()
        )
        assert values(station_counts) == [("CITY", 1488), ("S1", 5)]
        assert count_orphaned_time_keys(warehouse) == [0, 0, 0]
        assert read_trip_weather_view(warehouse).count() == 1


class TestDailyLoad:
    MONDAY = make_delivery(
        "2021-04-05", "2021-04-06 06:00", trip("2021-04-05 09:00", pulocationid=1)
    )
    TUESDAY = make_delivery(
        "2021-04-06", "2021-04-07 06:00", trip("2021-04-05 23:00", pulocationid=2)
    )
    CORRECTED = make_delivery(
        "2021-04-06", "2021-04-08 06:00", trip("2021-04-05 23:00", pulocationid=3)
    )
    FAULTY = make_delivery(
        "2021-04-06", "2021-04-09 06:00", trip(pulocationid=4), trip(trip_distance=-1.0)
    )
    WITHDRAWN = make_delivery("2021-04-06", "2021-04-10 06:00", trip(fare="-1.00"))

    def rides(self, warehouse):
        return dict(
            values(warehouse.table(TAXI_FACTS).read(), "pickup_location_id", "ride_id")
        )

    def test_correction_overwrites_its_day_and_preserves_other_ride_ids(
        self, spark, warehouse
    ):
        daily.append_deliveries(
            warehouse, make_deliveries_df(spark, self.MONDAY, self.TUESDAY)
        )
        ids_before = self.rides(warehouse)
        daily.append_deliveries(
            warehouse, make_deliveries_df(spark, self.CORRECTED, self.FAULTY)
        )
        ids_after = self.rides(warehouse)
        assert (
            set(ids_after) == {1, 3}
            and ids_after[1] == ids_before[1]
            and ids_after[3] not in ids_before.values()
        )
        assert values(
            warehouse.table(DELIVERY_LOG).read().filter("refused"), "trips"
        ) == [2]

        daily.append_deliveries(warehouse, make_deliveries_df(spark, self.WITHDRAWN))
        assert self.rides(warehouse) == {1: ids_before[1]}

    def test_replayed_and_superseded_deliveries_do_not_modify_rides(
        self, spark, warehouse
    ):
        with stopping_at(Table, "append", make_table_matcher(DELIVERY_LOG)):
            daily.append_deliveries(
                warehouse, make_deliveries_df(spark, self.CORRECTED)
            )
        daily.append_deliveries(warehouse, make_deliveries_df(spark, self.CORRECTED))
        files_before = list_data_files(warehouse.folder / TAXI_FACTS.name)

        daily.append_deliveries(
            warehouse, make_deliveries_df(spark, self.CORRECTED, self.TUESDAY)
        )
        assert list_data_files(warehouse.folder / TAXI_FACTS.name) == files_before
        assert values(warehouse.table(TAXI_FACTS).read(), "pickup_location_id") == [3]
        assert warehouse.table(DELIVERY_LOG).read().count() == 2

    def test_time_dimension_is_append_only(self, spark, warehouse):
        daily.extend_time_dimension(warehouse, make_deliveries_df(spark, self.TUESDAY))
        files_before = list_data_files(warehouse.folder)
        weather = make_df(spark, "weather_observations", [observation()])
        for _ in range(2):
            daily.extend_time_dimension(
                warehouse, make_deliveries_df(spark, self.MONDAY, self.CORRECTED)
            )
            daily.initialize_time_dimension(
                warehouse, make_deliveries_df(spark, self.MONDAY), weather
            )
        added_at = values(warehouse.table(TIME_TABLE).read(), "added_at")
        assert (
            added_at
            == [None]
            + [local_to_utc("2021-04-06 06:00")] * 2
            + [local_to_utc("2021-04-07 06:00")] * 2
        )
        assert files_before < list_data_files(warehouse.folder)

    def test_weather_response_overwrites_its_day_only_when_valid(
        self, spark, warehouse
    ):
        def make_noon_row(day: int, temperature: int) -> dict:
            return observation(f"2021-04-0{day} 12:00", temp_c=temperature)

        existing_df = make_df(
            spark,
            "weather_observations",
            [
                make_noon_row(1, 1),
                make_noon_row(2, 1),
                make_noon_row(2, 1),
                make_noon_row(3, 1),
                make_noon_row(4, 1),
            ],
        )
        star_schema.store_weather(warehouse, with_city_station_code(existing_df))
        response_rows = [
            make_response(day, f"2021-04-0{day}", [record(make_noon_row(day, t))])
            for day, t in [(2, 2), (3, 212), (5, 2)]
        ]
        responses = make_df(
            spark,
            "weather_responses",
            [*response_rows, make_response(4, "2021-04-04", None)],
        )
        for _ in range(2):
            append_weather_days(
                warehouse, with_city_station_code(responses), min_records=1
            )
        daily_temperatures = (
            warehouse.table(WEATHER_FACTS)
            .read()
            .select(F.day("local_time"), "temperature")
        )
        assert values(daily_temperatures) == [(1, 1), (2, 2), (3, 1), (4, 1), (5, 2)]

    def test_stale_or_incomplete_responses_do_not_overwrite_and_rejects_are_quarantined(
        self, spark, warehouse
    ):
        def make_hourly_response(
            response_id: int, fetched_at: str, hours: int, *extra_rows: dict
        ) -> dict:
            records = [
                *make_hourly_observations("2021-04-02", hours, temp_c=response_id),
                *extra_rows,
            ]
            return make_response(
                response_id, "2021-04-02", list(map(record, records)), fetched_at
            )

        current_response = make_hourly_response(
            1,
            "2021-04-04",
            24,
            observation("2021-04-02 09:30", rh=None),
            observation("2021-04-03 01:00"),
        )
        for batch in (
            [current_response],
            [
                make_hourly_response(2, "2021-04-03", 24),
                make_hourly_response(3, "2021-04-05", 2),
                current_response,
            ],
        ):
            append_weather_days(warehouse, make_df(spark, "station_responses", batch))

        assert values(warehouse.table(WEATHER_FACTS).read(), "temperature") == [1] * 24
        log = values(
            warehouse.table(RESPONSE_LOG).read(), "response_id", "records", "verdict"
        )
        assert log == [
            (1, 26, "accepted"),
            (2, 24, "accepted"),
            (3, 2, "too_few_records"),
        ]
        reasons = values(warehouse.table(QUARANTINED_OBSERVATIONS).read(), "reason")
        assert reasons == [
            "missing_required",
            "other_date",
            "too_few_records",
            "too_few_records",
        ]

    def test_end_to_end_load_can_be_rerun_after_interruption(self, spark, warehouse):
        input_dfs = (
            make_deliveries_df(spark, self.MONDAY, self.FAULTY),
            make_df(
                spark, "weather_observations", [observation("2021-04-05 09:20")] * 2
            ),
            make_df(spark, "zone_releases", [make_zone(1), make_zone(2)]),
        )
        with stopping_at(Table, "append", make_table_matcher(DELIVERY_LOG)):
            daily.load_days(warehouse, *input_dfs)
        daily.load_days(warehouse, *input_dfs)

        metric_columns = [
            "instants",
            "observations",
            "rides",
            "zoned_rides",
            "matched_rides",
        ]
        assert values(
            star_schema.compute_control_totals(warehouse), *metric_columns
        ) == [(3, 2, 1, 1, 1)]

    def test_compaction_recovers_from_interruption_preserves_ids_and_allows_corrections(
        self, spark, warehouse
    ):
        for batch in (self.TUESDAY, self.MONDAY):
            daily.append_deliveries(warehouse, make_deliveries_df(spark, batch))
        ids_before = self.rides(warehouse)
        with stopping_at(Table, "_publish"):
            star_schema.compact_model(warehouse)
        assert self.rides(warehouse) == ids_before

        star_schema.compact_model(warehouse)
        compacted_files = list_data_files(warehouse.folder / TAXI_FACTS.name)
        star_schema.compact_model(warehouse)
        assert (
            len(compacted_files) == 1
            and list_data_files(warehouse.folder / TAXI_FACTS.name) == compacted_files
        )
        assert [
            ride.ride_id for ride in warehouse.table(TAXI_FACTS).read().collect()
        ] == [ids_before[1], ids_before[2]]

        daily.append_deliveries(warehouse, make_deliveries_df(spark, self.CORRECTED))
        assert (
            set(self.rides(warehouse)) == {1, 3}
            and self.rides(warehouse)[1] == ids_before[1]
        )

    def test_hourly_counts_reflect_latest_delivery_regardless_of_load_order(
        self, spark, warehouse
    ):
        def read_count_keys():
            return values(
                warehouse.table(hourly_counts.HOURLY_COUNTS).read(),
                "pickup_hour",
                "pickup_location_id",
            )

        initial_key = (parse_local_time("2021-01-04 08:00"), 1)
        hourly_counts.initialize_hourly_counts(
            warehouse, make_df(spark, "trip_records", [trip("2021-01-04 08:59")])
        )
        for batch in (self.CORRECTED, self.TUESDAY, self.CORRECTED):
            hourly_counts.merge_deliveries(warehouse, make_deliveries_df(spark, batch))
        assert read_count_keys() == [
            initial_key,
            (parse_local_time("2021-04-05 23:00"), 3),
        ]
        assert values(warehouse.table(hourly_counts.HOURLY_COUNTS).read(), "rides") == [
            1,
            1,
        ]

        with stopping_at(Table, "replace_partitions"):
            hourly_counts.merge_deliveries(
                warehouse, make_deliveries_df(spark, self.WITHDRAWN)
            )
        hourly_counts.merge_deliveries(
            warehouse, make_deliveries_df(spark, self.WITHDRAWN)
        )
        assert read_count_keys() == [initial_key]


def test_existing_rides_are_preserved_when_prerequisite_step_fails(spark, warehouse):
    trips = make_df(spark, "trip_records", [trip(), trip()])
    facts_folder = warehouse.folder / TAXI_FACTS.name
    star_schema.store_rides(warehouse, trips, lit("day-1"), ["day-1"])
    files_before = list_data_files(facts_folder)

    def append_timestamps() -> None:
        star_schema.append_unseen_instants(warehouse, extract_trip_timestamps(trips))

    with stopping_at(Table, "append", make_table_matcher(TIME_TABLE)):
        star_schema.store_rides(
            warehouse, trips, lit("day-1"), ["day-1"], after=[append_timestamps]
        )
    assert files_before and list_data_files(facts_folder) == files_before

    star_schema.store_rides(
        warehouse, trips, lit("day-1"), ["day-1"], after=[append_timestamps]
    )
    assert [
        warehouse.table(spec).read().count() for spec in (TAXI_FACTS, TIME_TABLE)
    ] == [2, 2]


def test_zone_dimension_matches_latest_release_regardless_of_load_order(
    spark, warehouse
):
    trips = make_df(spark, "trip_records", [trip(pulocationid=1, dolocationid=1)])
    older_release = [make_zone(2, release="2021-04-01")]
    newer_release = [
        make_zone(1, "quay", "2021-04-08"),
        make_zone(2, None, "2021-04-08"),
    ]
    zones.write_baseline_zones(warehouse, make_df(spark, "zone_lookup", [make_zone(1)]))
    for release in (newer_release, older_release, older_release):
        zones.reload_zones(warehouse, make_df(spark, "zone_releases", release), trips)

    assert values(warehouse.table(TAXI_LOCATIONS).read(), "location_id", "zone") == [
        (1, "quay"),
        (2, None),
    ]
    change_log = (
        warehouse.table(zones.ZONE_CHANGES)
        .read()
        .withColumn("day", F.day("release_date"))
    )
    assert values(change_log, "day", "location_id", "change_type", "trips") == [
        (1, 1, "removed", 1),
        (1, 2, "added", 0),
        (8, 1, "added", 1),
        (8, 2, "changed", 0),
    ]


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(spark, warehouse):
    def upsert_batch(fetch_day: int, *rows: dict) -> None:
        fetched_rows = [
            {**row, "fetched_at": local_to_utc(f"2021-05-0{fetch_day}")} for row in rows
        ]
        observations.upsert_observations(
            warehouse, make_df(spark, "station_observations", fetched_rows)
        )

    newer_rows = [
        observation(temp_c=None),
        observation(temp_c=9, wspd=None),
        observation(None),
    ]
    upsert_batch(2, *newer_rows)
    with stopping_at(Table, "_publish"):
        upsert_batch(1, observation(temp_c=1))
    upsert_batch(2, *newer_rows)

    current_df = warehouse.table(observations.CURRENT_OBSERVATIONS).read()
    expected = [(9, None, local_to_utc("2021-05-02"), local_to_utc("2021-05-01"))]
    assert (
        values(current_df, "temp_c", "wspd", "fetched_at", "first_fetched_at")
        == expected
    )
    assert values(warehouse.table(QUARANTINED_OBSERVATIONS).read(), "reason") == [
        "no_time"
    ]


def test_upsert_quarantine_is_independent_of_batch_count(spark, awkward_dir, warehouse):
    null_timestamp_count = (
        Feeds(spark, awkward_dir)["station_observations"]
        .filter("valid_time_gmt IS NULL")
        .count()
    )
    for num_batches in (3, 1):
        incremental.upsert_weather_observations(
            spark, awkward_dir, warehouse, num_batches
        )
        assert (
            warehouse.table(QUARANTINED_OBSERVATIONS).read().count()
            == null_timestamp_count
        )


def test_new_observations_rewrite_only_partitions_with_changed_matches(
    spark, warehouse
):
    def load_and_list_files(
        load_key: str, pickup_times: list[str], observation_times: list[str]
    ) -> set[str]:
        rides = to_trip_facts(
            make_df(spark, "trip_records", list(map(trip, pickup_times)))
        ).withColumn("load_key", lit(load_key))
        weather = to_weather_facts(
            make_df(
                spark, "weather_observations", list(map(observation, observation_times))
            )
        )
        trip_weather.update_trip_weather(warehouse, rides, weather, [load_key])
        return list_data_files(warehouse.folder / trip_weather.TRIP_WEATHER.name)

    noon_times = [f"2021-04-0{day} 12:00" for day in (1, 2, 3)]
    rewritten_files = load_and_list_files(
        "first", noon_times, noon_times[:2]
    ) - load_and_list_files("second", [], ["2021-04-02 12:30", "2021-04-03 12:30"])
    assert [path.split("/")[0] for path in rewritten_files] == [
        "pickup_date=2021-04-03"
    ]


def test_next_day_weather_rematches_late_night_rides_without_rewriting_earlier_partitions(
    spark, warehouse
):
    def load_day(
        day: int, pickup_times: list[str], observation_times: list[str]
    ) -> None:
        trips = make_df(
            spark,
            "trip_records",
            [trip(f"2021-04-0{day} {time}") for time in pickup_times],
        )
        weather = make_df(
            spark,
            "weather_observations",
            [observation(f"2021-04-0{day} {time}") for time in observation_times],
        )
        rides = to_trip_facts(trips).withColumn("load_key", lit(f"day-{day}"))
        trip_weather.update_trip_weather(
            warehouse, rides, to_weather_facts(weather), [f"day-{day}"]
        )

    def read_matched_times() -> list:
        return values(trip_weather.read_trip_weather(warehouse), "time_column")

    load_day(1, ["12:00"], ["12:10"])
    first_day_files = list_data_files(warehouse.folder / trip_weather.TRIP_WEATHER.name)
    load_day(2, ["23:35", "23:59"], ["22:40"])
    assert read_matched_times() == [
        local_to_utc("2021-04-01 12:10"),
        local_to_utc("2021-04-02 22:40"),
    ]

    with stopping_at(Table, "_publish"):
        load_day(3, [], ["00:10"])
    load_day(3, [], ["00:10"])
    assert read_matched_times() == [
        local_to_utc("2021-04-01 12:10"),
        local_to_utc("2021-04-03 00:10"),
        local_to_utc("2021-04-03 00:10"),
    ]
    assert first_day_files < list_data_files(
        warehouse.folder / trip_weather.TRIP_WEATHER.name
    )

    load_day(2, [], [])
    assert read_matched_times() == [local_to_utc("2021-04-01 12:10")]


def test_daily_jobs_append_after_full_refresh_without_rewriting_files(
    spark, awkward_dir, warehouse
):
    loading.full_refresh(spark, awkward_dir, warehouse)
    files_before = list_data_files(warehouse.folder)
    incremental.daily_append_facts(spark, awkward_dir, warehouse, batches=1)
    incremental.extend_time_dimension(spark, awkward_dir, warehouse, batches=1)

    assert files_before < list_data_files(warehouse.folder)
    assert count_orphaned_time_keys(warehouse) == [0, 0, 0]


@pytest.mark.parametrize(
    "job",
    [
        incremental.daily_append_facts,
        incremental.extend_time_dimension,
        incremental.maintain_hourly_counts,
    ],
)
def test_job_is_idempotent_across_batch_counts(spark, awkward_dir, warehouse, job):
    first_run = values(job(spark, awkward_dir, warehouse, batches=3))
    assert values(job(spark, awkward_dir, warehouse, batches=1)) == first_run

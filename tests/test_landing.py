from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ridecast.loads import staging
from ridecast.loads.inferred import LandedFiles
from ridecast.loads.landing import LandingArea
from ridecast.model.tables import TAXI_LOCATIONS
from ridecast.plans.loading import land_trip_months
from ridecast.quality.landing_audits import build_load_report
from ridecast.session import create_scratch_folder
from ridecast.sources.csv_files import read_csv, write_csv
from ridecast.sources.files import Folder
from ridecast.sources.objects import put_objects, read_numbered_lines
from ridecast.sources.warehouse import Warehouse
from tests.rows import (
    parse_local_time,
    make_df,
    make_landing_lines,
    observation,
    record,
    make_response,
    trip,
    values,
)
from tests.support import list_data_files

TEXT_NUMBER_SCHEMA = {"text": "string", "number": "double"}
WEATHER_PREFIX = staging.WEATHER.prefix


@pytest.fixture
def area(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "landing [1]"))


def weather_line(time: int) -> str:
    return f"{time},3,1,80,1013.3,4.0,0.0,0,Cloudy"


def write_object(area: Folder, key: str, text: str) -> None:
    path = Path(area.path, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@given(
    st.lists(
        st.tuples(
            st.none() | st.text(min_size=1), st.none() | st.floats(allow_nan=False)
        ),
        min_size=20,
    )
)
@example(
    [
        (text, None)
        for text in [
            None,
            " ",
            '"',
            '""',
            "\\",
            '\\"',
            ",",
            "\n",
            "\r",
            "\r\n",
            "#",
            "NA",
            "\0",
            "﻿",
        ]
    ]
)
def test_csv_round_trip_is_lossless(spark, rows):
    folder = create_scratch_folder(spark, "csv") / "rows"
    source_df = make_df(spark, TEXT_NUMBER_SCHEMA, rows)
    write_csv(source_df, folder)
    assert values(read_csv(folder, TEXT_NUMBER_SCHEMA)) == values(source_df)


def test_read_fails_when_landed_value_does_not_match_schema(area):
    write_object(area, "zones/zones.csv", "a,b,c,d\nseven,North,Quay,Core\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        LandingArea(area).zones.read().collect()


def test_zone_read_uses_column_list_and_ignores_header(area):
    write_object(area, "zones/zones.csv", "borough,zone\nQuay,7\n")
    assert values(
        LandingArea(area).zones.read(("zone", "location_id")), "location_id", "zone"
    ) == [(7, "Quay")]


def test_landing_month_again_overwrites_only_its_partition(spark, area):
    trip_landing = LandingArea(area).trips
    february = date(2021, 2, 1)
    trip_landing.land(
        make_df(
            spark,
            "trip_records",
            [trip(vendorid=1), trip(vendorid=2, file_month=february)],
        )
    )
    january_files = list_data_files(trip_landing.months / "month_label=2021-01")

    trip_landing.land_month(
        make_df(
            spark,
            "trip_records",
            [trip(vendorid=3), trip(vendorid=4, file_month=february)],
        ),
        2021,
        2,
    )
    assert values(trip_landing.read(), "month_label", "vendorid") == [
        ("2021-01", 1),
        ("2021-02", 4),
    ]
    assert list_data_files(trip_landing.months / "month_label=2021-01") == january_files


def test_landing_conforms_column_names_and_types_to_declared_schema(spark, tmp_path):
    source_df = make_df(spark, "trip_records", [trip(fare="10.30")]).withColumnRenamed(
        "vendorid", "VendorID"
    )
    drifted_df = source_df.withColumns(
        {"fare_amount": source_df.fare_amount.cast("double"), "passenger_count": lit(2)}
    )
    drifted_df.write.partitionBy("file_month").parquet(
        str(tmp_path / "trip_records.parquet")
    )

    landed_trips = land_trip_months(spark, str(tmp_path))
    expected = [("2021-01", 1, 2.0, Decimal("10.30"))]
    assert (
        values(
            landed_trips, "month_label", "vendorid", "passenger_count", "fare_amount"
        )
        == expected
    )


def test_overlapping_date_ranges_overwrite_days_with_usable_response(spark, area):
    def make_daily_response(day: int, temperature: int) -> dict:
        return make_response(
            day, f"2021-01-0{day}", [record(observation(temp_c=temperature))]
        )

    weather_landing = LandingArea(area).station_weather
    weather_landing.land(
        make_df(
            spark,
            "station_responses",
            [make_daily_response(day, 1) for day in range(1, 6)],
        ),
        end=date(2021, 1, 4),
    )
    new_responses = [
        make_daily_response(1, 2),
        make_daily_response(2, 2),
        make_response(3, "2021-01-03", []),
        make_response(4, "2021-01-04", None),
        make_daily_response(5, 2),
    ]
    weather_landing.land(
        make_df(spark, "station_responses", new_responses),
        date(2021, 1, 2),
        date(2021, 1, 5),
    )

    numbered_df = weather_landing.read_numbered(date(2021, 1, 1), date(2021, 1, 5))
    assert values(numbered_df, "day_no", "temp_c") == [(1, 1), (2, 2), (4, 1), (5, 2)]
    assert values(weather_landing.read_unusable(), "response_id") == [4]


def test_overlapping_date_ranges_quarantine_unusable_response_once(spark, area):
    weather_landing = LandingArea(area).station_weather
    responses = [make_response(1, "2021-01-02", "")]
    for start_day in (1, 2):
        weather_landing.land(
            make_df(spark, "station_responses", responses), date(2021, 1, start_day)
        )
    assert values(weather_landing.read_unusable(), "response_id") == [1]


def test_start_date_after_end_date_lands_no_rows(spark, area):
    weather_landing = LandingArea(area).station_weather
    responses = [make_response(1, "2021-01-02", [record(observation())])]
    weather_landing.land(
        make_df(spark, "station_responses", responses),
        date(2021, 1, 3),
        date(2021, 1, 1),
    )
    assert weather_landing.read().isEmpty()


def test_bulk_load_reads_plain_files_by_prefix_and_quarantines_malformed_lines(
    warehouse, area
):
    # The malformed lines are synthetic test data.
    lines = [
        "renamed header",
        weather_line(1),
        "",
        weather_line(2).replace("4.0", "calm"),
        '3,"open',
        weather_line(1),
    ]
    write_object(area, f"{WEATHER_PREFIX}/run one/day_1.csv", "\r\n".join(lines))
    write_object(
        area, f"{WEATHER_PREFIX}_late.csv", f"{weather_line(8)}\n{weather_line(9)}\n"
    )
    write_object(
        area, "raw/weather/Elsewhere/day_1.csv", f"header\n{weather_line(7)}\n"
    )

    for _ in range(2):
        staging.bulk_load(warehouse, area, staging.WEATHER)
    nested_key = f"{WEATHER_PREFIX}/run one/day_1.csv"
    assert values(
        staging.read_staged(warehouse, staging.WEATHER), "object_key", "valid_time_gmt"
    ) == [
        (nested_key, 1),
        (nested_key, 1),
        (f"{WEATHER_PREFIX}_late.csv", 9),
    ]
    assert values(warehouse.table(staging.WEATHER.quarantine).read()) == [
        (nested_key, "bad wspd", lines[3]),
        (nested_key, "broken quoting", lines[4]),
        (nested_key, "wrong number of fields", ""),
    ]


def test_large_object_round_trips_in_chunks_without_losing_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    area = Folder(session, str(tmp_path / "area"))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    key = f"{WEATHER_PREFIX}/large.csv"
    lines_df = make_df(
        session,
        "landing_lines",
        make_landing_lines(key, *map(weather_line, range(301))),
    )

    put_objects(lines_df, area, lines_per_piece=100)
    staging.bulk_load(warehouse, area, staging.WEATHER)
    assert len(list_data_files(area / key)) == 4
    staged_df = staging.read_staged(warehouse, staging.WEATHER)
    assert values(staged_df, "object_key", "valid_time_gmt") == [
        (key, time) for time in range(1, 301)
    ]
    assert values(read_numbered_lines(area)) == values(lines_df)


def test_bulk_load_and_dry_run_handle_carriage_returns_consistently(
    spark, warehouse, area
):
    key = f"{WEATHER_PREFIX}/day.csv"
    lines_df = make_df(
        spark,
        "landing_lines",
        make_landing_lines(
            key, "\N{BOM}header", weather_line(1) + "\r", '2,,,,,,,,"Fog"\r'
        ),
    )
    put_objects(lines_df, area)
    assert Path(area.path, key).is_file() and values(
        read_numbered_lines(area)
    ) == values(lines_df)

    staging.bulk_load(warehouse, area, staging.WEATHER)
    assert values(staging.read_staged(warehouse, staging.WEATHER), "wx_phrase") == [
        "Cloudy\r"
    ]
    assert values(
        build_load_report(read_numbered_lines(area)),
        "malformed_lines",
        "first_bad_line",
    ) == [(1, 3)]


def test_infers_schema_for_landed_file(area):
    # The malformed last line is synthetic test data.
    write_object(
        area,
        "zones.csv",
        'id,area,since,"zone, short"\n7,1,2021-01-04 08:00:00,NA\n,2.5,," Quay"\n9,"3\n',
    )
    files = LandedFiles(area)
    inferred_df = files.table("zones.csv")
    assert inferred_df.dtypes == [
        ("id", "bigint"),
        ("area", "double"),
        ("since", "timestamp_ntz"),
        ("zone, short", "string"),
    ]
    assert values(inferred_df) == [
        (None, 2.5, None, " Quay"),
        (7, 1.0, parse_local_time("2021-01-04 08:00"), "NA"),
    ]
    assert values(files.non_records()) == [("zones.csv", 4, '9,"3')]


def test_large_integer_in_response_keeps_full_precision(spark, area):
    weather_landing = LandingArea(area).station_weather
    large_int = 2**53 + 1
    weather_landing.land(
        make_df(
            spark,
            "station_responses",
            [make_response(1, "2021-01-02", [{"valid_time_gmt": large_int}])],
        )
    )
    assert values(weather_landing.read(), "valid_time_gmt") == [large_int]


def test_zone_file_loads_directly_into_dimension_table(warehouse, area):
    write_object(
        area, f"{staging.ZONES.prefix}.csv", 'Id,B,Z,S\n7,"NA"," The ""Old"" Quay",\n'
    )
    staging.bulk_load(warehouse, area, staging.ZONES)
    assert values(warehouse.table(TAXI_LOCATIONS).read()) == [
        (7, "NA", ' The "Old" Quay', None)
    ]

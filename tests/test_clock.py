from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from ridecast.functions.clock import (
    calendar_fields,
    date_key,
    from_epoch_seconds,
    is_ambiguous,
    is_rush_hour,
    is_nonexistent_time,
    local_date,
    month_label,
    to_instant,
    to_wall_clock,
    utc_hour_start,
)
from tests.rows import parse_local_time, make_df, local_to_utc, values


def make_local_times_df(spark, *local_times):
    return make_df(
        spark,
        {"clock": "timestamp_ntz"},
        [(parse_local_time(local_time),) for local_time in local_times],
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_nonexistent_times_shift_forward_and_ambiguous_times_use_earlier_instant(
    spark, session_zone
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    times_df = make_local_times_df(
        session,
        "1969-12-31 18:59:59.999999",
        "2021-03-14 02:30",
        "2021-03-28 02:30",
        "2021-11-07 01:30",
    )
    assert values(times_df.select(to_instant("clock"))) == [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2021, 3, 14, 7, 30, tzinfo=UTC),
        datetime(2021, 3, 28, 6, 30, tzinfo=UTC),
        datetime(2021, 11, 7, 5, 30, tzinfo=UTC),
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe"])
def test_conversions_match_zoneinfo_for_full_year(spark, zone):
    local_times = [
        datetime(2021, 1, 1) + timedelta(minutes=30 * step) for step in range(365 * 48)
    ]

    def build_expected_row(local_time: datetime) -> tuple:
        fold0_utc, fold1_utc = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        round_tripped = fold0_utc.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        return (
            local_time,
            fold0_utc,
            round_tripped,
            round_tripped.date(),
            round_tripped != local_time,
            fold1_utc > fold0_utc,
        )

    instant = to_instant("clock", zone)
    columns = [
        to_wall_clock(instant, zone),
        local_date(instant, zone),
        is_nonexistent_time("clock", zone),
        is_ambiguous("clock", zone),
    ]
    assert values(
        make_local_times_df(spark, *local_times).select("clock", instant, *columns)
    ) == [build_expected_row(local_time) for local_time in local_times]


def test_calendar_fields_use_iso_week_calendar_year_and_sunday_as_zero(spark):
    times_df = make_local_times_df(spark, "2021-01-01 00:00", "2021-01-03 23:59")
    calendar_df = times_df.withColumns(calendar_fields("clock"))
    assert values(calendar_df.drop("clock")) == [
        (0, 1, 53, 1, 2021, 5),
        (23, 3, 53, 1, 2021, 0),
    ]


def test_rush_hour_applies_only_on_weekdays(spark):
    times_df = make_local_times_df(
        spark,
        "2021-01-04 06:59",
        "2021-01-04 07:00",
        "2021-01-08 18:59",
        "2021-01-09 08:00",
    )
    assert values(times_df.filter(is_rush_hour("clock"))) == [
        parse_local_time("2021-01-04 07:00"),
        parse_local_time("2021-01-08 18:59"),
    ]


def test_utc_hour_start_floors_pre_epoch_timestamps(spark):
    hour_df = make_local_times_df(spark, "1969-12-31 18:21").select(
        utc_hour_start(to_instant("clock"))
    )
    assert values(hour_df) == [local_to_utc("1969-12-31 18:00")]


def test_out_of_range_epoch_seconds_return_null(spark):
    seconds_df = make_df(spark, {"seconds": "bigint"}, [(2**62,), (-1,)])
    assert values(seconds_df.select(from_epoch_seconds("seconds"))) == [
        None,
        local_to_utc("1969-12-31 18:59:59"),
    ]


def test_labels_are_zero_padded(spark):
    day = lit(date(2021, 3, 4))
    assert values(spark.range(1).select(month_label(day), date_key(day))) == [
        ("2021-03", "20210304")
    ]

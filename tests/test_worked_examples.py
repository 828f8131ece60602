"""Test reports against hand-calculated results on small feeds."""

from datetime import date
from decimal import Decimal

import pytest

from ridecast.plans import checks, profiling, reports
from tests.rows import (
    NAN,
    make_delivery,
    local_to_utc,
    observation,
    trip,
    values,
    write_feeds,
)


def test_exposure_extends_one_hour_and_splits_at_midpoint_between_observations(
    spark, tmp_path
):
    weather = [
        observation("2021-01-04 08:00"),
        observation("2021-01-04 09:00", precip=1.0),
    ]
    trips = [
        trip(f"2021-01-04 {time}")
        for time in ("07:00", "08:30", "08:30:01", "10:00:01")
    ]
    data_dir = write_feeds(tmp_path, trip_records=trips, weather_observations=weather)
    # Dry from 07:00:00 to 08:30:00, and wet from 08:30:01 to 10:00:00.
    expected = [
        (False, 5401, 2, pytest.approx(7200 / 5401)),
        (True, 5400, 1, pytest.approx(2 / 3)),
    ]
    assert values(reports.rides_per_exposure_hour(spark, data_dir)) == expected


def test_peak_concurrency_includes_pickup_time_and_excludes_dropoff_time(
    spark, tmp_path
):
    rides = [
        ("08:00", 90),
        ("08:10", 10),
        ("08:20", 45),
        ("08:30", 0),
        ("09:00", 5),
        ("09:30", 5),
        ("11:00", -5),
    ]
    trips = [trip(f"2021-01-04 {time}", minutes) for time, minutes in rides]
    weather = [
        observation("2021-01-04 08:51"),
        observation("2021-01-04 09:51", precip=0.1),
    ]
    data_dir = write_feeds(tmp_path, trip_records=trips, weather_observations=weather)
    peaks_df = reports.peak_concurrent_rides(spark, data_dir)
    expected = [("08:00", 4, 2, False), ("09:00", 2, 3, True), ("11:00", 1, 0, None)]
    assert values(peaks_df) == [
        (local_to_utc(f"2021-01-04 {hour}"), *metrics) for hour, *metrics in expected
    ]


def test_redeliveries_are_compared_as_multisets(spark, tmp_path):
    corrected_trips = [
        trip(),
        trip(passenger_count=None),
        trip(total="21.50"),
        trip(total=None),
    ]
    deliveries = [
        *make_delivery(
            "2021-04-05",
            "2021-04-06",
            trip(),
            trip(),
            trip(passenger_count=NAN),
            trip(total="20.00"),
        ),
        *make_delivery("2021-04-05", "2021-04-07", *corrected_trips),
        *make_delivery("2021-04-05", "2021-04-08", *corrected_trips),
    ]
    changes = values(
        checks.redelivery_changes(
            spark, write_feeds(tmp_path, trip_deliveries=deliveries)
        )
    )
    assert [row[3:] for row in changes] == [
        (2, 2, 2, Decimal("-10.50"), False),
        (4, 0, 0, Decimal("0.00"), True),
    ]


def test_drift_is_kolmogorov_smirnov_distance_between_months(spark, tmp_path):
    january = date(2021, 1, 1)
    march = date(2021, 3, 1)
    trips = [
        trip(trip_distance=miles, passenger_count=None)
        for miles in (1.0, 2.0, 3.0, 4.0)
    ]
    trips += [
        trip(trip_distance=miles, file_month=march) for miles in (2.0, 9.0, None, NAN)
    ]
    assert values(
        profiling.monthly_profile_drift(
            spark, write_feeds(tmp_path, trip_records=trips)
        )
    ) == [
        (march, "fare_amount", january, 0.0, 0.0, 0.0),
        (march, "passenger_count", january, 0.0, 1.0, None),
        (march, "total_amount", january, 0.0, 0.0, 0.0),
        (march, "trip_distance", january, 0.5, 0.0, 0.5),
    ]

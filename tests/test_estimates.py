"""Tests for jobs with no SQL equivalent, validated against exact results, NumPy and held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from ridecast.analysis import estimation, forecasting
from ridecast.functions.clock import RUSH_HOURS
from ridecast.operators.distributions import QUARTILES
from ridecast.plans import inputs, modelling, profiling, reports
from ridecast.plans.sql import load_equivalent_sql
from ridecast.sources.feeds import Feeds
from tests.rows import (
    make_hourly_observations,
    local_to_utc,
    observation,
    make_response,
    trip,
    values,
    write_feeds,
    write_file,
)
from tests.support import run_duckdb_query

CUT_OFF = local_to_utc("2021-03-01")


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_duckdb_query(load_equivalent_sql(name), data_dir).to_pandas()


def load_hourly_study_data(data_dir: str) -> pd.DataFrame:
    by_zone = run_reference_query("zone_study_hours", data_dir)
    return by_zone.groupby(
        ["hour_start", "local_time", "wet", "temperature"], as_index=False
    ).rides.sum()


@pytest.fixture(scope="module")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    trips = run_reference_query("land_trip_months", data_dir)
    result = profiling.approx_trip_quartiles(spark, data_dir).collect()
    assert len(result) == 16 * (trips.month_label.nunique() + 1)
    for row in result:
        group = trips if row.period == "all" else trips[trips.month_label == row.period]
        sorted_values = np.sort(group[row.column_name].dropna().astype(float))
        assert row.present == len(sorted_values)
        for name, quantile in QUARTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            if row.present:
                assert (
                    np.abs(ranks - quantile * row.present).min()
                    <= 0.001 * row.present + 1
                )
            else:
                assert row[name] is None


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    trips = run_reference_query("land_trip_months", data_dir)
    for row in profiling.approx_distinct_counts(spark, data_dir).collect():
        group = trips if row.period == "all" else trips[trips.month_label == row.period]
        distinct_times = pd.concat(
            [group.tpep_pickup_datetime, group.tpep_dropoff_datetime]
        ).nunique()
        distinct_routes = len(
            group[["pulocationid", "dolocationid"]].dropna().drop_duplicates()
        )
        assert row.trips == len(group)
        assert (row.distinct_times, row.distinct_routes) == pytest.approx(
            (distinct_times, distinct_routes), rel=0.05
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(
    spark, medium_dir, tmp_path
):
    trips = spark.read.parquet(f"{medium_dir}/trip_records.parquet")
    trips.union(trips).repartition(3).write.parquet(
        str(tmp_path / "trip_records.parquet")
    )
    expected_df, actual_df = (
        profiling.approx_distinct_counts(spark, str(folder))
        for folder in (medium_dir, tmp_path)
    )
    assert values(expected_df.drop("trips")) == values(actual_df.drop("trips"))


def test_drops_columns_with_null_or_missing_values(spark, tmp_path):
    base_record = dict(
        whole=1, real=1, text="007", Text="x", flag=True, mixed=5, station_code="s"
    ) | {"a.b": 1}
    records = [
        {**base_record, "null": 1, "absent": 1},
        {**base_record, "real": 2.5, "mixed": "calm", "null": None, "rare": 1},
    ]
    responses = [
        make_response(1, "2021-01-04", records),
        make_response(2, "2021-01-05", ""),
    ]
    folder = write_feeds(tmp_path, station_responses=responses)
    complete_df = profiling.drop_incomplete_columns(spark, folder).drop("request_date")
    assert complete_df.columns == [
        "station_code",
        "Text",
        "a.b",
        "flag",
        "mixed",
        "real",
        "station_code_",
        "text_",
        "whole",
    ]
    assert values(complete_df) == [
        ("S1", "x", 1, True, "5", 1.0, "s", "007", 1),
        ("S1", "x", 1, True, "calm", 2.5, "s", "007", 1),
    ]


def test_sample_estimate_is_accurate_and_independent_of_partitioning(spark, large_dir):
    exact_counts = dict(
        values(reports.rides_per_hour_by_rain(spark, large_dir), "rain", "rides")
    )
    sample = values(modelling.sampled_rides_by_rain(spark, large_dir))
    for rain, sampled, estimated in sample:
        assert (
            estimated
            == 10 * sampled
            == pytest.approx(
                exact_counts[rain], abs=15 * exact_counts[rain] ** 0.5 + 30
            )
        )

    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert (
        values(modelling.sampled_rides_by_rain(single_partition_session, large_dir))
        == sample
    )
    assert values(modelling.sampled_rides_by_rain(spark, large_dir, seed=1)) != sample


def test_duplicate_rides_are_sampled_independently(spark, tmp_path):
    folder = write_feeds(
        tmp_path, trip_records=[trip()] * 10_000, weather_observations=[observation()]
    )
    dry, wet = values(
        modelling.sampled_rides_by_rain(spark, folder), "rain", "estimated_rides"
    )
    assert (dry[1], wet[1]) == (pytest.approx(10_000, abs=1500), 0)


def test_bootstrap_interval_is_close_to_numpy_reference(spark, medium_dir):
    hours = load_hourly_study_data(medium_dir)
    wet_dry_counts = pd.DataFrame(
        [hours.rides * hours.wet, hours.wet, hours.rides * ~hours.wet, ~hours.wet]
    ).T.astype(int)
    daily_totals = wet_dry_counts.groupby(hours.local_time.dt.date).sum().to_numpy()

    def compute_wet_dry_ratio(totals: np.ndarray) -> np.ndarray:
        return (totals[..., 0] / totals[..., 1]) / (totals[..., 2] / totals[..., 3])

    weights = np.random.default_rng(0).multinomial(
        len(daily_totals), np.full(len(daily_totals), 1 / len(daily_totals)), 50_000
    )
    low, high = np.percentile(
        compute_wet_dry_ratio(weights @ daily_totals), [2.5, 97.5]
    )
    result = modelling.rain_effect_interval(spark, medium_dir).first()
    assert (result.days, result.ratio) == pytest.approx(
        (len(daily_totals), compute_wet_dry_ratio(daily_totals.sum(axis=0)))
    )
    assert (result.ratio_low, result.ratio_high) == pytest.approx(
        (low, high), abs=0.05 * (high - low)
    )


def test_rain_multiplier_reproduces_observed_wet_rides_per_zone(spark, data_dir):
    def get_hour_of_week(df: pd.DataFrame) -> pd.Series:
        return df.local_time.dt.dayofweek * 24 + df.local_time.dt.hour

    hours = load_hourly_study_data(data_dir)
    by_zone = run_reference_query("zone_study_hours", data_dir)
    by_zone["share"] = get_hour_of_week(by_zone).map(
        hours.wet.groupby(get_hour_of_week(hours)).mean()
    )
    result = modelling.adjusted_rain_multiplier(spark, data_dir).collect()
    assert len(result) == by_zone.pickup_location_id.nunique()
    for row in result:
        zone_df = by_zone[by_zone.pickup_location_id == row.pickup_location_id]
        assert (row.rides, row.wet_rides) == (
            zone_df.rides.sum(),
            zone_df.rides[zone_df.wet].sum(),
        )
        if (
            zone_df.rides[zone_df.share == 1].sum()
            < row.wet_rides
            < zone_df.rides[zone_df.share > 0].sum()
        ):
            fitted = (
                zone_df.rides
                * row.multiplier
                * zone_df.share
                / (row.multiplier * zone_df.share + 1 - zone_df.share)
            )
            assert fitted.sum() == pytest.approx(row.wet_rides, rel=1e-10)
        else:
            assert row.multiplier is None


def test_regression_matches_numpy_least_squares(spark, data_dir):
    hours = load_hourly_study_data(data_dir)
    is_rush = (hours.local_time.dt.dayofweek < 5) & hours.local_time.dt.hour.isin(
        RUSH_HOURS
    )
    terms = dict(
        intercept=1,
        rain=hours.wet,
        rush=is_rush,
        rain_rush=hours.wet & is_rush,
        temperature=hours.temperature,
    )
    coefficients = np.linalg.lstsq(pd.DataFrame(terms).astype(float), hours.rides)[0]
    result = modelling.rain_rush_regression(spark, data_dir).collect()
    assert {row.term: row.coefficient for row in result} == pytest.approx(
        dict(zip(terms, coefficients))
    )
    assert {row.hours for row in result} == {len(hours)}


def test_regression_coefficients_are_null_when_temperature_and_rain_are_collinear(
    spark, tmp_path
):
    rain_by_hour = {
        "08:00": 0,
        "09:00": 1,
        "11:00": 0,
        "12:00": 1,
        "13:00": 1,
        "14:00": 0,
    }
    folder = write_feeds(
        tmp_path,
        trip_records=[trip(f"2021-01-04 {time}") for time in rain_by_hour],
        weather_observations=[
            observation(f"2021-01-04 {time}", wet, temp_c=wet + 3)
            for time, wet in rain_by_hour.items()
        ],
    )
    assert (
        values(modelling.rain_rush_regression(spark, folder), "coefficient", "hours")
        == [(None, 6)] * 5
    )


def test_ratio_and_multiplier_are_null_without_rain(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        trip_records=[trip()],
        weather_observations=[observation("2021-01-04 08:30")],
    )
    assert values(modelling.rain_effect_interval(spark, folder)) == [
        (1, None, None, None)
    ]
    assert values(modelling.adjusted_rain_multiplier(spark, folder)) == [
        (1, 1, 0, None)
    ]


def relative_forecast_error(spark, data_dir: str) -> float:
    by_zone = run_reference_query("zone_study_hours", data_dir)
    training = by_zone[by_zone.hour_start < CUT_OFF]
    held_out = by_zone[by_zone.hour_start >= CUT_OFF]
    zone_means = (
        training.groupby("pickup_location_id").rides.sum()
        / training.hour_start.nunique()
    )

    forecast = modelling.zone_demand_forecast(spark, data_dir).toArrow().to_pandas()
    assert len(forecast) == held_out.hour_start.nunique() * len(zone_means)
    assert (
        forecast.rides.sum()
        == held_out.rides[held_out.pickup_location_id.isin(zone_means.index)].sum()
    )
    assert (
        np.isfinite(forecast.predicted_rides).all()
        and (forecast.predicted_rides >= 0).all()
    )
    baseline = forecast.pickup_location_id.map(zone_means)
    return ((forecast.rides - forecast.predicted_rides) ** 2).sum() / (
        (forecast.rides - baseline) ** 2
    ).sum()


@pytest.mark.parametrize("folder, limit", [("small_dir", 1.1), ("large_dir", 0.6)])
def test_forecast_error_relative_to_zone_mean_baseline_is_within_limit(
    spark, request, folder, limit
):
    assert relative_forecast_error(spark, request.getfixturevalue(folder)) <= limit


def test_forecast_does_not_overfit_spike_of_duplicate_trips(spark, tmp_path):
    hourly_trips = [
        trip(pd.Timestamp("2021-02-15") + timedelta(hours=hour))
        for hour in range(24 * 21)
    ]
    folder = write_feeds(
        tmp_path,
        trip_records=hourly_trips + [trip("2021-02-16 08:00")] * 300,
        weather_observations=make_hourly_observations("2021-02-15", 24 * 21),
    )
    assert relative_forecast_error(spark, folder) <= 1.1


def test_forecast_captures_sharp_daily_peak(spark, tmp_path):
    hours = [
        pd.Timestamp("2021-02-15") + timedelta(hours=hour) for hour in range(24 * 21)
    ]
    folder = write_feeds(
        tmp_path,
        trip_records=[
            trip(hour) for hour in hours for _ in range(200 if hour.hour == 22 else 5)
        ],
        weather_observations=make_hourly_observations("2021-02-15", 24 * 21),
    )
    assert relative_forecast_error(spark, folder) <= 0.05


def test_row_keys_are_unique_across_partitions_with_same_file_name(spark, tmp_path):
    for month in (1, 2, 3):
        partition_dir = (
            tmp_path / "trip_records.parquet" / f"file_month=2021-0{month}-01"
        )
        write_file(partition_dir / "trips.parquet", "trip_records", [trip()] * 2)
    assert (
        Feeds(spark, str(tmp_path))
        .with_row_key("trip_records")
        .select("row_key")
        .distinct()
        .count()
        == 6
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir):
    def get_predictions(rides) -> tuple[list, list]:
        weather = inputs.city_weather(spark, small_dir)
        cutoff = date(2021, 3, 1)
        demand = forecasting.forecast_zone_demand(
            estimation.build_study_hours(rides, weather, "pickup_location_id"), cutoff
        )
        durations = (
            forecasting.predict_durations(rides, weather, cutoff)
            .drop("duration_seconds")
            .distinct()
        )
        return values(demand, "predicted_rides"), values(durations, "predicted_seconds")

    duration_filter = "dropoff_timestamp - pickup_timestamp BETWEEN INTERVAL 1 MINUTE AND INTERVAL 50 MINUTES"
    rides = inputs.rides(spark, small_dir).where(duration_filter)
    held_out = rides.where("pickup_time >= TIMESTAMP_NTZ '2021-03-01 00:00:00'")
    delayed_rides = held_out.withColumn(
        "dropoff_timestamp", held_out.dropoff_timestamp + timedelta(minutes=9)
    )
    for original, perturbed in zip(
        get_predictions(rides), get_predictions(rides.union(delayed_rides))
    ):
        assert np.allclose(original, perturbed, rtol=1e-9, atol=0)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_duration_model_outperforms_median_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rides = run_reference_query("trip_facts_without_ids", data_dir)
    duration_seconds = (
        rides.dropoff_timestamp - rides.pickup_timestamp
    ).dt.total_seconds()
    is_plausible = duration_seconds.between(60, 10800)
    is_training = rides.pickup_timestamp < CUT_OFF

    predictions = modelling.ride_duration_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(predictions.duration_seconds) == sorted(
        duration_seconds[is_plausible & ~is_training]
    )
    assert (
        np.isfinite(predictions.predicted_seconds).all()
        and (predictions.predicted_seconds > 0).all()
    )
    baseline_mae = (
        (
            predictions.duration_seconds
            - duration_seconds[is_plausible & is_training].median()
        )
        .abs()
        .mean()
    )
    assert (
        predictions.duration_seconds - predictions.predicted_seconds
    ).abs().mean() <= 0.6 * baseline_mae


def test_zone_clusters_converge_and_are_numbered_by_lowest_zone_id(spark, medium_dir):
    rides = run_reference_query("rides_with_zones", medium_dir)
    counts = pd.crosstab(rides.pickup_location_id, rides.pickup_time.dt.hour).loc[
        lambda df: df.sum(axis=1) >= 24
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters = (
        modelling.zone_demand_clusters(spark, medium_dir)
        .toPandas()
        .set_index("pickup_location_id")
        .sort_index()
    )
    assert clusters.rides.to_dict() == counts.sum(axis=1).to_dict()
    assert list(clusters.cluster_no.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(clusters.cluster_no).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1) + 1) == list(clusters.cluster_no)
    assert list(clusters.squared_distance) == pytest.approx(
        squared_distances.min(axis=1)
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (profiling.approx_trip_quartiles, 16),
        (profiling.approx_distinct_counts, 1),
        (profiling.drop_incomplete_columns, 0),
        (modelling.sampled_rides_by_rain, 2),
        (modelling.rain_effect_interval, 1),
        (modelling.adjusted_rain_multiplier, 0),
        (modelling.rain_rush_regression, 5),
        (modelling.zone_demand_forecast, 0),
        (modelling.ride_duration_model, 0),
        (modelling.zone_demand_clusters, 0),
    ],
)
def test_empty_feeds(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows

"""Jobs for statistical estimation, model fitting and prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridecast.analysis import estimation, forecasting, zones
from ridecast.model.trips import to_trip_facts
from ridecast.plans import inputs
from ridecast.sources.feeds import Feeds

# Default train/test split: models train on data before this local date and predict from it onward.
HOLDOUT_START_DATE = date(2021, 3, 1)


def _load_study_hours(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return estimation.build_study_hours(
        *inputs.read_rides_and_weather(spark, data_dir), *by
    )


def sampled_rides_by_rain(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the wet and dry ride counts from a 10% sample."""
    rides = to_trip_facts(
        Feeds(spark, data_dir).with_row_key("trip_records"), "row_key"
    )
    return estimation.estimate_counts_from_sample(
        rides, inputs.city_weather(spark, data_dir), col("row_key"), seed=seed
    )


def rain_effect_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the wet-to-dry ratio of rides per hour, resampling whole days."""
    return estimation.bootstrap_rain_ratio(
        _load_study_hours(spark, data_dir), seed=seed
    )


def adjusted_rain_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of rain on demand per zone, controlling for weekday and hour."""
    return estimation.estimate_rain_multipliers(
        _load_study_hours(spark, data_dir, "pickup_location_id")
    )


def rain_rush_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly ride counts on rain, rush hour, their interaction and temperature."""
    return estimation.fit_rain_rush_regression(_load_study_hours(spark, data_dir))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Model hourly demand per pickup zone from calendar and weather features, and predict the holdout hours."""
    return forecasting.forecast_zone_demand(
        _load_study_hours(spark, data_dir, "pickup_location_id"), held_out_from
    )


def ride_duration_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a ride duration model on distance, zones, time and weather, and score the holdout rides."""
    return forecasting.predict_durations(
        *inputs.read_rides_and_weather(spark, data_dir), held_out_from
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pickup zones into four clusters by daily demand profile."""
    return zones.cluster_zones_by_demand(inputs.rides(spark, data_dir))


def clip_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's inlier range of trip distances by iteratively removing outliers until none remain."""
    return zones.compute_inlier_distance_ranges(Feeds(spark, data_dir)["trip_records"])

"""Ride statistics by rain flag and coverage metrics for the ride-to-weather join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from ridecast.functions.clock import (
    HOUR,
    SECOND,
    local_date,
    micros_between,
    seconds_between,
)
from ridecast.model.matching import MATCH_TOLERANCE, with_nearest_weather
from ridecast.model.tables import OBSERVATION_COLUMNS
from ridecast.operators.distributions import summarize_value_counts, value_counts
from ridecast.operators.time_joins import ranked_band_join


def _gap_seconds() -> Column:
    return F.abs(seconds_between("pickup_timestamp", "time_column"))


def join_weather_candidates(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Join each ride to every observation within an hour of its pickup, adding ``gap_seconds`` and ``ranking``."""
    observations_df = weather_df.select(*OBSERVATION_COLUMNS)
    candidates_df = ranked_band_join(
        rides_df, observations_df, "pickup_timestamp", "time_column", MATCH_TOLERANCE
    )
    return candidates_df.withColumn("gap_seconds", _gap_seconds())


def compute_match_coverage(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Summarize weather matches per local pickup date: unmatched rides, match direction and time gap."""
    return (
        with_nearest_weather(rides_df, weather_df, how="left")
        .groupBy(local_date("pickup_timestamp").alias("pickup_date"))
        .agg(
            count("*").alias("rides"),
            expr("count_if(time_column IS NULL) AS unmatched"),
            expr("count_if(time_column < pickup_timestamp) AS matched_earlier"),
            expr("count_if(time_column = pickup_timestamp) AS matched_exactly"),
            expr("count_if(time_column > pickup_timestamp) AS matched_later"),
            avg(_gap_seconds()).alias("mean_gap_seconds"),
            F.max(_gap_seconds()).alias("max_gap_seconds"),
        )
    )


def summarize_rides_by_rain(matched_df: DataFrame) -> DataFrame:
    """Compute mean prices and exact median distance, duration and speed for wet and dry rides.

    Duration and speed include only rides with a positive duration, counted in ``timed_rides``.
    """
    duration_micros = micros_between("pickup_timestamp", "dropoff_timestamp")
    positive_duration = when(duration_micros > 0, duration_micros)
    metrics_df = matched_df.withColumns(
        {
            "seconds": positive_duration / SECOND,
            "mph": col("trip_distance") / (positive_duration / HOUR),
        }
    )
    counts_df = value_counts(
        metrics_df,
        ["fare_amount", "paid_amount", "trip_distance", "seconds", "mph"],
        ["rain"],
    )

    def get_statistic(statistic: str, col_name: str) -> Column:
        return F.max(when(col("column_name") == col_name, col(statistic)))

    return (
        summarize_value_counts(counts_df, ["rain", "column_name"], {"median": 0.5})
        .groupBy("rain")
        .agg(
            F.max("row_count").alias("rides"),
            get_statistic("mean", "fare_amount").alias("mean_fare"),
            get_statistic("mean", "paid_amount").alias("mean_paid"),
            get_statistic("median", "trip_distance").alias("median_distance"),
            get_statistic("present", "seconds").alias("timed_rides"),
            get_statistic("median", "seconds").alias("median_seconds"),
            get_statistic("median", "mph").alias("median_mph"),
        )
    )

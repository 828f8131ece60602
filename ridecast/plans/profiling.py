"""Jobs that profile the raw feeds to help decide what the model should include."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridecast.operators.distributions import describe, count_non_null_values
from ridecast.operators.frames import union_all
from ridecast.plans import inputs
from ridecast.quality import trip_audits, trip_profiles, weather_audits
from ridecast.schemas import FEEDS, WEATHER_MEASURES
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trips of each monthly file, selected deterministically."""
    return trip_profiles.get_first_trips_per_month(
        Feeds(spark, data_dir)["trip_records"]
    )


def trip_analysis_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten trip analysis columns with readable aliases; fail if any is missing from the files."""
    return trip_profiles.select_analysis_columns(
        Feeds(spark, data_dir).as_filed("trip_records")
    )


def assess_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and exact statistics per trip column, for all trips and for negative-amount trips."""
    return trip_profiles.profile_cohorts(Feeds(spark, data_dir)["trip_records"])


def approx_trip_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the numeric trip columns, per month and overall, in one pass."""
    return trip_profiles.approximate_quartiles(Feeds(spark, data_dir)["trip_records"])


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly cardinality sketches and use them to estimate distinct timestamp and route counts."""
    sketch_table = (warehouse or Warehouse.temporary(spark)).table(
        trip_profiles.MONTHLY_SKETCHES
    )
    sketch_table.replace_partitions(
        trip_profiles.build_monthly_sketches(Feeds(spark, data_dir)["trip_records"])
    )
    return trip_profiles.estimate_distinct_counts(sketch_table.read())


def monthly_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in passenger counts, distances and amounts between consecutive monthly files."""
    return trip_profiles.compute_monthly_drift(Feeds(spark, data_dir)["trip_records"])


def trips_missing_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips with a missing passenger count."""
    return trip_audits.find_missing_passenger_counts(
        Feeds(spark, data_dir)["trip_records"]
    )


def trips_with_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips with a negative fare or total."""
    return trip_audits.find_negative_amounts(Feeds(spark, data_dir)["trip_records"])


def negative_amount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether negative-amount trips are rare enough to drop, per month and overall."""
    return trip_audits.compute_negative_amount_share(
        Feeds(spark, data_dir)["trip_records"]
    )


def faulty_ride_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trips with no passengers against trips with no distance."""
    return trip_audits.build_passenger_distance_crosstab(
        Feeds(spark, data_dir)["trip_records"]
    )


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in every column of every feed, and flag the columns with no nulls."""
    counts = (
        count_non_null_values(df).select(lit(feed_name).alias("table_name"), "*")
        for feed_name, df in Feeds(spark, data_dir).named(*FEEDS).items()
    )
    return union_all(counts).withColumn("complete", col("present") == col("row_count"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics of each station's weather measures to detect faulty sensors or incorrect units."""
    return describe(
        inputs.read_station_observations(spark, data_dir),
        WEATHER_MEASURES,
        by=["station_code"],
    )


def flatten_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid responses, including superseded ones, into records of nine fields with readable aliases."""
    return weather_audits.flatten_response_records(
        Feeds(spark, data_dir).for_parsing("station_responses")
    )


def assess_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields in the raw weather responses and report their completeness per station."""
    return weather_audits.compute_field_completeness(
        Feeds(spark, data_dir).for_parsing("station_responses")
    )


def drop_incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw weather responses into records, keeping only the fields that are always populated."""
    return weather_audits.select_complete_fields(
        Feeds(spark, data_dir).for_parsing("station_responses")
    )


def phrase_versus_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weather phrases with measured precipitation to show what the rain flag includes and misses."""
    return weather_audits.compare_phrase_to_precipitation(
        inputs.read_station_observations(spark, data_dir)
    )

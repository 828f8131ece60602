"""Data quality jobs that validate staged data against the model's constraints and audit how it would load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridecast.loads.star_schema import load_star_schema
from ridecast.operators.frames import union_all
from ridecast.plans import inputs
from ridecast.quality import (
    constraints,
    delivery_audits,
    gate,
    landing_audits,
    trip_audits,
    weather_audits,
)
from ridecast.session import materialize
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each load name to the (observation feed, trip feed) pair that it stages.
STAGED_BY_LOAD = {
    "monthly": ("weather_observations", "trip_records"),
    "feeds": ("station_observations", "trip_deliveries"),
}


def staging_quality_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the three staging checks on both loads, reject loads that fail, and return all check results.

    If ``warehouse`` is provided and the monthly load passes, that load is written to the warehouse.
    """
    feeds = Feeds(spark, data_dir)
    results = materialize(
        union_all(
            gate.build_gate_report(feeds[observation_feed], feeds[trip_feed]).select(
                lit(load_name).alias("load_name"), "*"
            )
            for load_name, (observation_feed, trip_feed) in STAGED_BY_LOAD.items()
        )
    )
    for load_name, (observation_feed, trip_feed) in STAGED_BY_LOAD.items():
        try:
            gate.enforce_quality_gate(results.filter(col("load_name") == load_name))
        except gate.QualityGateError as error:
            log.error("%s: %s", load_name, error)
            continue
        if warehouse and load_name == "monthly":
            load_star_schema(warehouse, feeds[trip_feed], feeds[observation_feed])
    return results


def check_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each of the model's not-null and length constraints."""
    feeds = Feeds(spark, data_dir)
    return constraints.build_column_report(
        trips=feeds.named("trip_records", "trip_deliveries"),
        observations=feeds.named("weather_observations", "station_observations"),
        zones=feeds.named("zone_releases"),
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate or null observation times and zone IDs."""
    feeds = Feeds(spark, data_dir)
    observations = feeds.named("weather_observations", "station_observations")
    return constraints.build_primary_key_report(
        observations, feeds.named("zone_lookup")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly and daily feeds' timestamps and zone IDs missing from the monthly load's dimensions."""
    feeds = Feeds(spark, data_dir)
    return constraints.build_foreign_key_report(
        trips=feeds.named("trip_records", "trip_deliveries"),
        observations=feeds.named("weather_observations"),
        times_from=STAGED_BY_LOAD["monthly"],
        zones=feeds["zone_lookup"],
    )


def check_stored_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all primary and foreign keys of the stored model, building it first if it does not exist."""
    return constraints.build_stored_key_report(
        inputs.get_or_build_model(spark, data_dir, warehouse)
    )


def landing_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed object's target table and whether a strict load would accept it."""
    return landing_audits.build_load_report(
        Feeds(spark, data_dir).for_parsing("landing_lines")
    )


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed object's column names and types, to spot renamed headers and drifting types."""
    return landing_audits.infer_schemas(
        Feeds(spark, data_dir).for_parsing("landing_lines")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file's trip counts and amounts by load outcome."""
    return trip_audits.reconcile_trips(
        Feeds(spark, data_dir)["trip_records"], inputs.city_weather(spark, data_dir)
    )


def delivery_deadline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's trips arrived by 07:00 the next day, and how many rows were late."""
    return delivery_audits.build_deadline_report(
        Feeds(spark, data_dir)["trip_deliveries"]
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unchanged, added and removed rows for each redelivery of a service date."""
    return delivery_audits.diff_redeliveries(Feeds(spark, data_dir)["trip_deliveries"])


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trips, which the load counts as separate rides."""
    return trip_audits.find_duplicates(Feeds(spark, data_dir)["trip_records"])


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative-amount trips that reverse a charge, and the resulting overstated revenue in the fact table."""
    return trip_audits.match_reversals(Feeds(spark, data_dir)["trip_records"])


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's missing, out-of-month, nonexistent, ambiguous, reversed and overlong trip times."""
    return trip_audits.count_time_anomalies(Feeds(spark, data_dir)["trip_records"])


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each station's hourly time series."""
    return weather_audits.find_observation_gaps(
        inputs.read_station_observations(spark, data_dir)
    )

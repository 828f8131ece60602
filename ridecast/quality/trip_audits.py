"""Audits of the raw trips, covering rows that the load rejects and anomalies that it accepts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnull,
    last_day,
    least,
    lit,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from ridecast.functions.clock import (
    DAY,
    is_ambiguous,
    is_nonexistent_time,
    micros_between,
    month_label,
    start_of_month,
    to_instant,
)
from ridecast.functions.numbers import sum_money, nan_as_null
from ridecast.model.matching import with_nearest_weather
from ridecast.model.trips import (
    has_negative_amount,
    is_passenger_count_missing,
    rejection_reason,
)
from ridecast.operators.frames import nans_as_nulls
from ridecast.operators.layout import reduce_by_key, estimate_task_count
from ridecast.schemas import (
    MONEY_TOTAL,
    TRIP_COLUMNS,
    TRIP_LOCATION_COLUMNS,
    TRIP_TIME_COLUMNS,
)
from ridecast.session import materialize

# Suspect trips can be dropped without biasing the analyses as long as their share is below this threshold.
MAX_DROPPABLE_SHARE = 0.01


def find_missing_passenger_counts(trips: DataFrame) -> DataFrame:
    """Return trips with a missing passenger count. Zero is not treated as missing."""
    return nans_as_nulls(trips.filter(is_passenger_count_missing()))


def find_negative_amounts(trips: DataFrame) -> DataFrame:
    """Return trips with a negative fare or total amount."""
    return nans_as_nulls(trips.filter(has_negative_amount()))


def compute_negative_amount_share(trips: DataFrame) -> DataFrame:
    """Compute the share of negative-amount trips per month and overall (``all``), and whether they can be dropped."""
    file_counts = trips.groupBy("file_month").agg(
        count("*").alias("trips"),
        count_if(has_negative_amount()).alias("negative_trips"),
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("trips", "negative_trips")
    ]
    monthly_counts = file_counts.groupBy(month_label("file_month").alias("period")).agg(
        *totals
    )
    share = try_divide("negative_trips", "trips")
    period_counts = monthly_counts.unionByName(
        file_counts.agg(lit("all").alias("period"), *totals)
    )
    return period_counts.withColumns(
        {"share": share, "may_drop": share < MAX_DROPPABLE_SHARE}
    )


def build_passenger_distance_crosstab(trips: DataFrame) -> DataFrame:
    """Cross-tabulate trip count and mean fare by the sign of passenger count and distance, with ``all`` for totals."""

    def classify_sign(name: str) -> Column:
        value = nan_as_null(name)
        return (
            when(value > 0, "positive")
            .when(value == 0, "zero")
            .when(value < 0, "negative")
            .otherwise("missing")
        )

    dimensions = {
        "passenger_state": classify_sign("passenger_count"),
        "distance_state": classify_sign("trip_distance"),
    }
    group_totals = (
        trips.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("trips"),
            count("fare_amount").alias("fares"),
            F.sum("fare_amount").alias("fare_sum"),
        )
    )
    mean_fare = try_divide(F.sum("fare_sum").cast("double"), F.sum("fares"))
    cube = group_totals.cube(*dimensions).agg(
        grouping_id().alias("grain"),
        F.sum("trips").alias("trips"),
        mean_fare.alias("mean_fare"),
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("grain"))
    return cube.fillna("all").select(
        *dimensions, "trips", share.alias("share"), "mean_fare"
    )


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return each duplicated trip with its number of ``copies`` and the first and last file month it appears in.

    Row hashes are counted first, so only trips with a duplicate hash are compared on all columns.
    """
    spark = trips.sparkSession
    hashed_trips = nans_as_nulls(trips).withColumns(
        {"trip_hash": xxhash64(*TRIP_COLUMNS), "copies": lit(1)}
    )
    hash_counts = reduce_by_key(
        hashed_trips,
        ["trip_hash"],
        estimate_task_count(spark, trips.count()),
        copies=F.sum,
    )
    duplicate_hashes = materialize(hash_counts.filter("copies > 1"))
    candidates = hashed_trips.join(
        duplicate_hashes.select("trip_hash"), "trip_hash", "left_semi"
    )
    candidates_with_months = candidates.withColumns(
        dict.fromkeys(("first_month", "last_month"), col("file_month"))
    )
    num_tasks = estimate_task_count(
        spark, duplicate_hashes.agg(F.sum("copies")).first()[0] or 0
    )
    trip_counts = reduce_by_key(
        candidates_with_months,
        list(TRIP_COLUMNS),
        num_tasks,
        copies=F.sum,
        first_month=F.min,
        last_month=F.max,
    )
    return trip_counts.filter("copies > 1")


def match_reversals(trips: DataFrame) -> DataFrame:
    """Match reversals (trips with a negative total) one-to-one with the equal charges that they cancel.

    The fact table drops a reversal but keeps its charge, so it overstates revenue by ``cancelled_amount``.
    Only trips sharing a key hash with a reversal are counted, in a single aggregation with no pairwise join.
    """
    match_keys = [
        "vendorid",
        *TRIP_TIME_COLUMNS,
        *TRIP_LOCATION_COLUMNS,
        F.abs("total_amount").alias("amount"),
    ]
    hashed_trips = trips.filter("total_amount != 0").withColumn(
        "key_hash", xxhash64(*match_keys)
    )
    reversal_hashes = materialize(
        hashed_trips.filter("total_amount < 0").select("key_hash").distinct()
    )
    cancelled_amount = col("amount") * least("reversals", "charges")
    return (
        hashed_trips.join(reversal_hashes, "key_hash", "left_semi")
        .groupBy(*match_keys)
        .agg(
            expr("count_if(total_amount < 0) AS reversals"),
            expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("reversals > 0")
        .withColumn("cancelled_amount", cancelled_amount.cast(MONEY_TOTAL))
    )


def count_time_anomalies(trips: DataFrame) -> DataFrame:
    """Count trips with each type of timestamp anomaly per monthly file. A trip can have several anomalies."""
    pickup, dropoff = TRIP_TIME_COLUMNS
    duration = micros_between(to_instant(pickup), to_instant(dropoff))
    anomalies = {
        "null_times": isnull(pickup) | isnull(dropoff),
        "before_month": to_date(pickup) < start_of_month("file_month"),
        "after_month": to_date(pickup) > last_day("file_month"),
        "skipped_clock": is_nonexistent_time(pickup),
        "ambiguous_clock": is_ambiguous(pickup),
        "ends_before_start": duration < 0,
        "over_a_day": duration > DAY,
    }
    counts = (count_if(condition).alias(name) for name, condition in anomalies.items())
    return trips.groupBy("file_month").agg(count("*").alias("trips"), *counts)


def reconcile_trips(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Reconcile staged trip counts and amounts by outcome: ``matched``, or why the fact table or view excludes them."""
    staged_trips = trips.select(
        "file_month",
        "total_amount",
        rejection_reason().alias("reason"),
        to_instant("tpep_pickup_datetime").alias("pickup_timestamp"),
    )
    outcome = coalesce(
        "reason", when(isnull("time_column"), "no_weather").otherwise("matched")
    )
    return (
        with_nearest_weather(staged_trips, weather, how="left")
        .groupBy("file_month", outcome.alias("outcome"))
        .agg(count("*").alias("trips"), sum_money("total_amount").alias("paid_total"))
    )

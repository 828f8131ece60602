"""Data profiling for the raw trip files: column statistics and month-over-month drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from ridecast.functions.clock import month_label, start_of_month
from ridecast.model.trips import has_negative_amount
from ridecast.operators.distributions import (
    QUARTILES,
    compare_distributions,
    summarize_value_counts,
    value_counts,
)
from ridecast.operators.frames import (
    nans_as_nulls,
    select_renamed,
    union_all,
    create_df_from_values,
)
from ridecast.schemas import (
    TRIP_COLUMNS,
    TRIP_LOCATION_COLUMNS,
    TRIP_NUMERIC_COLUMNS,
    TRIP_TIME_COLUMNS,
)
from ridecast.session import materialize
from ridecast.sources.warehouse import TableSpec

ALL_PERIODS_LABEL = "all"

# Maps the raw columns used by the analyses to readable names.
ANALYSIS_COLUMNS = {
    "tpep_pickup_datetime": "pickup_timestamp",
    "tpep_dropoff_datetime": "dropoff_timestamp",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "pulocationid": "pickup_location_id",
    "dolocationid": "drop_off_location_id",
    "ratecodeid": "rate_code",
    "payment_type": "payment_type",
    "fare_amount": "fare_amount",
    "total_amount": "paid_amount",
}

DRIFT_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

# A KLL quantile sketch of this size has a rank error of at most about 0.04 percent.
_QUANTILE_SKETCH_SIZE = 8192
# A theta sketch of 2 ** 14 hashes is exact up to that many distinct values, with about 0.8 percent error beyond.
_DISTINCT_SKETCH_BITS = 14

MONTHLY_SKETCHES = TableSpec(
    "monthly_sketches",
    {"period": "string", "trips": "bigint", "times": "binary", "routes": "binary"},
    partition_by=("period",),
)


def select_analysis_columns(trips: DataFrame) -> DataFrame:
    """Select and rename the ten analysis columns. Fails if any of them is missing."""
    return nans_as_nulls(select_renamed(trips, ANALYSIS_COLUMNS))


def get_first_trips_per_month(trips: DataFrame, limit: int = 5) -> DataFrame:
    """Return each monthly file's first ``limit`` trips with their ``row_no``, ordered by pickup, then other columns.

    A first pass over just the pickup dates finds the cutoff by which each file has enough trips, so that
    only trips up to that date are sorted on all columns.
    """
    pickup_day = coalesce(unix_date(to_date("tpep_pickup_datetime")), lit(2**31 - 1))
    daily_counts = trips.groupBy("file_month", pickup_day.alias("day")).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("file_month").orderBy("day")
    ) - col("count")
    candidate_days = daily_counts.withColumn("before", preceding_count).filter(
        col("before") < limit
    )
    cutoff_days = materialize(
        candidate_days.groupBy("file_month").agg(F.max("day").alias("last_day"))
    )

    candidates = nans_as_nulls(
        trips.join(cutoff_days, "file_month").filter(pickup_day <= col("last_day"))
    )
    sort_order = [
        asc_nulls_last(name)
        for name in dict.fromkeys(["tpep_pickup_datetime", *TRIP_COLUMNS])
    ]
    row_no = row_number().over(Window.partitionBy("file_month").orderBy(*sort_order))
    return candidates.select(
        "file_month", row_no.alias("row_no"), *TRIP_COLUMNS
    ).filter(col("row_no") <= limit)


def profile_cohorts(trips: DataFrame) -> DataFrame:
    """Compute non-null counts and exact statistics per column, for all trips and for those with a negative amount.

    Both cohorts are computed in a single scan. Non-numeric columns get counts only.
    """
    non_null_markers = {
        name: when(isnotnull(name), 0)
        for name in TRIP_COLUMNS
        if name not in TRIP_NUMERIC_COLUMNS
    }
    numeric_df = trips.withColumns(
        {**non_null_markers, "is_negative": has_negative_amount()}
    )
    counts = value_counts(numeric_df, list(TRIP_COLUMNS), ["is_negative"])

    # Add a zero count for every column so that an empty cohort still appears in the result.
    placeholders = create_df_from_values(
        trips.sparkSession, "column_name", TRIP_COLUMNS
    ).withColumns({"is_negative": lit(True), "copies": lit(0)})
    cohorts = when(col("is_negative"), lit([ALL_PERIODS_LABEL, "negative"])).otherwise(
        lit([ALL_PERIODS_LABEL])
    )
    cohort_counts = (
        union_all([counts, placeholders])
        .withColumn("cohort", explode(cohorts))
        .groupBy("cohort", "column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    is_numeric = col("column_name").isin(*TRIP_NUMERIC_COLUMNS)
    statistics = ("mean", "std", "min_value", *QUARTILES, "max_value")
    return summarize_value_counts(cohort_counts, ["cohort", "column_name"]).select(
        "cohort",
        "column_name",
        col("row_count").alias("cohort_rows"),
        "present",
        *(when(is_numeric, col(name)).alias(name) for name in statistics),
    )


def compute_monthly_drift(
    trips: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift between consecutive monthly files."""
    counts = materialize(value_counts(trips, columns, ["file_month"]))
    months = counts.select("file_month", "column_name").distinct()
    previous_month = lag("file_month").over(
        Window.partitionBy("column_name").orderBy("file_month")
    )
    month_pairs = (
        months.withColumn("previous_month", previous_month)
        .filter("previous_month IS NOT NULL")
        .withColumn("month", explode(array("file_month", "previous_month")))
    )
    group_keys = ["file_month", "column_name", "previous_month"]
    paired_counts = (
        counts.withColumnRenamed("file_month", "month")
        .join(month_pairs, ["month", "column_name"])
        .groupBy(*group_keys, "value")
        .agg(
            expr("sum(if(month = file_month, copies, 0)) AS copies"),
            expr("sum(if(month = previous_month, copies, 0)) AS previous_copies"),
        )
    )
    return compare_distributions(paired_counts, group_keys)


def approximate_quartiles(trips: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the numeric columns for each month and for the whole table.

    Each value is added to one fixed-size KLL sketch, and the monthly sketches are merged for the whole table.
    """

    def build_sketch(name: str) -> Column:
        return expr(
            f"struct('{name}', count({name}), kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE}))"
        )

    monthly_sketches = (
        trips.selectExpr(
            "file_month",
            *(
                f"nanvl(double({name}), NULL) AS {name}"
                for name in TRIP_NUMERIC_COLUMNS
            ),
        )
        .groupBy("file_month")
        .agg(array(*map(build_sketch, TRIP_NUMERIC_COLUMNS)).alias("columns"))
        .select(
            explode(array(month_label("file_month"), lit(ALL_PERIODS_LABEL))).alias(
                "period"
            ),
            "columns",
        )
        .select("period", inline("columns").alias("column_name", "present", "sketch"))
    )
    placeholders = create_df_from_values(
        trips.sparkSession, "column_name", TRIP_NUMERIC_COLUMNS
    ).withColumns({"period": lit(ALL_PERIODS_LABEL), "present": lit(0)})
    merged_sketches = (
        union_all([monthly_sketches, placeholders])
        .groupBy("period", "column_name")
        .agg(
            F.sum("present").alias("present"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quartiles = {
        name: when(
            col("present") > 0,
            kll_sketch_get_quantile_double("sketch", lit(probability)),
        )
        for name, probability in QUARTILES.items()
    }
    return merged_sketches.withColumns(quartiles).drop("sketch")


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Build the ``MONTHLY_SKETCHES`` rows: small, mergeable sketches of each month's distinct times and routes."""

    def build_sketch(*columns: str) -> Column:
        not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        return theta_sketch_agg(
            when(expr(not_null_sql), xxhash64(*columns)), _DISTINCT_SKETCH_BITS
        )

    return (
        trips.groupBy(start_of_month("file_month").alias("period"))
        .agg(
            count("*").alias("trips"),
            theta_union(
                *map(build_sketch, TRIP_TIME_COLUMNS), _DISTINCT_SKETCH_BITS
            ).alias("times"),
            build_sketch(*TRIP_LOCATION_COLUMNS).alias("routes"),
        )
        .withColumn("period", month_label("period"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct times and routes per month and overall, using only the monthly sketches."""

    def estimate_distinct(name: str) -> Column:
        merged_sketch = theta_union_agg(name, _DISTINCT_SKETCH_BITS)
        return coalesce(theta_sketch_estimate(merged_sketch), lit(0)).alias(
            f"distinct_{name}"
        )

    totals = [
        coalesce(F.sum("trips"), lit(0)).alias("trips"),
        estimate_distinct("times"),
        estimate_distinct("routes"),
    ]
    overall = sketches.agg(lit(ALL_PERIODS_LABEL).alias("period"), *totals)
    return sketches.groupBy("period").agg(*totals).unionByName(overall)

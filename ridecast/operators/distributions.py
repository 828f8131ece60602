"""Exact statistics for numeric columns, computed from value counts.

Spark's ``percentile`` buffers every distinct value of a group in one task's memory. Here the counts
are partially aggregated before the shuffle and ranked in parallel, which scales to very large groups
and heavily skewed values. NaN is treated as missing throughout.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from ridecast.functions.numbers import log_scale_bin, nan_as_null
from ridecast.operators.frames import has_values
from ridecast.operators.ordered import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value per group and column in a single pass.

    Returns ``by``, ``column_name``, ``value`` and its count, ``copies``. Missing values are grouped under null.
    """
    values = expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")
    return (
        df.select(*by, posexplode(values).alias("_column", "value"))
        .groupBy(*by, "_column", nan_as_null("value").alias("value"))
        .agg(count("*").alias("copies"))
        .select(
            *by,
            lit(list(columns))[col("_column")].alias("column_name"),
            "value",
            "copies",
        )
    )


def summarize_value_counts(
    counts_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute summary statistics from the value counts of each ``by`` group.

    Returns ``row_count``, ``present``, ``mean``, sample ``std``, ``min_value``, the quantiles and
    ``max_value``. Quantile p is linearly interpolated at zero-based position p * (present - 1).
    """
    weighted_df = counts_df.selectExpr(
        "*", "if(value IS NULL, NULL, copies) AS weight", "value * copies AS mass"
    )
    cumulative_df = with_running_totals(
        weighted_df, ["weight", "mass"], "value", log_scale_bin("value"), by
    )
    mean_sql = "try_divide(mass_in_all, weight_in_all)"

    def build_quantile_sql(probability: float) -> str:
        position = f"(weight_in_all - 1) * {probability}D"
        lower = f"min(value) FILTER (WHERE weight_so_far > floor({position}))"
        upper = f"min(value) FILTER (WHERE weight_so_far > ceil({position}))"
        return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"

    statistics = {
        "row_count": "sum(copies)",
        "present": "coalesce(sum(weight), 0)",
        "mean": f"max({mean_sql})",
        "std": f"sqrt(try_divide(sum(weight * pow(value - {mean_sql}, 2)), sum(weight) - 1))",
        "min_value": "min(value)",
        **{
            name: build_quantile_sql(probability)
            for name, probability in quantiles.items()
        },
        "max_value": "max(value)",
    }
    return cumulative_df.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in statistics.items())
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``summarize_value_counts`` statistics per ``by`` group and numeric column."""
    return summarize_value_counts(value_counts(df, columns, by), [*by, "column_name"])


def compare_distributions(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare two samples, given ``value``, ``copies`` and ``previous_copies`` for each ``by`` group.

    Returns the fraction of missing values in each sample, and ``distribution_gap``: the maximum difference
    between the empirical CDFs of their non-null values (the Kolmogorov-Smirnov statistic).
    """
    is_present = col("value").isNotNull()
    weighted_df = counts_df.withColumns(
        {
            "now": when(is_present, col("copies")),
            "then": when(is_present, col("previous_copies")),
        }
    )
    cumulative_df = with_running_totals(
        weighted_df, ["now", "then"], "value", log_scale_bin("value"), by
    )
    cdf_diff = try_divide("now_so_far", "now_in_all") - try_divide(
        "then_so_far", "then_in_all"
    )

    def compute_null_rate(count_col: str) -> Column:
        return try_divide(
            F.sum(when(is_present, 0).otherwise(col(count_col))), F.sum(count_col)
        )

    return cumulative_df.groupBy(*by).agg(
        compute_null_rate("copies").alias("missing_share"),
        compute_null_rate("previous_copies").alias("previous_missing_share"),
        F.max(F.abs(cdf_diff)).alias("distribution_gap"),
    )


def count_non_null_values(df: DataFrame) -> DataFrame:
    """Return ``column_name``, the table's ``row_count`` and the non-missing count, ``present``, for each column."""
    counts = array(*(count_if(has_values(df, name)) for name in df.columns))
    return (
        df.agg(
            count("*").alias("row_count"),
            map_from_arrays(lit(df.columns), counts).alias("_counts"),
        )
        .select(explode("_counts").alias("column_name", "present"), "row_count")
        .select("column_name", "row_count", "present")
    )

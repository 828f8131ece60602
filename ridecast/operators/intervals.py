"""Sum events over time intervals without generating every interval-event pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    struct,
    unix_micros,
)

from ridecast.functions.clock import HOUR, WEEK
from ridecast.functions.numbers import floor_div
from ridecast.operators.frames import union_all
from ridecast.operators.ordered import with_running_totals
from ridecast.operators.time_joins import range_lookup
from ridecast.session import materialize

_ENDPOINTS = ("start", "end")


def sum_within_intervals(
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    events_df: DataFrame,
    time_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum every ``events_df`` column except ``time_col`` over each interval from ``start_col`` to ``end_col``.

    ``events_df`` must have one row per timestamp. Both endpoints are inclusive, and an interval that ends
    before it starts is empty. The result is pre-aggregated: each row contains ``by``, the sums, and the
    number of ``intervals`` it represents.

    Each sum is the running total at the end minus the running total just before the start. Both are looked
    up in two parts, within the hour and across all prior hours, so cost is independent of interval length.
    """
    amount_cols = [name for name in events_df.columns if name != time_col]
    events_df = events_df.withColumn("_at", unix_micros(time_col)).withColumn(
        "_hour", floor_div("_at", HOUR)
    )
    exclusive_start = unix_micros(start_col) - 1
    endpoints_df = intervals_df.select(
        *by,
        exclusive_start.alias("start"),
        greatest(unix_micros(end_col), exclusive_start).alias("end"),
    )
    grouped_df = materialize(
        _sum_within_boundary_hours(endpoints_df, events_df, amount_cols, by)
    )

    boundary_hours_df = grouped_df.select(
        explode(array("start_hour", "end_hour")).alias("_hour")
    )
    hourly_df = (
        union_all([boundary_hours_df, events_df])
        .groupBy("_hour")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
    )
    totals_df = with_running_totals(
        hourly_df.fillna(0), amount_cols, "_hour", floor_div("_hour", WEEK // HOUR)
    )
    prior_totals_df = totals_df.select(
        "_hour",
        struct(*(expr(f"{name}_so_far - {name} AS {name}") for name in amount_cols)),
    )
    for endpoint in _ENDPOINTS:
        grouped_df = grouped_df.join(
            prior_totals_df.toDF(f"{endpoint}_hour", f"before_{endpoint}"),
            f"{endpoint}_hour",
        )
    sum_exprs = (
        f"{name} + before_end.{name} - before_start.{name} AS {name}"
        for name in amount_cols
    )
    return grouped_df.selectExpr(*by, *sum_exprs, "intervals")


def _sum_within_boundary_hours(
    endpoints_df: DataFrame,
    events_df: DataFrame,
    amount_cols: list[str],
    by: Sequence[str],
) -> DataFrame:
    hour_window = Window.partitionBy("_hour").orderBy("_at")
    ranges_df = events_df.select(
        col("_hour").alias("range_block"),
        col("_at").alias("range_start"),
        (coalesce(lead("_at").over(hour_window), col("_at") + HOUR) - 1).alias(
            "range_end"
        ),
        struct(
            *(F.sum(name).over(hour_window).alias(name) for name in amount_cols)
        ).alias("so_far"),
    )
    for endpoint in _ENDPOINTS:
        endpoints_df = range_lookup(
            endpoints_df,
            col(endpoint),
            ranges_df.withColumnRenamed("so_far", f"at_{endpoint}"),
            HOUR,
            "left",
        )
    return endpoints_df.groupBy(
        *by,
        *(
            floor_div(endpoint, HOUR).alias(f"{endpoint}_hour")
            for endpoint in _ENDPOINTS
        ),
        *(
            expr(f"nvl(at_end.{name}, 0) - nvl(at_start.{name}, 0) AS {name}")
            for name in amount_cols
        ),
    ).agg(count("*").alias("intervals"))

"""Audits of the daily trip feed: delivery timeliness and changes introduced by redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    make_dt_interval,
    max_by,
    to_date,
    when,
)

from ridecast.functions.clock import DAY, seconds_between, time_bucket, to_instant
from ridecast.functions.numbers import sum_money
from ridecast.operators.frames import nans_as_nulls
from ridecast.operators.ordered import with_previous_values
from ridecast.schemas import DELIVERY_KEY, TRIP_COLUMNS
from ridecast.session import materialize

# The local hour of the next morning by which a day's trips are due.
DEADLINE_HOUR = 7


def build_deadline_report(
    deliveries: DataFrame, deadline_hour: int = DEADLINE_HOUR
) -> DataFrame:
    """Report delivery timeliness and late-arriving rows for every date from the first service date to the last.

    A row is late if it is in a service date's final delivery but has an earlier pickup date.
    """
    is_late = to_date("tpep_pickup_datetime") < col("service_date")
    daily_stats = (
        deliveries.groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("final_rows"), count_if(is_late).alias("late_rows"))
        .groupBy("service_date")
        .agg(
            count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
            *(
                max_by(name, "delivered_at").alias(name)
                for name in ("final_rows", "late_rows")
            ),
        )
    )
    date_range = deliveries.selectExpr(
        "sequence(min(service_date), max(service_date)) AS dates"
    )
    next_midnight = date_add("service_date", 1).cast("timestamp_ntz")
    deadline = to_instant(next_midnight + make_dt_interval(hours=lit(deadline_hour)))
    is_on_time = col("first_delivered_at") <= deadline
    return (
        date_range.select(explode("dates").alias("service_date"))
        .join(daily_stats, "service_date", "left")
        .fillna(0)
        .select(
            "service_date",
            "deliveries",
            "first_delivered_at",
            coalesce(is_on_time, lit(False)).alias("on_time"),
            when(is_on_time, 0)
            .otherwise(seconds_between(deadline, "first_delivered_at"))
            .alias("seconds_late"),
            "final_rows",
            "late_rows",
        )
    )


def diff_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows between consecutive deliveries of each service date.

    Trips have no primary key, so deliveries are compared as multisets and a correction counts as one removal
    and one addition. Dates with a single delivery are filtered out before the trips are shuffled.
    """
    delivery_keys = deliveries.select(*DELIVERY_KEY).distinct()
    delivery_day = time_bucket("delivered_at", DAY)
    delivery_pairs = materialize(
        with_previous_values(
            delivery_keys,
            ["delivered_at"],
            "delivered_at",
            delivery_day,
            ["service_date"],
        )
        .filter("previous_delivered_at IS NOT NULL")
        .withColumn("arrival", explode(array("delivered_at", "previous_delivered_at")))
    )
    group_keys = [*DELIVERY_KEY, "previous_delivered_at"]
    trip_counts = (
        nans_as_nulls(deliveries)
        .withColumnRenamed("delivered_at", "arrival")
        .join(delivery_pairs, ["service_date", "arrival"])
        .groupBy(*group_keys, *TRIP_COLUMNS)
        .agg(
            expr("count_if(arrival = delivered_at) AS now"),
            expr("count_if(arrival != delivered_at) AS before"),
        )
    )
    changes = trip_counts.groupBy(*group_keys).agg(
        expr("sum(least(now, before)) AS rows_kept"),
        expr("sum(greatest(now - before, 0)) AS rows_added"),
        expr("sum(greatest(before - now, 0)) AS rows_removed"),
        sum_money(expr("total_amount * (now - before)")).alias("paid_change"),
    )
    return changes.withColumn("is_replay", expr("rows_added = 0 AND rows_removed = 0"))

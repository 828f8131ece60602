"""Incrementally maintain ride counts per pickup hour and zone as deliveries add, replace and remove trips.

Each delivery's contribution per hour and zone is stored as a partial aggregate alongside the summary.
Affected months are recomputed from those small aggregates, so trips are read only once, and batches
may be replayed or arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from ridecast.functions.clock import (
    HOUR,
    wall_clock_from_micros,
    wall_clock_to_micros,
    is_in_dates,
    start_of_month,
)
from ridecast.functions.numbers import floor_to, sum_money
from ridecast.loads.daily import get_latest_delivery_keys
from ridecast.model.trips import is_ride
from ridecast.schemas import DELIVERY_KEY, MONEY_TOTAL
from ridecast.session import materialized
from ridecast.sources.warehouse import TableSpec, Warehouse

HOURLY_COUNTS = TableSpec(
    "hourly_counts",
    {
        "pickup_hour": "timestamp_ntz",
        "pickup_location_id": "bigint",
        "rides": "bigint",
        "paid_total": MONEY_TOTAL,
        "month": "date",
    },
    partition_by=("month",),
)
CONTRIBUTIONS = TableSpec(
    "hourly_contributions",
    {"service_date": "date", "delivered_at": "timestamp", **HOURLY_COUNTS.columns},
    partition_by=("month",),
)


def initialize_hourly_counts(warehouse: Warehouse, trips: DataFrame) -> None:
    """Rebuild the summary from baseline trips that no delivery will replace."""
    null_delivery_key = {
        name: lit(None).cast(CONTRIBUTIONS.columns[name]) for name in DELIVERY_KEY
    }
    contributions = warehouse.table(CONTRIBUTIONS)
    contributions.overwrite(
        _compute_contributions(trips.filter(is_ride()).withColumns(null_delivery_key))
    )
    warehouse.table(HOURLY_COUNTS).overwrite(contributions.read())


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge complete deliveries into the summary, counting only the latest delivery for each service date."""
    contributions = warehouse.table(CONTRIBUTIONS)
    with materialized(_compute_contributions(deliveries)) as incoming:
        service_dates = [
            day for (day,) in incoming.select("service_date").distinct().collect()
        ]
        is_affected_date = is_in_dates("service_date", service_dates)
        contributions.append(
            incoming.subtract(contributions.read().filter(is_affected_date))
        )

    stored = contributions.read()
    affected_months = contributions.partitions_of(stored.filter(is_affected_date))
    counts = (
        contributions.read_partitions(affected_months)
        .join(
            get_latest_delivery_keys(stored).toDF("service_date", "latest"),
            "service_date",
            "left",
        )
        .filter("delivered_at <=> latest AND rides > 0")
        .groupBy("month", "pickup_hour", "pickup_location_id")
        .agg(F.sum("rides").alias("rides"), sum_money("paid_total").alias("paid_total"))
    )
    warehouse.table(HOURLY_COUNTS).replace_partitions(
        counts, even_if_empty=affected_months
    )


def _compute_contributions(trips: DataFrame) -> DataFrame:
    """Aggregate ride counts and payments by delivery, pickup hour and zone.

    Non-ride trips collapse into one row with a null hour, so a delivery with no rides is still recorded.
    """
    hour = when(is_ride(), floor_to(wall_clock_to_micros("tpep_pickup_datetime"), HOUR))
    zone = when(is_ride(), col("pulocationid"))
    return (
        trips.groupBy(
            *DELIVERY_KEY, hour.alias("pickup_hour"), zone.alias("pickup_location_id")
        )
        .agg(
            count(zone).alias("rides"),
            sum_money(when(is_ride(), col("total_amount"))).alias("paid_total"),
        )
        .withColumn("pickup_hour", wall_clock_from_micros(col("pickup_hour")))
        .withColumn(
            "month", start_of_month(coalesce(to_date("pickup_hour"), "service_date"))
        )
    )

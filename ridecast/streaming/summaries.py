"""Streaming queries that incrementally update summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ridecast.functions.clock import (
    HOUR,
    MINUTE,
    local_date,
    start_of_month,
    to_wall_clock,
)
from ridecast.functions.numbers import floor_to, sum_money, truncating_div
from ridecast.model.matching import with_nearest_weather
from ridecast.model.trips import (
    has_negative_amount,
    has_negative_distance,
    has_required_values,
    is_passenger_count_missing,
    to_trip_facts,
)
from ridecast.quality.trip_audits import MAX_DROPPABLE_SHARE
from ridecast.schemas import DELIVERY_KEY, MONEY_TOTAL
from ridecast.sources.warehouse import TableSpec, Warehouse
from ridecast.streaming.sinks import summary_writer

WINDOW_STEP = 15 * MINUTE
_DELIVERY_COUNTERS = (
    "trips",
    "negative_distances",
    "negative_amounts",
    "missing_passengers",
    "missing_required",
)

MOVING_ZONE_COUNTS = TableSpec(
    "moving_zone_counts",
    {
        "window_start": "timestamp",
        "pickup_location_id": "bigint",
        "rides": "bigint",
        "paid_total": MONEY_TOTAL,
        "local_date": "date",
    },
    partition_by=("local_date",),
)
DELIVERY_QUALITY = TableSpec(
    "delivery_quality",
    {
        "service_date": "date",
        "delivered_at": "timestamp",
        **dict.fromkeys(_DELIVERY_COUNTERS, "bigint"),
        "verdict": "string",
        "month": "date",
    },
    partition_by=("month",),
)
DAILY_RAIN_RATES = TableSpec(
    "daily_rain_rates",
    {
        "pickup_date": "date",
        "rain": "boolean",
        **dict.fromkeys(("rides", "hours", "rides_per_hour"), "bigint"),
        "hour_bits": "int",
        "month": "date",
    },
    partition_by=("month",),
)


def moving_counts_writer(trips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that aggregates rides and revenue per pickup zone in one-hour windows sliding by 15 minutes."""
    agg_exprs = [
        F.sum("rides").alias("rides"),
        sum_money("paid_total").alias("paid_total"),
    ]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "pickup_location_id", "local_date").agg(
            *agg_exprs
        )

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate into 15-minute buckets so that only the totals are exploded into four windows.
        buckets = batch_df.groupBy("quarter", "pickup_location_id").agg(*agg_exprs)
        starts = sequence(
            col("quarter") - (HOUR - WINDOW_STEP), "quarter", lit(WINDOW_STEP)
        )
        windows = buckets.withColumn("at", explode(starts)).withColumn(
            "window_start", timestamp_micros("at")
        )
        return windows.withColumn("local_date", local_date("window_start")).drop(
            "quarter", "at"
        )

    pickups = to_trip_facts(trips).select(
        floor_to(unix_micros("pickup_timestamp"), WINDOW_STEP).alias("quarter"),
        "pickup_location_id",
        lit(1).alias("rides"),
        col("paid_amount").alias("paid_total"),
    )
    return summary_writer(
        pickups, warehouse, MOVING_ZONE_COUNTS, aggregate, summarize_batch
    )


def delivery_quality_writer(
    deliveries: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that maintains data quality counters and a running verdict for each delivery.

    The verdict is ``fail`` for any negative distance, ``warn`` for too many negative amounts to drop, else ``pass``.
    """
    violations = [
        has_negative_distance(),
        has_negative_amount(),
        is_passenger_count_missing(),
        ~has_required_values(),
    ]
    conditions = dict(zip(_DELIVERY_COUNTERS, [lit(True), *violations]))
    counters = [
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    ]
    verdict = (
        when(col("negative_distances") > 0, "fail")
        .when(col("negative_amounts") / col("trips") >= MAX_DROPPABLE_SHARE, "warn")
        .otherwise("pass")
    )

    def aggregate(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*DELIVERY_KEY).agg(
            *(F.sum(name).alias(name) for name in _DELIVERY_COUNTERS)
        )
        return totals.withColumns(
            {"verdict": verdict, "month": start_of_month("service_date")}
        )

    return summary_writer(
        deliveries.select(*DELIVERY_KEY, *counters),
        warehouse,
        DELIVERY_QUALITY,
        aggregate,
    )


def rain_rates_writer(
    trips: DataFrame, weather: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer of wet and dry rides per hour by local date, joining streaming trips to static weather facts.

    Observed hours are stored in a bitmask, so an hour that spans micro-batches is counted once.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        daily_totals = df.groupBy("pickup_date", "rain").agg(
            F.sum("rides").alias("rides"), bit_or("hour_bits").alias("hour_bits")
        )
        hours = bit_count("hour_bits").cast("bigint")
        return daily_totals.withColumns(
            {
                "hours": hours,
                "rides_per_hour": truncating_div("rides", hours),
                "month": start_of_month("pickup_date"),
            }
        )

    matched = with_nearest_weather(to_trip_facts(trips), weather).withColumn(
        "clock", to_wall_clock("pickup_timestamp")
    )
    pickups = matched.selectExpr(
        "date(clock) AS pickup_date",
        "rain",
        "1 AS rides",
        "shiftleft(1, hour(clock)) AS hour_bits",
    )
    return summary_writer(pickups, warehouse, DAILY_RAIN_RATES, aggregate)

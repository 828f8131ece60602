"""Time series analyses of rides and weather: daily summaries, rain onsets, interval overlap and concurrency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    to_date,
)

from ridecast.functions.clock import (
    HOUR,
    MINUTE,
    WEEK,
    local_date,
    micros_between,
    time_bucket,
)
from ridecast.functions.numbers import floor_div, floor_to, sum_money
from ridecast.model.tables import OBSERVATION_COLUMNS
from ridecast.model.weather import (
    aggregate_hourly_weather,
    is_rain,
    aggregate_rain_by_timestamp,
)
from ridecast.operators.frames import union_all
from ridecast.operators.intervals import sum_within_intervals
from ridecast.operators.ordered import with_running_totals, with_previous_values
from ridecast.operators.time_joins import band_join
from ridecast.schemas import MONEY_TOTAL
from ridecast.session import materialize
from ridecast.sources.warehouse import TableSpec

DAILY_SUMMARY = TableSpec(
    "daily_rides_and_weather",
    {
        "local_date": "date",
        "rides": "bigint",
        "paid_total": MONEY_TOTAL,
        "observations": "bigint",
        "mean_temperature": "double",
        "wet_share": "double",
        "rides_7d": "bigint",
        "rides_week_before": "bigint",
    },
    sort_by=("local_date",),
)


def build_daily_summary(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Summarize rides, revenue and weather for each local date with data, plus 7-day rolling and lagged ride counts."""
    daily_rides_df = rides_df.groupBy(to_date("pickup_time").alias("local_date")).agg(
        count("*").alias("rides"), F.sum("paid_amount").alias("paid")
    )
    daily_weather_df = (
        weather_df.select(*OBSERVATION_COLUMNS)
        .distinct()
        .groupBy(local_date("time_column").alias("local_date"))
        .agg(
            count("*").alias("observations"),
            avg("temperature").alias("temperature"),
            avg(is_rain().cast("int")).alias("wet_share"),
        )
    )

    # Replicate each day's totals to the following seven days to avoid an unpartitioned window.
    lagged_df = daily_rides_df.withColumn("age", explode(sequence(lit(0), lit(7))))
    daily_dfs = [
        lagged_df.withColumn("local_date", date_add("local_date", "age")),
        daily_weather_df.withColumn("age", lit(0)),
    ]
    return (
        union_all(daily_dfs)
        .groupBy("local_date")
        .agg(
            expr("sum(rides) FILTER (WHERE age = 0) AS rides"),
            sum_money(expr("if(age = 0, paid, NULL)")).alias("paid_total"),
            F.max("observations").alias("observations"),
            F.max("temperature").alias("mean_temperature"),
            F.max("wet_share").alias("wet_share"),
            expr("sum(rides) FILTER (WHERE age < 7) AS rides_7d"),
            expr("sum(rides) FILTER (WHERE age = 7) AS rides_week_before"),
        )
        .filter("rides > 0 OR observations > 0")
        .fillna(0, ["rides", "observations", "rides_7d", "rides_week_before"])
    )


def find_rain_onsets(weather_df: DataFrame) -> DataFrame:
    """Return the ``onset_time`` of each wet report whose previous report was dry and at most an hour earlier."""
    reports_df = aggregate_rain_by_timestamp(weather_df)
    lagged_df = with_previous_values(
        reports_df,
        ["time_column", "wet"],
        "time_column",
        time_bucket("time_column", WEEK),
    )
    is_within_hour = micros_between("previous_time_column", "time_column") <= HOUR
    return lagged_df.filter(
        expr("wet AND NOT previous_wet") & is_within_hour
    ).selectExpr("time_column AS onset_time")


def compute_onset_response(
    rides_df: DataFrame, weather_df: DataFrame, window_hours: int = 3
) -> DataFrame:
    """Compute hourly rides and revenue for ``window_hours`` hours before and after each rain onset."""
    onsets_df = find_rain_onsets(weather_df)
    joined_df = band_join(
        rides_df,
        onsets_df,
        "pickup_timestamp",
        "onset_time",
        timedelta(hours=window_hours),
    )
    hour_offset = floor_div(
        micros_between("onset_time", "pickup_timestamp"), HOUR
    ).cast("int")
    ride_offsets_df = joined_df.select(
        "onset_time",
        hour_offset.alias("hour_offset"),
        "paid_amount",
        lit(1).alias("ride"),
    )
    offset_grid_df = onsets_df.withColumn(
        "hour_offset", explode(lit(list(range(-window_hours, window_hours))))
    )
    return (
        union_all([ride_offsets_df, offset_grid_df])
        .groupBy("onset_time", "hour_offset")
        .agg(count("ride").alias("rides"), sum_money("paid_amount").alias("paid_total"))
        .filter(col("hour_offset") < window_hours)
    )


def count_rides_spanning_reports(
    rides_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Count the rides that span any weather report and those that span a wet report, per local pickup date."""
    reports_df = aggregate_rain_by_timestamp(weather_df).selectExpr(
        "time_column", "1 AS reports", "int(wet) AS wet"
    )
    dated_rides_df = rides_df.withColumn("pickup_date", local_date("pickup_timestamp"))
    interval_totals_df = sum_within_intervals(
        dated_rides_df,
        "pickup_timestamp",
        "dropoff_timestamp",
        reports_df,
        "time_column",
        ["pickup_date"],
    )
    return interval_totals_df.groupBy("pickup_date").agg(
        expr("sum(intervals) AS rides"),
        expr("sum(if(reports > 0, intervals, 0)) AS rides_with_report"),
        expr("sum(if(wet > 0, intervals, 0)) AS rides_with_rain"),
        expr("sum(reports * intervals) AS reports_covered"),
    )


def compute_peak_concurrency(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute the pickup count, peak concurrent rides at any pickup, and rain flag for each UTC hour with a pickup.

    Uses a sweep line: pickups and drop-offs are netted per timestamp and accumulated within each minute in
    parallel. Only each minute's net change and peak are then combined across the full time range.
    """
    delta_sql = "int(dropoff_timestamp > pickup_timestamp)"
    events_df = rides_df.selectExpr(
        f"""inline(array(
            struct(unix_micros(pickup_timestamp) AS moment, 1 AS pickups, {delta_sql} AS change),
            struct(unix_micros(dropoff_timestamp) AS moment, 0 AS pickups, -{delta_sql} AS change)))"""
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("pickups", "change")]
    net_changes_df = (
        events_df.groupBy("moment")
        .agg(*agg_exprs)
        .withColumn("minute", floor_to("moment", MINUTE))
    )
    minute_stats_df = (
        net_changes_df.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("minute").orderBy("moment")),
        )
        .groupBy("minute")
        .agg(*agg_exprs, expr("max(level) FILTER (WHERE pickups > 0) AS peak"))
    )
    hourly_df = (
        with_running_totals(
            materialize(minute_stats_df),
            ["change"],
            "minute",
            floor_div("minute", WEEK),
        )
        .filter("pickups > 0")
        .groupBy(timestamp_micros(floor_to("minute", HOUR)).alias("hour_start"))
        .agg(
            F.sum("pickups").alias("pickups"),
            expr("max(change_so_far - change + peak) AS peak_rides"),
        )
    )
    return hourly_df.join(
        aggregate_hourly_weather(weather_df).selectExpr("hour_start", "wet AS rain"),
        "hour_start",
        "left",
    )

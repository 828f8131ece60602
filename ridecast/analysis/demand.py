"""Rides per hour under different weather conditions.

``matched_df`` is always the output of ``with_nearest_weather``. The naive rate divides rides by the number of
local hours in which they occur. An hour with both wet and dry rides counts in full for both groups and an hour
without rides for neither, which understates the rarer condition; ``compute_exposure_rates`` has no such bias.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    try_divide,
    unix_micros,
    when,
)

from ridecast.functions.clock import (
    HOUR,
    SECOND,
    calendar_fields,
    wall_clock_from_micros,
    is_rush_hour,
    local_micros,
    weekday,
)
from ridecast.functions.numbers import floor_div, floor_to, truncating_div
from ridecast.model.dimensions import with_zone
from ridecast.model.matching import (
    MATCH_TOLERANCE,
    read_trip_weather_view,
    with_nearest_weather,
)
from ridecast.model.tables import OBSERVATION_COLUMNS, TIME_TABLE
from ridecast.model.weather import (
    FACT_COLUMN_MAPPING,
    is_rain,
    normalize_weather_phrase,
    with_local_clock_as_utc,
)
from ridecast.operators.frames import union_all, create_df_from_values, with_share
from ridecast.operators.time_joins import nearest_join, build_nearest_ranges
from ridecast.schemas import WEATHER_MEASURES
from ridecast.session import materialize
from ridecast.sources.warehouse import Warehouse

TEMPERATURE_BAND = 5
# Inclusive upper bound for light precipitation, in millimetres per hour.
LIGHT_RAIN_LIMIT = 2.5


def _pickup_wall_clock_hour() -> Column:
    """Truncate the pickup time to the local hour, so an hour repeated by a DST change counts once."""
    return floor_to(local_micros("pickup_timestamp"), HOUR)


def count_hourly_rides(
    matched_df: DataFrame, group_cols: Sequence[str], hour_bucket: Column | None = None
) -> DataFrame:
    """Count ``rides`` by ``group_cols`` and wall-clock ``pickup_hour``. Hours without rides are omitted."""
    hour_bucket = _pickup_wall_clock_hour() if hour_bucket is None else hour_bucket
    counts_df = matched_df.groupBy(*group_cols, hour_bucket.alias("pickup_hour")).agg(
        count("*").alias("rides")
    )
    return counts_df.withColumn(
        "pickup_hour", wall_clock_from_micros(col("pickup_hour"))
    )


def aggregate_hourly_rate(hourly_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate hourly counts by ``group_cols`` into ``rides``, ``hours`` and ``rides_per_hour`` (rounded down)."""
    totals_df = hourly_df.groupBy(*group_cols).agg(
        F.sum("rides").alias("rides"), count("*").alias("hours")
    )
    return totals_df.withColumn("rides_per_hour", truncating_div("rides", "hours"))


def compute_rides_per_hour(
    matched_df: DataFrame, group_cols: Sequence[str] = ("rain",)
) -> DataFrame:
    """Compute the naive rate by ``group_cols``."""
    return aggregate_hourly_rate(count_hourly_rides(matched_df, group_cols), group_cols)


def count_rides_by_calendar_hour(matched_df: DataFrame) -> DataFrame:
    """Count ``rides`` by rain flag and local year, month, day and hour."""
    hourly_df = count_hourly_rides(matched_df, ["rain"]).withColumns(
        calendar_fields("pickup_hour")
    )
    return hourly_df.select("rain", "year", "month", "day", "hour", "rides")


def compute_monthly_rates_from_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compute the naive rate by month and rain flag, using calendar fields from the stored time dimension.

    Rides are pre-aggregated by pickup timestamp so that hot keys do not skew the join.
    """
    pickup_counts_df = (
        read_trip_weather_view(warehouse)
        .groupBy(is_rain().alias("rain"), "pickup_timestamp")
        .count()
    )
    joined_df = pickup_counts_df.join(
        warehouse.table(TIME_TABLE).read(),
        col("pickup_timestamp") == col("time_column"),
    )
    hourly_df = joined_df.groupBy("year", "month", "day", "hour", "rain").agg(
        F.sum("count").alias("rides")
    )
    return aggregate_hourly_rate(hourly_df, ["year", "month", "rain"])


def compute_rate_by_rain_and_rush_hour(matched_df: DataFrame) -> DataFrame:
    """Compute the naive rate by rain flag and rush hour."""
    return aggregate_hourly_rate(
        count_hourly_rides(matched_df, ["rain"]).withColumn(
            "rush", is_rush_hour("pickup_hour")
        ),
        ["rain", "rush"],
    )


def compute_rate_by_weather_class(
    rides_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compute the naive rate and ``share`` of rides for each normalized weather phrase."""
    matched_df = with_nearest_weather(
        rides_df, weather_df, weather_class=normalize_weather_phrase("classification")
    )
    rates_df = compute_rides_per_hour(matched_df, ["weather_class"]).withColumnRenamed(
        "weather_class", "classification"
    )
    return with_share(rates_df, "rides")


def compute_rate_by_temperature_and_intensity(matched_df: DataFrame) -> DataFrame:
    """Compute the naive rate by temperature band and precipitation intensity (``none``, ``light`` or ``heavy``)."""
    is_light = col("precipitation") <= LIGHT_RAIN_LIMIT
    band_cols = {
        "temperature_from": floor_to(col("temperature").cast("int"), TEMPERATURE_BAND),
        "intensity": when(~is_rain(), "none")
        .when(is_light, "light")
        .otherwise("heavy"),
    }
    return compute_rides_per_hour(matched_df.withColumns(band_cols), list(band_cols))


def compute_rate_by_clock_mode(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute the naive rate with correct weather times (``instant``) and local times stored as UTC (``as_written``).

    The ``as_written`` time zone error matches each ride to the weather four or five hours later and counts UTC hours.
    """
    observations_df = weather_df.select(*OBSERVATION_COLUMNS)
    weather_by_mode = {
        "instant": observations_df,
        "as_written": with_local_clock_as_utc(observations_df),
    }
    all_modes_df = union_all(
        df.withColumn("clock_mode", lit(mode)) for mode, df in weather_by_mode.items()
    )
    pickups_df = rides_df.select(
        "pickup_timestamp", explode(lit(list(weather_by_mode))).alias("clock_mode")
    )
    matched_df = nearest_join(
        pickups_df,
        all_modes_df,
        "pickup_timestamp",
        "time_column",
        MATCH_TOLERANCE,
        by=["clock_mode"],
    )

    utc_hour = floor_to(unix_micros("pickup_timestamp"), HOUR)
    hour_bucket = when(
        col("clock_mode") == "instant", _pickup_wall_clock_hour()
    ).otherwise(utc_hour)
    group_cols = ["clock_mode", "rain"]
    return aggregate_hourly_rate(
        count_hourly_rides(
            matched_df.withColumn("rain", is_rain()), group_cols, hour_bucket
        ),
        group_cols,
    )


def _sum_wet_and_dry(value_sql: str, suffix: str) -> list[Column]:
    return [
        expr(f"sum(if(rain, {value_sql}, 0)) AS wet_{suffix}"),
        expr(f"sum(if(rain, 0, {value_sql})) AS dry_{suffix}"),
    ]


def _build_rate_and_ratio_columns() -> dict[str, Column]:
    wet_rate = try_divide("wet_rides", "wet_hours")
    dry_rate = try_divide("dry_rides", "dry_hours")
    return {
        "wet_rate": wet_rate,
        "dry_rate": dry_rate,
        "ratio": try_divide(wet_rate, dry_rate),
    }


def compute_rain_effect_by_hour_of_week(matched_df: DataFrame) -> DataFrame:
    """Compare wet and dry demand within each weekday and hour to control for the timing of rain."""
    return (
        count_hourly_rides(matched_df, ["rain"])
        .groupBy(
            weekday("pickup_hour").alias("weekday"), hour("pickup_hour").alias("hour")
        )
        .agg(*_sum_wet_and_dry("rides", "rides"), *_sum_wet_and_dry("1", "hours"))
        .withColumns(_build_rate_and_ratio_columns())
        .select(
            "weekday",
            "hour",
            "wet_rides",
            "wet_hours",
            "dry_rides",
            "dry_hours",
            "ratio",
        )
    )


def compute_rain_effect_by_zone(
    matched_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Compute wet and dry ride rates per pickup zone, using citywide wet and dry hours as denominators."""
    pickups_df = matched_df.select(
        "rain", "pickup_location_id", _pickup_wall_clock_hour().alias("hour")
    )
    subtotals_df = pickups_df.groupingSets(
        [["rain", "pickup_location_id"], ["rain", "hour"]], *pickups_df.columns
    ).count()

    # The hourly subtotals have a null zone, so they aggregate into one row with the citywide hour counts.
    agg_exprs = [
        *_sum_wet_and_dry("count", "rides"),
        *_sum_wet_and_dry("int(hour IS NOT NULL)", "hours"),
    ]
    totals_df = materialize(subtotals_df.groupBy("pickup_location_id").agg(*agg_exprs))
    city_hours = {
        name: totals_df.agg(F.max(name)).scalar() for name in ("wet_hours", "dry_hours")
    }
    rates_df = (
        totals_df.filter("pickup_location_id IS NOT NULL")
        .withColumns(city_hours)
        .withColumns(_build_rate_and_ratio_columns())
    )
    return (
        with_zone(rates_df, zones_df, "pickup")
        .withColumnsRenamed({"pickup_borough": "borough", "pickup_zone": "zone"})
        .select(
            "pickup_location_id",
            "borough",
            "zone",
            "wet_rides",
            "dry_rides",
            "wet_rate",
            "dry_rate",
            "ratio",
        )
    )


def compute_exposure_rates(
    rides_df: DataFrame, weather_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Compute rides per hour of wet and dry exposure time over the interval ``[start, end)``.

    Each second is assigned the weather that a pickup at that second would match. Exposure is computed from
    the bounds of each observation's time range, without enumerating individual seconds.
    """
    ranges_df = build_nearest_ranges(
        weather_df.select(*OBSERVATION_COLUMNS), "time_column", MATCH_TOLERANCE
    )
    first_micros = greatest("range_start", unix_micros(start))
    last_micros = least("range_end", unix_micros(end) - 1)
    seconds = when(
        start < end,
        greatest(
            floor_div(last_micros, SECOND) - floor_div(first_micros - 1, SECOND), lit(0)
        ),
    )
    exposure_df = ranges_df.select(
        is_rain().alias("rain"), seconds.alias("seconds"), lit(0).alias("rides")
    )

    in_period = (col("pickup_timestamp") >= start) & (col("pickup_timestamp") < end)
    counts_df = (
        with_nearest_weather(rides_df, weather_df)
        .groupBy("rain")
        .agg(count_if(in_period).alias("rides"))
    )
    return (
        union_all([exposure_df, counts_df])
        .groupBy("rain")
        .agg(F.sum("seconds").alias("exposure_seconds"), F.sum("rides").alias("rides"))
        .filter("exposure_seconds > 0")
        .withColumn(
            "rides_per_hour", col("rides") * (HOUR / SECOND) / col("exposure_seconds")
        )
    )


def compute_weather_correlation(matched_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of hourly rides against each measure's hourly mean."""

    def build_mean_sql(col_name: str) -> str:
        # Floating-point error from averaging equal doubles could give a constant measure nonzero variance.
        return (
            f"if(min({col_name}) = max({col_name}), min({col_name}), avg({col_name}))"
        )

    means_sql = ", ".join(
        f"'{measure}', {build_mean_sql(FACT_COLUMN_MAPPING[measure])}"
        for measure in WEATHER_MEASURES
    )
    hourly_df = matched_df.groupBy(_pickup_wall_clock_hour()).agg(
        count("*").alias("rides"), expr(f"map({means_sql}) AS means")
    )
    covariance_sql = "if(min(mean) < max(mean) AND min(rides) < max(rides), covar_pop(mean, rides), NULL)"
    return (
        hourly_df.select("rides", explode("means").alias("measure", "mean"))
        .unionByName(
            create_df_from_values(matched_df.sparkSession, "measure", WEATHER_MEASURES),
            allowMissingColumns=True,
        )
        .groupBy("measure")
        .agg(
            count("rides").alias("hours"),
            expr(
                f"try_divide({covariance_sql}, stddev_pop(mean) * stddev_pop(rides)) AS correlation"
            ),
            expr(f"try_divide({covariance_sql}, var_pop(mean)) AS slope"),
        )
    )

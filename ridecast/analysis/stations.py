"""Per-station weather time series. No step requires a station's full series in a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from ridecast.functions.clock import HOUR, WEEK, from_epoch_seconds
from ridecast.functions.numbers import floor_to
from ridecast.model.tables import OBSERVATION_COLUMNS
from ridecast.model.weather import REPORT_INTERVAL_SECONDS, is_rain, epoch_day
from ridecast.operators.frames import has_values
from ridecast.operators.ordered import collapse_consecutive_runs


def find_rain_spells(observations_df: DataFrame) -> DataFrame:
    """Find runs of consecutive wet reports per station. A dry report or a gap of over an hour ends a run.

    Takes staged rows because only a report's timestamp and precipitation are required.
    """
    reports_df = (
        observations_df.filter(
            has_values(observations_df, "valid_time_gmt", "precip_hrly")
        )
        .groupBy("station_code", "valid_time_gmt")
        .agg(F.max("precip_hrly").alias("precipitation"))
        .withColumn("wet", is_rain())
    )
    runs_df = collapse_consecutive_runs(
        reports_df,
        state="wet",
        order="valid_time_gmt",
        max_step=REPORT_INTERVAL_SECONDS,
        peak_of="precipitation",
        block=epoch_day(),
        by=["station_code"],
    )
    return runs_df.filter("wet").select(
        "station_code",
        from_epoch_seconds("run_start").alias("spell_start"),
        from_epoch_seconds("run_end").alias("spell_end"),
        col("run_rows").alias("reports"),
        col("run_peak").alias("peak_precipitation"),
    )


def resample_hourly(weather_df: DataFrame) -> DataFrame:
    """Resample each station to an hourly UTC grid, using the nearest observation within one hour.

    The grid spans the station's first to last observation. Each observation is exploded into candidates for
    the two or three hours in range, and a single aggregation picks the nearest, breaking ties by earliest
    time and then smallest values. Hours without a candidate have null observation columns.
    """
    observation_micros = unix_micros("time_column")

    def ceil_to_hour(micros: Column) -> Column:
        return floor_to(micros + (HOUR - 1), HOUR)

    def explode_sequence(step: int, start: Column, stop: Column) -> Column:
        return explode(sequence(start, stop, lit(step)))

    bounds_df = weather_df.groupBy("station_code").agg(
        ceil_to_hour(F.min(observation_micros)).alias("first"),
        F.max(observation_micros).alias("last"),
    )
    weeks_df = bounds_df.filter("first <= last").withColumn(
        "week", explode_sequence(WEEK, col("first"), col("last"))
    )
    grid_df = weeks_df.repartition("station_code", "week").select(
        "station_code",
        explode_sequence(
            HOUR, col("week"), least(col("week") + (WEEK - 1), "last")
        ).alias("hour"),
    )
    candidates_df = weather_df.withColumn(
        "hour",
        explode_sequence(
            HOUR, ceil_to_hour(observation_micros - HOUR), observation_micros + HOUR
        ),
    ).select(
        "station_code",
        "hour",
        struct(F.abs(observation_micros - col("hour")), *OBSERVATION_COLUMNS).alias(
            "offer"
        ),
    )
    return (
        candidates_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("hour", "station_code")
        .agg(F.min("offer").alias("nearest"), bool_or(isnull("offer")).alias("on_grid"))
        .filter("on_grid")
        .select(
            "station_code",
            timestamp_micros("hour").alias("grid_time"),
            *(f"nearest.{name}" for name in OBSERVATION_COLUMNS),
        )
    )

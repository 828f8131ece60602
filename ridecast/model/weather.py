"""Transform staged observations into weather facts. Values pass through unchanged and are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    expr,
    length,
    lit,
    lower,
    timestamp_micros,
    trim,
    when,
)

from ridecast.functions.clock import (
    DAY,
    SECOND,
    WEEK,
    from_epoch_seconds,
    local_micros,
    utc_hour_start,
)
from ridecast.functions.numbers import floor_div
from ridecast.model.tables import OBSERVATION_COLUMNS
from ridecast.operators.frames import has_values, union_all
from ridecast.schemas import WEATHER_COLUMNS

# Station code that identifies the city's own station in multi-station data.
CITY_STATION = "CITY"

# Stations are expected to report at least this often.
REPORT_INTERVAL_SECONDS = 3600

# Maps staging column names to weather fact column names.
FACT_COLUMN_MAPPING = dict(zip(WEATHER_COLUMNS, OBSERVATION_COLUMNS))


def with_city_station_code(observations: DataFrame) -> DataFrame:
    return observations.withColumn("station_code", lit(CITY_STATION))


def union_station_observations(
    city_observations: DataFrame, other_observations: DataFrame
) -> DataFrame:
    """Union the staged observations from the city station and the other stations."""
    return union_all(
        [with_city_station_code(city_observations), other_observations]
    ).select("station_code", *WEATHER_COLUMNS)


def epoch_day(epoch_seconds: str = "valid_time_gmt") -> Column:
    """Return days since the Unix epoch, bucketing a station's series into at most 86,400 distinct timestamps each."""
    return floor_div(epoch_seconds, DAY // SECOND)


def epoch_week(epoch_seconds: str = "valid_time_gmt") -> Column:
    """Return weeks since the Unix epoch, the partition key for tables of current observations."""
    return floor_div(epoch_seconds, WEEK // SECOND)


def is_complete(observations: DataFrame) -> Column:
    """Return whether an observation has all nine fields and a valid timestamp."""
    return (
        has_values(observations, *WEATHER_COLUMNS)
        & from_epoch_seconds("valid_time_gmt").isNotNull()
    )


def to_weather_facts(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Map complete observations to the weather fact schema, followed by ``extra_cols``."""
    complete_df = observations.filter(is_complete(observations))
    timestamped_df = complete_df.withColumn(
        "valid_time_gmt", from_epoch_seconds("valid_time_gmt")
    )
    return timestamped_df.select(*WEATHER_COLUMNS, *extra_cols).toDF(
        *OBSERVATION_COLUMNS, *extra_cols
    )


def rejection_reason(
    observations: DataFrame, max_phrase_length: int | None = None
) -> Column:
    """Return the first validation failure for an observation, or null if it is valid."""
    is_phrase_too_long = length("wx_phrase") > lit(max_phrase_length)
    return when(~is_complete(observations), "missing_required").when(
        is_phrase_too_long, "phrase_too_long"
    )


def with_local_clock_as_utc(weather: DataFrame) -> DataFrame:
    """Shift ``time_column`` to emulate a warehouse that stores local wall-clock time in a UTC column."""
    return weather.withColumn(
        "time_column", timestamp_micros(local_micros("time_column"))
    )


def is_rain() -> Column:
    """Return whether measured precipitation is above zero. The weather phrase is ignored."""
    return expr("precipitation > 0")


def normalize_weather_phrase(phrase_col: str) -> Column:
    """Trim and lowercase a weather phrase."""
    return lower(trim(phrase_col))


def aggregate_rain_by_timestamp(weather: DataFrame) -> DataFrame:
    """Return one row per ``time_column``, flagged ``wet`` if any observation at that time recorded rain."""
    return weather.groupBy("time_column").agg(bool_or(is_rain()).alias("wet"))


def aggregate_hourly_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather facts by UTC ``hour_start`` into a ``wet`` flag (any rain) and mean ``temperature``."""
    return weather.groupBy(utc_hour_start("time_column").alias("hour_start")).agg(
        bool_or(is_rain()).alias("wet"), avg("temperature").alias("temperature")
    )

"""Statistical estimates of the effect of rain on demand.

Most estimators use study hours: UTC hours with at least one pickup and one weather observation. An hour is
wet if any of its observations is wet. Rides are aggregated to hourly counts in a single pass, so all later
steps scale with the date range rather than the number of trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    expr,
    hour,
    lit,
    map_from_arrays,
    percentile,
    pmod,
    sequence,
    signum,
    to_date,
    var_pop,
    when,
    xxhash64,
    year,
)

from ridecast.functions.clock import (
    is_rush_hour,
    to_wall_clock,
    utc_hour_start,
    weekday,
)
from ridecast.model.matching import with_nearest_weather
from ridecast.model.weather import aggregate_hourly_weather
from ridecast.operators.frames import create_df_from_values
from ridecast.operators.ordered import with_running_totals
from ridecast.session import materialize

# The rain multiplier is searched from e ** -48 to e ** 48; 52 bisection steps leave an error of 1e-14.
_LOG_MULTIPLIER_LIMIT = 48
_BISECTION_STEPS = 52


def build_study_hours(
    rides_df: DataFrame, weather_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``rides`` by ``group_cols`` and study hour, adding ``local_time``, ``wet`` and mean ``temperature``."""
    counts_df = rides_df.groupBy(
        utc_hour_start("pickup_timestamp").alias("hour_start"), *group_cols
    ).agg(count("*").alias("rides"))
    return counts_df.join(
        aggregate_hourly_weather(weather_df).withColumn(
            "local_time", to_wall_clock("hour_start")
        ),
        "hour_start",
    )


def estimate_counts_from_sample(
    rides_df: DataFrame,
    weather_df: DataFrame,
    row_key: Column,
    sampling_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate the wet and dry matched ride counts from a ``1 / sampling_factor`` sample.

    Rides are sampled by a hash of ``row_key``, which must distinguish otherwise identical rides. Unlike
    ``DataFrame.sample``, this selects the same rides regardless of how the input is partitioned.
    """
    sampled_df = rides_df.filter(
        pmod(xxhash64(lit(seed), row_key), lit(sampling_factor)) == 0
    )
    counts_df = (
        with_nearest_weather(sampled_df, weather_df)
        .groupBy("rain")
        .agg(count("*").alias("sampled_rides"))
    )
    zero_filled_df = (
        create_df_from_values(rides_df.sparkSession, "rain", [True, False])
        .join(counts_df, "rain", "left")
        .fillna(0)
    )
    return zero_filled_df.withColumn(
        "estimated_rides", col("sampled_rides") * sampling_factor
    )


def bootstrap_rain_ratio(
    study_hours_df: DataFrame,
    num_resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate the ratio of rides per wet hour to rides per dry hour, with a bootstrap confidence interval.

    Whole local days are resampled because weather and demand are correlated within a day.
    """
    daily_df = materialize(
        study_hours_df.groupBy(to_date("local_time").alias("date")).agg(
            expr("1 AS day"),
            expr("sum(if(wet, rides, 0)) AS wet_rides"),
            expr("sum(if(wet, 0, rides)) AS dry_rides"),
            expr("count_if(wet) AS wet_hours"),
            expr("count_if(NOT wet) AS dry_hours"),
        )
    )
    day_count = daily_df.count()
    draws_df = study_hours_df.sparkSession.range(num_resamples * day_count).select(
        (col("id") % num_resamples).alias("resample"),
        (pmod(xxhash64(lit(seed), "id"), lit(max(day_count, 1))) + 1).alias(
            "day_so_far"
        ),
    )
    resampled_df = draws_df.join(
        with_running_totals(daily_df, ["day"], "date", year("date")), "day_so_far"
    )

    ratio = expr(
        "try_divide(try_divide(sum(wet_rides), sum(wet_hours)), try_divide(sum(dry_rides), sum(dry_hours)))"
    )
    ratios_df = resampled_df.groupBy("resample").agg(ratio.alias("resampled"))
    tail_probability = (1 - confidence) / 2
    return ratios_df.unionByName(
        daily_df.agg(ratio.alias("observed")), allowMissingColumns=True
    ).agg(
        lit(day_count).cast("bigint").alias("days"),
        F.max("observed").alias("ratio"),
        percentile("resampled", tail_probability).alias("ratio_low"),
        percentile("resampled", 1 - tail_probability).alias("ratio_high"),
    )


def estimate_rain_multipliers(zone_hours_df: DataFrame) -> DataFrame:
    """Estimate the multiplicative effect of rain on demand per pickup zone, controlling for weekday and hour.

    This is the maximum-likelihood estimate for a Poisson model with one rate per hour-of-week slot. Only
    slots with both wet and dry hours are informative, and the multiplier is null unless the zone has both
    wet and dry rides in those slots. A zone has at most 168 slots, so each zone is solved within a single row.
    """
    hours_with_slot_df = materialize(
        zone_hours_df.withColumn(
            "slot", weekday("local_time") * 24 + hour("local_time")
        )
    )
    slot_odds_df = (
        hours_with_slot_df.select("slot", "hour_start", "wet")
        .distinct()
        .groupBy("slot")
        .agg(
            expr("nullif(try_divide(count_if(wet), count_if(NOT wet)), 0) AS wet_odds")
        )
    )
    zone_stats_df = (
        hours_with_slot_df.groupBy("pickup_location_id", "slot")
        .agg(expr("sum(rides) AS rides"), expr("sum(if(wet, rides, 0)) AS wet_rides"))
        .join(slot_odds_df, "slot")
        .groupBy("pickup_location_id")
        .agg(
            expr("sum(rides) AS rides"),
            expr("sum(wet_rides) AS wet_rides"),
            expr("sum(rides) FILTER (WHERE wet_odds IS NOT NULL) AS mixed_rides"),
            expr(
                "sum(wet_rides) FILTER (WHERE wet_odds IS NOT NULL) AS mixed_wet_rides"
            ),
            expr(
                "collect_list(struct(rides, wet_odds)) FILTER (WHERE wet_odds IS NOT NULL) AS mixed_slots"
            ),
        )
    )

    def apply_bisection_step(estimate: Column, step: Column) -> Column:
        expected_wet_rides = aggregate(
            "mixed_slots",
            lit(0.0),
            lambda acc, slot: acc
            + slot["rides"] / (1 + 1 / (estimate * slot["wet_odds"])),
        )
        return estimate * exp(
            signum(col("mixed_wet_rides") - expected_wet_rides)
            * _LOG_MULTIPLIER_LIMIT
            / F.pow(2.0, step)
        )

    is_estimable = expr("mixed_wet_rides > 0 AND mixed_wet_rides < mixed_rides")
    multiplier = when(
        is_estimable,
        aggregate(
            sequence(lit(1), lit(_BISECTION_STEPS)), lit(1.0), apply_bisection_step
        ),
    )
    return zone_stats_df.select(
        "pickup_location_id", "rides", "wet_rides", multiplier.alias("multiplier")
    )


def fit_rain_rush_regression(study_hours_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of hourly rides on rain, rush hour, their interaction and temperature.

    The first four terms give each combination of rain and rush hour its own intercept, so the fit reduces to
    the pooled within-group slope and each group's fitted value at zero degrees. It is unique if and only if all
    four groups are present and temperature varies within at least one. Otherwise every coefficient is null.
    """
    group_stats_df = study_hours_df.groupBy(
        "wet", is_rush_hour("local_time").alias("rush")
    ).agg(
        count("*").alias("hours"),
        avg("rides").alias("rides"),
        avg("temperature").alias("temperature"),
        var_pop("temperature").alias("variance"),
        covar_pop("temperature", "rides").alias("covariance"),
    )
    slope = expr(
        "if(count(*) = 4, try_divide(sum(hours * covariance), sum(hours * variance)), NULL)"
    )

    def compute_intercept(condition: str) -> Column:
        return expr(f"max(rides) FILTER (WHERE {condition})") - slope * expr(
            f"max(temperature) FILTER (WHERE {condition})"
        )

    group_conditions = (
        "NOT wet AND NOT rush",
        "wet AND NOT rush",
        "NOT wet AND rush",
        "wet AND rush",
    )
    dry_off_peak, wet_off_peak, dry_rush, wet_rush = map(
        compute_intercept, group_conditions
    )
    coefficients = {
        "intercept": dry_off_peak,
        "rain": wet_off_peak - dry_off_peak,
        "rush": dry_rush - dry_off_peak,
        "rain_rush": wet_rush - wet_off_peak - dry_rush + dry_off_peak,
        "temperature": slope,
    }
    fit_df = group_stats_df.agg(
        map_from_arrays(lit(list(coefficients)), array(*coefficients.values())).alias(
            "terms"
        ),
        expr("coalesce(sum(hours), 0) AS hours"),
    )
    return fit_df.select(explode("terms").alias("term", "coefficient"), "hours")

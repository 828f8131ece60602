"""Zone demand and ride duration models, trained on data before a cutoff date and applied from that date onward.

Both models are tables of effects, each fitted to the residuals of the previous ones and shrunk toward
no effect where data is sparse. Rides are not sampled or downweighted. Fitting takes a fixed number of
aggregations regardless of the number of rides, and prediction is a lookup.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    sequence,
    to_date,
    try_divide,
    when,
)

from ridecast.functions.clock import (
    SECOND,
    is_rush_hour,
    is_workday,
    micros_between,
    seconds_between,
    start_of_day,
    weekday,
)
from ridecast.functions.numbers import ColumnOrName, log_scale_bin
from ridecast.model.matching import with_nearest_weather
from ridecast.session import materialize

# Shrinkage prior: a demand effect approaches full weight only when based on far more rides than this.
_DEMAND_PRIOR_RIDES = 30

# Durations outside this range are treated as meter faults and excluded from training and prediction.
VALID_DURATION_RANGE_SECONDS = (60, 10800)
_DISTANCE_BANDS_PER_DOUBLING = 6
_DEFAULT_DURATION_SECONDS = 600.0
# Duration model features and their prior weights (in rides), grouped by fitting stage.
_DURATION_STAGES = (
    {"has_moved": 0.01, "distance_band": 0.2, "slot": 5, "conditions": 5},
    {"pickup_location_id": 100, "drop_off_location_id": 100},
)


def _hour_slot(local_time: ColumnOrName) -> Column:
    """Return the hour-of-day slot: 0 to 23 on weekends and 24 to 47 on workdays."""
    return hour(local_time) + is_workday(local_time).cast("int") * 24


def forecast_zone_demand(zone_hours_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return actual and predicted rides for every holdout study hour and every zone in the training data.

    The prediction is the citywide forecast, based on calendar and rain features, times the zone's share for
    that slot. Every training hour counts for every zone, including hours in which the zone had no rides.
    Effects are weighted by their consistency across days, so the model learns daily peaks but not one-off spikes.
    """
    is_training = col("hour_start") < start_of_day(lit(cutoff_date))
    zone_hours_df = materialize(
        zone_hours_df.withColumns(
            {"slot": _hour_slot("local_time"), "trains": is_training}
        )
    )
    observed_df = zone_hours_df.withColumn("seen", expr("if(trains, double(rides), 0)"))

    city_forecast_df = materialize(_forecast_city_demand(observed_df))
    shares_df = _estimate_zone_shares(observed_df.filter("trains"), city_forecast_df)
    predicted_df = (
        city_forecast_df.filter("NOT trains")
        .join(shares_df, "slot")
        .selectExpr(
            "hour_start", "pickup_location_id", "expected * share AS predicted_rides"
        )
    )
    actual_df = zone_hours_df.filter("NOT trains").select(
        "hour_start", "pickup_location_id", "rides"
    )
    return predicted_df.join(
        actual_df, ["hour_start", "pickup_location_id"], "left"
    ).selectExpr(
        "hour_start",
        "pickup_location_id",
        "coalesce(rides, 0) AS rides",
        "predicted_rides",
    )


def _forecast_city_demand(observed_df: DataFrame) -> DataFrame:
    """Forecast citywide ``expected`` rides per study hour. Holdout hours are scored but do not affect the fit."""
    hour_cols = ["hour_start", "local_time", "slot", "wet", "trains"]
    hourly_df = materialize(
        observed_df.groupBy(*hour_cols).agg(F.sum("seen").alias("seen"))
    )
    hourly_df = hourly_df.withColumn(
        "expected", hourly_df.filter("trains").agg(avg("seen")).scalar()
    )
    part_of_day = floor(hour("local_time") / 6)
    for factor_cols in (
        ["slot"],
        ["wet", is_rush_hour("local_time")],
        [weekday("local_time"), part_of_day],
        ["slot"],
    ):
        factor_window, day_window = Window.partitionBy(
            *factor_cols
        ), Window.partitionBy(*factor_cols, to_date("local_time"))
        fitted = expr("if(trains, expected, 0)")
        residual = col("seen") - fitted
        day_weight = col("trains").cast("int") / count("*").over(day_window)
        hourly_df = hourly_df.withColumns(
            {
                "daily_square": residual * F.sum(residual).over(day_window),
                "day_part": day_weight,
            }
        )
        totals = (
            F.sum(column).over(factor_window)
            for column in ("seen", fitted, "daily_square", "day_part")
        )
        hourly_df = hourly_df.withColumn(
            "expected", col("expected") * _compute_correction_factor(*totals)
        )
    return hourly_df


def _compute_correction_factor(
    observed: Column, fitted: Column, daily_rss: Column, day_count: Column
) -> Column:
    """Compute the multiplier that adjusts ``fitted`` ride counts toward ``observed`` counts.

    ``daily_rss`` is the sum of squared daily residuals. Subtracting it from the squared total residual leaves
    the cross terms, which measure consistency across days. The correction gets full weight if every day has
    the same residual, and zero weight if a single day accounts for the entire residual.
    """
    residual = observed - fitted
    consistency = try_divide(
        (residual * residual - daily_rss) * day_count,
        residual * residual * (F.round(day_count) - 1),
    )
    return 1 + least(greatest(consistency, lit(0.0)), lit(1.0)) * residual / (
        fitted + _DEMAND_PRIOR_RIDES
    )


def _estimate_zone_shares(
    training_df: DataFrame, city_forecast_df: DataFrame
) -> DataFrame:
    """Estimate each zone's ``share`` of expected citywide rides per slot, shrunk toward its overall share."""
    slot_totals_df = city_forecast_df.groupBy("slot").agg(
        count_if("trains").alias("days"), expr("sum(if(trains, expected, 0)) AS city")
    )
    zones_df = training_df.select("pickup_location_id").distinct()
    slot_grid_df = zones_df.withColumns(
        {"slot": explode(sequence(lit(0), lit(47))), "seen": lit(0.0)}
    )
    zone_slots_df = (
        training_df.select(*slot_grid_df.columns)
        .union(slot_grid_df)
        .groupBy("pickup_location_id", "slot")
        .agg(F.sum("seen").alias("seen"), expr("sum(seen * seen) AS squares"))
        .withColumn(
            "zone_rides", F.sum("seen").over(Window.partitionBy("pickup_location_id"))
        )
        .withColumn(
            "usual_share",
            col("zone_rides") / city_forecast_df.agg(F.sum("seen")).scalar(),
        )
        .join(slot_totals_df, "slot")
    )
    observed = col("seen")
    day_count = col("days")
    fitted = col("usual_share") * col("city")
    daily_rss = col("squares") - try_divide(fitted * (2 * observed - fitted), day_count)
    share = col("usual_share") * _compute_correction_factor(
        observed, fitted, daily_rss, day_count
    )
    return zone_slots_df.select("pickup_location_id", "slot", share.alias("share"))


def predict_durations(
    rides_df: DataFrame, weather_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return actual and predicted seconds for holdout rides with a valid duration, with or without a weather match.

    Log duration is modelled as a sum of effects for distance, time of day, weather, and pickup and drop-off zone.
    The train/holdout split uses the wall-clock ``pickup_time`` so that each side scans only its own files.
    """
    is_training = col("pickup_time") < lit(cutoff_date).cast("timestamp_ntz")
    feature_cols = [feature for priors in _DURATION_STAGES for feature in priors]
    training_stats_df = materialize(
        _build_duration_features(rides_df.filter(is_training), weather_df)
        .groupBy(*feature_cols, "log_predicted")
        .agg(
            count("duration_seconds").alias("rides"),
            F.sum(log("duration_seconds")).alias("log_total"),
        )
        .filter("rides > 0")
    )
    holdout_df = _build_duration_features(
        rides_df.filter(~is_training), weather_df
    ).filter("duration_seconds IS NOT NULL")
    for priors in _DURATION_STAGES:
        effects_df = _fit_effects(training_stats_df, priors)
        training_stats_df = _apply_effects(training_stats_df, effects_df, priors)
        holdout_df = _apply_effects(holdout_df, effects_df, priors)
    ride_cols = [
        "pickup_timestamp",
        "pickup_location_id",
        "drop_off_location_id",
        "trip_distance",
        "duration_seconds",
    ]
    return holdout_df.select(
        *ride_cols, exp("log_predicted").alias("predicted_seconds")
    )


def _build_duration_features(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add the model features, the baseline prediction and ``duration_seconds`` (null if outside the valid range)."""
    duration_micros = micros_between("pickup_timestamp", "dropoff_timestamp")
    is_valid_duration = duration_micros.between(
        *(seconds * SECOND for seconds in VALID_DURATION_RANGE_SECONDS)
    )
    miles = col("trip_distance")
    return with_nearest_weather(rides_df, weather_df, how="left").withColumns(
        {
            "duration_seconds": when(
                is_valid_duration,
                seconds_between("pickup_timestamp", "dropoff_timestamp"),
            ),
            "has_moved": miles > 0,
            "distance_band": log_scale_bin(miles, _DISTANCE_BANDS_PER_DOUBLING),
            "slot": _hour_slot("pickup_time"),
            "conditions": expr("coalesce(int(rain) + 2 * int(temperature <= 0), -1)"),
            "log_predicted": log(lit(_DEFAULT_DURATION_SECONDS)),
        }
    )


def _fit_effects(
    training_stats_df: DataFrame, priors: Mapping[str, float]
) -> DataFrame:
    """Fit an ``effect`` to the current residuals for each ``level`` of each ``input`` feature."""
    residual_sum = expr("sum(log_total - rides * log_predicted) AS error")
    fitted_df = training_stats_df.groupBy(*priors).agg(
        F.sum("rides").alias("rides"), residual_sum
    )
    for feature, prior in priors.items():
        level_window = Window.partitionBy(feature)
        fitted_df = fitted_df.withColumn(
            f"{feature}_effect",
            F.sum("error").over(level_window)
            / (F.sum("rides").over(level_window) + prior),
        )
        fitted_df = fitted_df.withColumn(
            "error", expr(f"error - rides * {feature}_effect")
        )
    effects_sql = ", ".join(
        f"'{feature}', double({feature}), {feature}_effect" for feature in priors
    )
    return materialize(
        fitted_df.selectExpr(
            f"stack({len(priors)}, {effects_sql}) AS (input, level, effect)"
        ).distinct()
    )


def _apply_effects(
    df: DataFrame, effects_df: DataFrame, feature_cols: Iterable[str]
) -> DataFrame:
    for feature in feature_cols:
        joined_df = df.join(
            effects_df,
            expr(f"input = '{feature}' AND level = double({feature})"),
            "left",
        )
        df = joined_df.withColumn(
            "log_predicted", expr("log_predicted + nvl(effect, 0)")
        ).drop(*effects_df.columns)
    return df

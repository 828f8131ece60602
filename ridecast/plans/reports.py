"""Jobs that report how rides relate to the weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit

from ridecast.analysis import demand, rides, routes, stations, timelines
from ridecast.functions.clock import start_of_month, start_of_day
from ridecast.model.dimensions import with_pickup_and_dropoff_zones
from ridecast.model.weather import to_weather_facts
from ridecast.plans import inputs
from ridecast.sources.feeds import Feeds
from ridecast.sources.warehouse import Warehouse


def rides_per_hour_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric: rides started per hour in wet and dry weather."""
    return demand.compute_rides_per_hour(inputs.matched_rides(spark, data_dir))


def join_time_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute monthly wet and dry rides per hour from the stored view and time dimension, building them if needed."""
    return demand.compute_monthly_rates_from_warehouse(
        inputs.get_or_build_model(spark, data_dir, warehouse)
    )


def hourly_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by rain flag and local calendar hour: the time series underlying the primary metric."""
    return demand.count_rides_by_calendar_hour(inputs.matched_rides(spark, data_dir))


def rides_by_rain_and_rush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per hour by rain flag and weekday rush hour."""
    return demand.compute_rate_by_rain_and_rush_hour(
        inputs.matched_rides(spark, data_dir)
    )


def rides_by_weather_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per hour for each weather class, such as cloud, fog or snow."""
    return demand.compute_rate_by_weather_class(
        *inputs.read_rides_and_weather(spark, data_dir)
    )


def rides_by_temperature_and_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per hour by five-degree temperature bucket and precipitation intensity."""
    return demand.compute_rate_by_temperature_and_intensity(
        inputs.matched_rides(spark, data_dir)
    )


def rain_rate_by_clock_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how wet and dry rides per hour change if local observation times are misinterpreted as UTC."""
    return demand.compute_rate_by_clock_mode(
        *inputs.read_rides_and_weather(spark, data_dir)
    )


def rides_per_exposure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ride counts by actual wet and dry exposure time over the period spanned by the monthly files."""
    months = Feeds(spark, data_dir)["trip_records"].select(
        start_of_month("file_month").alias("month")
    )
    period_bounds = months.agg(F.min("month"), add_months(F.max("month"), 1)).first()
    start, end = (start_of_day(lit(day)) for day in period_bounds)
    return demand.compute_exposure_rates(
        *inputs.read_rides_and_weather(spark, data_dir), start, end
    )


def rain_effect_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of rain on rides per hour for each pickup zone."""
    return demand.compute_rain_effect_by_zone(
        inputs.matched_rides(spark, data_dir), inputs.zones(spark, data_dir)
    )


def rain_effect_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wet and dry demand within the same weekday and hour."""
    return demand.compute_rain_effect_by_hour_of_week(
        inputs.matched_rides(spark, data_dir)
    )


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each weather measure and the hourly ride count."""
    return demand.compute_weather_correlation(inputs.matched_rides(spark, data_dir))


def trip_weather_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to every observation within an hour of its pickup, ranked by time difference."""
    ride_columns = ["pickup_timestamp", "pickup_location_id", "paid_amount"]
    candidates = rides.join_weather_candidates(
        *inputs.read_rides_and_weather(spark, data_dir)
    )
    return candidates.select(
        *ride_columns,
        "time_column",
        "temperature",
        "precipitation",
        "gap_seconds",
        "ranking"
    )


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day the number of rides with no weather match and the time gaps to matched observations."""
    return rides.compute_match_coverage(*inputs.read_rides_and_weather(spark, data_dir))


def ride_economics_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride length, speed and cost between wet and dry weather."""
    return rides.summarize_rides_by_rain(inputs.matched_rides(spark, data_dir))


def rides_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ride with the borough, zone and service zone of its pickup and drop-off."""
    rides_df = inputs.rides(spark, data_dir).select(
        "pickup_time", *routes.ROUTE_KEY, "paid_amount"
    )
    return with_pickup_and_dropoff_zones(rides_df, inputs.zones(spark, data_dir))


def borough_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and revenue by pickup and drop-off borough, with subtotals."""
    return routes.compute_borough_flows(
        inputs.rides(spark, data_dir), inputs.zones(spark, data_dir)
    )


def top_routes_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty busiest zone-to-zone routes in wet and in dry weather."""
    return routes.get_top_routes(inputs.matched_rides(spark, data_dir))


def nearest_dropoff_per_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pickup to the drop-off nearest in time in the same zone, within an hour."""
    return routes.find_nearest_arrivals(inputs.rides(spark, data_dir))


def daily_rides_and_weather(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return a daily summary of rides, revenue and weather, with a trailing seven-day trend."""
    summary_table = (warehouse or Warehouse.temporary(spark)).table(
        timelines.DAILY_SUMMARY
    )
    summary_table.overwrite(
        timelines.build_daily_summary(*inputs.read_rides_and_weather(spark, data_dir))
    )
    return summary_table.read()


def rain_onset_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides in the three hours before and after each rain onset."""
    return timelines.compute_onset_response(
        *inputs.read_rides_and_weather(spark, data_dir)
    )


def rain_during_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides per day with rain reported between pickup and drop-off."""
    return timelines.count_rides_spanning_reports(
        *inputs.read_rides_and_weather(spark, data_dir)
    )


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's peak number of concurrent rides and its rain flag."""
    return timelines.compute_peak_concurrency(
        *inputs.read_rides_and_weather(spark, data_dir)
    )


def station_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's observations into continuous rain spells."""
    return stations.find_rain_spells(inputs.read_station_observations(spark, data_dir))


def station_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's irregular series to an hourly grid, using the nearest observation within an hour."""
    hourly_series = stations.resample_hourly(
        to_weather_facts(
            inputs.read_station_observations(spark, data_dir), "station_code"
        )
    )
    return hourly_series.select(
        "station_code", "grid_time", "time_column", "temperature", "precipitation"
    )

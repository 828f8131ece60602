"""Route analyses: flows between boroughs, the busiest routes, and the nearest cab arrival to each pickup."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number, when

from ridecast.functions.clock import seconds_between
from ridecast.functions.numbers import sum_money
from ridecast.model.dimensions import with_pickup_and_dropoff_zones
from ridecast.operators.frames import with_share
from ridecast.operators.time_joins import nearest_times

ROUTE_KEY = ("pickup_location_id", "drop_off_location_id")
UNKNOWN_BOROUGH = "Unknown"


def compute_borough_flows(rides_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Roll up rides, revenue and mean distance by borough at the ``pair``, ``origin`` and ``all`` grains.

    Rides are pre-aggregated by route to reduce the input to the zone joins and the rollup.
    """
    borough_cols = ["pickup_borough", "drop_off_borough"]
    routes_df = rides_df.groupBy(*ROUTE_KEY).agg(
        count("*").alias("rides"),
        F.sum("paid_amount").alias("paid"),
        F.sum("trip_distance").alias("distance"),
    )
    grain = when(grouping("pickup_borough") == 1, "all").when(
        grouping("drop_off_borough") == 1, "origin"
    )
    return (
        with_pickup_and_dropoff_zones(routes_df, zones_df)
        .fillna(UNKNOWN_BOROUGH, borough_cols)
        .rollup(*borough_cols)
        .agg(
            grain.otherwise("pair").alias("grain"),
            F.sum("rides").alias("rides"),
            sum_money("paid").alias("paid_total"),
            (F.sum("distance") / F.sum("rides")).alias("mean_distance"),
        )
        .select("grain", *borough_cols, "rides", "paid_total", "mean_distance")
    )


def get_top_routes(matched_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` busiest routes per rain flag, with each route's ``share`` of that group's rides."""
    routes_df = with_share(
        matched_df.groupBy("rain", *ROUTE_KEY).agg(count("*").alias("rides")),
        "rides",
        ["rain"],
    )
    ranking = row_number().over(
        Window.partitionBy("rain").orderBy(desc("rides"), *ROUTE_KEY)
    )
    return routes_df.select(
        "rain", ranking.alias("ranking"), *ROUTE_KEY, "rides", "share"
    ).filter(col("ranking") <= top_n)


def find_nearest_arrivals(
    rides_df: DataFrame, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """For each pickup, find the nearest drop-off time in its zone among rides that started in another zone."""
    arrivals_df = rides_df.filter(
        "pickup_location_id != drop_off_location_id"
    ).selectExpr(
        "drop_off_location_id AS pickup_location_id",
        "dropoff_timestamp AS arrival_timestamp",
    )
    nearest_df = nearest_times(
        rides_df,
        arrivals_df,
        "pickup_timestamp",
        "arrival_timestamp",
        tolerance,
        ["pickup_location_id"],
    )
    offset = seconds_between("pickup_timestamp", "arrival_timestamp")
    return nearest_df.select(
        "pickup_timestamp",
        "pickup_location_id",
        "arrival_timestamp",
        offset.alias("offset_seconds"),
    )

"""Pickup zone analyses: typical trip distances and hourly demand profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr

from ridecast.operators.clipping import clip_outliers
from ridecast.operators.clustering import k_means
from ridecast.session import materialize

HOURS_IN_A_DAY = 24


def compute_inlier_distance_ranges(
    trips_df: DataFrame, max_deviations: float = 4.0
) -> DataFrame:
    """Compute the range of staged trip distances per pickup zone, iteratively removing outliers until none remain."""
    return clip_outliers(
        trips_df, "pulocationid", "trip_distance", max_deviations
    ).selectExpr(
        "pulocationid AS pickup_location_id",
        "total AS trips",
        "total - kept AS removed",
        "steps AS rounds",
        "low AS min_distance",
        "mean AS mean_distance",
        "high AS max_distance",
    )


def cluster_zones_by_demand(
    rides_df: DataFrame, num_clusters: int = 4, min_rides: int = HOURS_IN_A_DAY
) -> DataFrame:
    """Cluster zones with at least ``min_rides`` rides by their share of rides per wall-clock hour of ``pickup_time``.

    Clusters are numbered from 1, ordered by their lowest zone id.
    """
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)"
        for hour in range(HOURS_IN_A_DAY)
    )
    profiles_df = (
        rides_df.groupBy("pickup_location_id", F.hour("pickup_time").alias("hour"))
        .count()
        .groupBy("pickup_location_id")
        .agg(F.sum("count").alias("rides"), expr(f"array({shares_sql}) AS profile"))
    )
    assignments_df = k_means(
        materialize(profiles_df.filter(col("rides") >= min_rides)),
        "profile",
        num_clusters,
    )

    min_zone_ids_df = assignments_df.groupBy("cluster").agg(
        F.min("pickup_location_id").alias("lowest")
    )
    sorted_clusters = min_zone_ids_df.selectExpr(
        "sort_array(collect_list(struct(lowest, cluster))).cluster"
    ).scalar()
    cluster_no = array_position(sorted_clusters, col("cluster")).cast("int")
    return assignments_df.select(
        "pickup_location_id",
        "rides",
        cluster_no.alias("cluster_no"),
        "squared_distance",
    )

"""Reload the zone dimension from releases of the zone file, each a full snapshot.

Every release is archived first. The change log and the dimension are both derived from the archive,
so duplicate and out-of-order releases are safe, and a failure between writes loses no data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    expr,
    isnull,
    struct,
    when,
    year,
)

from ridecast.model.dimensions import build_zone_dim
from ridecast.model.tables import LOCATION_COLUMNS, TAXI_LOCATIONS
from ridecast.operators.ordered import with_previous_values
from ridecast.schemas import TRIP_LOCATION_COLUMNS
from ridecast.sources.warehouse import TableSpec, Warehouse

# Sentinel release date for the baseline zone file, chosen to sort before every real release.
_BASELINE_RELEASE_DATE = "DATE '0001-01-01'"
_ATTRIBUTES = ("borough", "zone", "service_zone")

ZONE_ARCHIVE = TableSpec(
    "zone_archive",
    {"release_date": "date", **LOCATION_COLUMNS},
    partition_by=("release_date",),
)
ZONE_CHANGES = TableSpec(
    "zone_changes",
    {
        "release_date": "date",
        "location_id": "bigint",
        "change_type": "string",
        **dict.fromkeys(_ATTRIBUTES, "string"),
        "trips": "bigint",
    },
)


def write_baseline_zones(warehouse: Warehouse, raw_zones: DataFrame) -> None:
    """Store the baseline zone file that the first release is compared against."""
    baseline_df = build_zone_dim(raw_zones).withColumn(
        "release_date", expr(_BASELINE_RELEASE_DATE)
    )
    warehouse.table(ZONE_ARCHIVE).replace_partitions(baseline_df)
    _publish_latest_release(warehouse)


def ingest_releases(warehouse: Warehouse, releases: DataFrame) -> None:
    """Archive the given releases and reload the dimension from the latest archived release."""
    warehouse.table(ZONE_ARCHIVE).replace_partitions(
        build_zone_dim(releases, "release_date")
    )
    _publish_latest_release(warehouse)


def reload_zones(warehouse: Warehouse, releases: DataFrame, trips: DataFrame) -> None:
    """Ingest releases, publish the latest, and log each zone change with the number of affected ``trips``."""
    ingest_releases(warehouse, releases)
    changes = compute_zone_changes(warehouse.table(ZONE_ARCHIVE).read()).filter(
        f"release_date > {_BASELINE_RELEASE_DATE}"
    )
    change_log = changes.join(
        count_trips_per_zone(trips), "location_id", "left"
    ).fillna({"trips": 0})
    warehouse.table(ZONE_CHANGES).overwrite(change_log)


def compute_zone_changes(archive_df: DataFrame) -> DataFrame:
    """Return the zones ``added``, ``changed`` or ``removed`` in each release, with their new or last known values."""
    release_dates = archive_df.select("release_date").distinct()
    release_pairs = with_previous_values(
        release_dates, ["release_date"], "release_date", year("release_date")
    )
    zones = archive_df.select(
        "release_date", "location_id", struct(*_ATTRIBUTES).alias("after")
    )
    previous_zones = zones.toDF("previous_release_date", "location_id", "before").join(
        release_pairs, "previous_release_date"
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    return (
        zones.join(previous_zones, ["release_date", "location_id"], "full")
        .filter("NOT before <=> after")
        .withColumns({"change_type": change_type, "shown": coalesce("after", "before")})
        .select("release_date", "location_id", "change_type", "shown.*")
    )


def count_trips_per_zone(trips: DataFrame) -> DataFrame:
    """Count the trips that start or end in each ``location_id``. A trip within a single zone counts once."""
    route_counts = trips.groupBy(*TRIP_LOCATION_COLUMNS).count()
    endpoint_counts = route_counts.select(
        explode(array_distinct(array(*TRIP_LOCATION_COLUMNS))).alias("location_id"),
        "count",
    )
    return endpoint_counts.groupBy("location_id").agg(F.sum("count").alias("trips"))


def _publish_latest_release(warehouse: Warehouse) -> None:
    archive_table = warehouse.table(ZONE_ARCHIVE)
    if release_partitions := archive_table.partitions_of(archive_table.read()):
        warehouse.table(TAXI_LOCATIONS).overwrite(
            archive_table.read_partitions([max(release_partitions)])
        )

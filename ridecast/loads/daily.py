"""Daily load. Each delivery is treated as a full snapshot of its service date and supersedes earlier ones.

Every function accepts any number of complete days, so a backfill after an outage runs as
one job instead of one per day. Loading a delivery is idempotent.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from ridecast.loads.star_schema import (
    append_unseen_instants,
    replace_weather_days,
    store_rides,
    write_time_dimension,
)
from ridecast.loads.zones import ingest_releases
from ridecast.model.dimensions import (
    extract_observation_timestamps,
    extract_staged_timestamps,
    extract_trip_timestamps,
)
from ridecast.model.matching import create_trip_weather_view
from ridecast.model.tables import DELIVERY_LOG, TIME_TABLE, load_key
from ridecast.model.trips import has_negative_distance
from ridecast.model.weather import with_city_station_code
from ridecast.operators.frames import union_all
from ridecast.schemas import DELIVERY_KEY
from ridecast.session import materialize, materialized, run_concurrently
from ridecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_days(
    warehouse: Warehouse,
    deliveries: DataFrame,
    observations: DataFrame,
    releases: DataFrame,
) -> None:
    """Load one or more days of input: trip deliveries, complete days of city weather, and zone releases.

    Both dimensions are updated before the facts, so the model is consistent after every run.
    """
    run_concurrently(
        warehouse.spark,
        lambda: ingest_releases(warehouse, releases),
        lambda: append_unseen_instants(
            warehouse, extract_observation_timestamps(observations)
        ),
    )
    run_concurrently(
        warehouse.spark,
        lambda: replace_weather_days(warehouse, with_city_station_code(observations)),
        lambda: append_deliveries(warehouse, deliveries),
    )
    create_trip_weather_view(warehouse)


def get_latest_delivery_keys(deliveries: DataFrame) -> DataFrame:
    """Return the key of the latest delivery for each service date."""
    return deliveries.groupBy("service_date").agg(
        F.max("delivered_at").alias("delivered_at")
    )


def get_latest_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery for each service date."""
    return deliveries.join(
        materialize(get_latest_delivery_keys(deliveries)),
        list(DELIVERY_KEY),
        "left_semi",
    )


def append_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Validate new deliveries and replace each service date's rides with its latest valid delivery.

    A delivery with any negative distance is rejected entirely. Accepted deliveries extend the time dimension.
    Rides are assigned by service date rather than pickup date, so rides and IDs of other days are unaffected.
    The delivery log is written last, so unlogged deliveries are reapplied idempotently after an interruption.
    """
    key_cols = list(DELIVERY_KEY)
    delivery_log = warehouse.table(DELIVERY_LOG)
    validation_results = deliveries.groupBy(*key_cols).agg(
        count("*").alias("trips"),
        count_if(has_negative_distance()).alias("negative_distances"),
        (count_if(has_negative_distance()) > 0).alias("refused"),
    )
    logged = delivery_log.read()
    history = union_all(
        [
            validation_results.join(logged, key_cols, "left_anti").withColumn(
                "is_new", lit(True)
            ),
            logged,
        ]
    )
    latest_valid_at = F.max(expr("if(refused, NULL, delivered_at)")).over(
        Window.partitionBy("service_date")
    )
    with materialized(
        history.withColumn("last_good", latest_valid_at).filter("is_new")
    ) as new_entries:
        if new_entries.isEmpty():
            return
        accepted = deliveries.join(
            new_entries.filter("NOT refused"), key_cols, "left_semi"
        )
        extend_time_dim = partial(extend_time_dimension, warehouse, accepted)
        latest_valid = new_entries.filter("delivered_at = last_good")
        load_key_expr = load_key("day", "service_date")
        if load_keys := sorted(
            key for (key,) in latest_valid.select(load_key_expr).collect()
        ):
            log.info("Replacing the rides of %s", ", ".join(load_keys))
            store_rides(
                warehouse,
                deliveries.join(latest_valid, key_cols, "left_semi"),
                load_key_expr,
                load_keys,
                after=[extend_time_dim],
            )
        else:
            extend_time_dim()
        delivery_log.append(new_entries)


def initialize_time_dimension(
    warehouse: Warehouse, trips: DataFrame, observations: DataFrame
) -> None:
    """Add the staged timestamps to the time dimension if it was never fully built, preserving existing rows."""
    time_dim = warehouse.table(TIME_TABLE)
    if time_dim.read().isEmpty():
        write_time_dimension(warehouse, trips, observations)
    elif not time_dim.is_built():
        append_unseen_instants(
            warehouse, extract_staged_timestamps(trips, observations)
        )


def extend_time_dimension(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append missing trip timestamps to the time dimension, recording their delivery time in ``added_at``."""
    timestamps = extract_trip_timestamps(deliveries, "delivered_at")
    append_unseen_instants(
        warehouse, timestamps.withColumnRenamed("delivered_at", "added_at")
    )

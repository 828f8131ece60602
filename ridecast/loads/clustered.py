"""Export the model with all three tables partitioned by local date and each file sorted by time.

The model itself partitions weather facts and the time dimension by month. In this export, a ``local_date``
filter prunes partitions in every table. Table names are unchanged, so write the export to a separate warehouse.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ridecast.functions.clock import local_date
from ridecast.model.dimensions import build_time_dim
from ridecast.model.tables import (
    OBSERVATION_COLUMNS,
    RIDE_COLUMNS,
    TAXI_FACTS,
    TIME_COLUMNS,
    TIME_TABLE,
    WEATHER_FACTS,
)
from ridecast.model.trips import to_trip_facts
from ridecast.model.weather import to_weather_facts
from ridecast.operators.frames import union_all
from ridecast.operators.keys import with_ranged_ids
from ridecast.operators.layout import repartition_by_date
from ridecast.schemas import Columns
from ridecast.session import run_concurrently
from ridecast.sources.warehouse import TableSpec, Warehouse


def _build_date_partitioned_spec(
    name: str, columns: Columns, time_col: str
) -> TableSpec:
    return TableSpec(
        name,
        {**columns, "local_date": "date"},
        partition_by=("local_date",),
        sort_by=(time_col,),
    )


RIDES_BY_DATE = _build_date_partitioned_spec(
    TAXI_FACTS.name, {"ride_id": "bigint", **RIDE_COLUMNS}, "pickup_timestamp"
)
WEATHER_BY_DATE = _build_date_partitioned_spec(
    WEATHER_FACTS.name, OBSERVATION_COLUMNS, "time_column"
)
TIMES_BY_DATE = _build_date_partitioned_spec(
    TIME_TABLE.name, TIME_COLUMNS, "time_column"
)
CLUSTERED_TABLES = (RIDES_BY_DATE, WEATHER_BY_DATE, TIMES_BY_DATE)


def write_clustered(
    warehouse: Warehouse, trips: DataFrame, observations: DataFrame
) -> None:
    """Overwrite both fact tables and the time dimension from the staged trips and observations."""
    rides = to_trip_facts(trips).withColumn(
        "local_date", local_date("pickup_timestamp")
    )
    outputs = [
        (
            RIDES_BY_DATE,
            with_ranged_ids(repartition_by_date(rides, "local_date"), "ride_id"),
        ),
        (
            WEATHER_BY_DATE,
            _rebalance_by_date(to_weather_facts(observations), "time_column"),
        ),
        (
            TIMES_BY_DATE,
            _rebalance_by_date(build_time_dim(trips, observations), "time_column"),
        ),
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(spec).overwrite, df) for spec, df in outputs)
    )


def _rebalance_by_date(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``local_date`` and rebalance on it: small partitions get one task and file, large ones are split by size."""
    return df.withColumn("local_date", local_date(time_col)).hint(
        "rebalance", "local_date"
    )


def read_date_range(
    warehouse: Warehouse, spec: TableSpec, start: date, end: date
) -> DataFrame:
    """Read the rows of a clustered table from ``start`` to ``end``, inclusive."""
    return warehouse.table(spec).read().filter(col("local_date").between(start, end))


def build_layout_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the earliest and latest timestamps for each clustered table and date."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        (time_col,) = spec.sort_by
        return (
            warehouse.table(spec)
            .read()
            .groupBy(lit(spec.name).alias("table_name"), "local_date")
            .agg(
                count("*").alias("row_count"),
                F.min(time_col).alias("first_time"),
                F.max(time_col).alias("last_time"),
            )
        )

    return union_all(map(summarize_table, CLUSTERED_TABLES))

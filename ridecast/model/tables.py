"""Table definitions for the star schema.

Rides are partitioned by local pickup date, and weather facts and the time dimension by local month. Each file
is sorted by timestamp. A ride's ``load_key`` identifies its source monthly file, daily delivery or streaming
batch, so that a load can be replaced across all the partitions it wrote to.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

from ridecast.functions.numbers import ColumnOrName, as_column
from ridecast.schemas import MONEY, TRIP_COLUMNS, WEATHER_COLUMNS, Columns
from ridecast.sources.warehouse import TableSpec

RIDE_COLUMNS: Columns = {
    "pickup_timestamp": "timestamp",
    "dropoff_timestamp": "timestamp",
    "passenger_count": "smallint",
    "trip_distance": "double",
    "pickup_location_id": "bigint",
    "drop_off_location_id": "bigint",
    "fare_amount": MONEY,
    "paid_amount": MONEY,
}

# Fact table names for the nine weather fields. The order must match WEATHER_COLUMNS.
OBSERVATION_COLUMNS: Columns = {
    "time_column": "timestamp",
    "temperature": "smallint",
    "dewpoint_temperature": "smallint",
    "relative_humidity": "smallint",
    "pressure": "double",
    "windspeed": "smallint",
    "precipitation": "double",
    "feels_like": "smallint",
    "classification": "string",
}

TIME_COLUMNS: Columns = {
    "time_column": "timestamp",
    **dict.fromkeys(("hour", "day", "week", "month", "year", "weekday"), "int"),
}

LOCATION_COLUMNS: Columns = {
    "location_id": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

STAGING_TAXI = TableSpec(
    "staging_taxi",
    {**TRIP_COLUMNS, "file_month": "date", "object_key": "string"},
    optional=("file_month", "object_key"),
)
STAGING_WEATHER = TableSpec(
    "staging_weather",
    {**WEATHER_COLUMNS, "object_key": "string"},
    optional=("object_key",),
)
TAXI_LOCATIONS = TableSpec("taxi_locations", LOCATION_COLUMNS)
TIME_TABLE = TableSpec(
    "time_table",
    {**TIME_COLUMNS, "added_at": "timestamp"},
    partition_by=("year", "month"),
    sort_by=("time_column",),
    optional=("added_at",),
)
TAXI_FACTS = TableSpec(
    "taxi_facts",
    {
        "ride_id": "bigint",
        **RIDE_COLUMNS,
        "file_month": "date",
        "service_date": "date",
        "load_key": "string",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    sort_by=("pickup_timestamp",),
    optional=("file_month", "service_date"),
)
# Partitioning by is_city lets city loads and the trip-weather view skip data from other stations.
WEATHER_FACTS = TableSpec(
    "weather_facts",
    {
        "station_code": "string",
        **OBSERVATION_COLUMNS,
        "local_time": "timestamp_ntz",
        "is_city": "boolean",
        "local_month": "date",
    },
    partition_by=("is_city", "local_month"),
    sort_by=("time_column",),
)

STAGING_TABLES = (STAGING_WEATHER, STAGING_TAXI)
MODEL_TABLES = (TAXI_LOCATIONS, TIME_TABLE, TAXI_FACTS, WEATHER_FACTS)
TIME_PARTITIONED_TABLES = (TIME_TABLE, TAXI_FACTS, WEATHER_FACTS)

QUARANTINED_TRIPS = TableSpec(
    "quarantined_trips",
    {
        **TRIP_COLUMNS,
        "reason": "string",
        "load_key": "string",
        "reported_month": "string",
    },
    partition_by=("reported_month",),
)
QUARANTINED_OBSERVATIONS = TableSpec(
    "quarantined_observations",
    {
        "station_code": "string",
        **WEATHER_COLUMNS,
        "fetched_at": "timestamp",
        "reason": "string",
        "load_key": "string",
    },
    partition_by=("load_key",),
    optional=("fetched_at",),
)

MONTHLY_RUNS = TableSpec(
    "monthly_runs",
    {
        "file_month": "date",
        "staged_trips": "bigint",
        "staged_observations": "bigint",
        "failed_check": "int",
        "rides_added": "bigint",
        "observations_added": "bigint",
        "rides_stored": "bigint",
    },
    partition_by=("file_month",),
)
DELIVERY_LOG = TableSpec(
    "delivery_log",
    {
        "service_date": "date",
        "delivered_at": "timestamp",
        "trips": "bigint",
        "negative_distances": "bigint",
        "refused": "boolean",
    },
)
LOAD_LOGS = (MONTHLY_RUNS, DELIVERY_LOG)
RESPONSE_LOG = TableSpec(
    "response_log",
    {
        "station_code": "string",
        "request_date": "date",
        "fetched_at": "timestamp",
        "response_id": "bigint",
        "records": "bigint",
        "verdict": "string",
        "request_month": "date",
    },
    partition_by=("request_month",),
)


def load_key(load_type: str, load_id: ColumnOrName) -> Column:
    """Build a load key such as ``month-2021-01-01``, ``day-2021-04-03`` or ``stream-7``."""
    return concat(
        lit(f"{load_type}-"),
        coalesce(as_column(load_id).cast("string"), lit("unknown")),
    )

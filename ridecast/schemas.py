"""Column names and types of the raw feeds, in file order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

# Maximum string lengths allowed by the model, in characters.
MAX_TEXT_LENGTH = 255
MAX_FLAG_LENGTH = 1

TRIP_COLUMNS: Columns = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": MONEY,
    "extra": MONEY,
    "mta_tax": MONEY,
    "tip_amount": MONEY,
    "tolls_amount": MONEY,
    "improvement_surcharge": MONEY,
    "total_amount": MONEY,
    "congestion_surcharge": MONEY,
    "airport_fee": MONEY,
}
TRIP_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TRIP_LOCATION_COLUMNS = ("pulocationid", "dolocationid")
TRIP_REQUIRED_COLUMNS = (*TRIP_TIME_COLUMNS, "trip_distance", *TRIP_LOCATION_COLUMNS)
TRIP_NUMERIC_COLUMNS = tuple(
    name
    for name, data_type in TRIP_COLUMNS.items()
    if data_type not in ("timestamp_ntz", "string")
)

WEATHER_COLUMNS: Columns = {
    "valid_time_gmt": "bigint",
    "temp_c": "smallint",
    "dewpt": "smallint",
    "rh": "smallint",
    "pressure": "double",
    "wspd": "smallint",
    "precip_hrly": "double",
    "feels_like": "smallint",
    "wx_phrase": "string",
}
WEATHER_MEASURES = tuple(
    name for name in WEATHER_COLUMNS if name not in ("valid_time_gmt", "wx_phrase")
)

ZONE_COLUMNS: Columns = {
    "location_id": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

# Composite key that identifies a delivery in the daily trip feed.
DELIVERY_KEY = ("service_date", "delivered_at")

_RESPONSE_COLUMNS: Columns = {
    "request_date": "date",
    "fetched_at": "timestamp",
    "payload": "string",
}

FEEDS: Mapping[str, Columns] = {
    "trip_records": {**TRIP_COLUMNS, "file_month": "date"},
    "trip_deliveries": {
        **TRIP_COLUMNS,
        "service_date": "date",
        "delivered_at": "timestamp",
    },
    "zone_lookup": ZONE_COLUMNS,
    "zone_releases": {"release_date": "date", **ZONE_COLUMNS},
    "weather_observations": WEATHER_COLUMNS,
    "station_observations": {
        "station_code": "string",
        **WEATHER_COLUMNS,
        "fetched_at": "timestamp",
    },
    "weather_responses": {"response_id": "bigint", **_RESPONSE_COLUMNS},
    "station_responses": {
        "response_id": "bigint",
        "station_code": "string",
        **_RESPONSE_COLUMNS,
    },
    "landing_lines": {
        "object_key": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

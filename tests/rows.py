"""Builders for small test feeds. Timestamp strings are in the city's local time unless stated otherwise."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridecast.functions.clock import CITY_ZONE
from ridecast.schemas import FEEDS, MONEY, WEATHER_COLUMNS, Columns, to_ddl
from ridecast.sources.responses import RECORD_FIELDS

NAN = float("nan")

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    MONEY: pa.decimal128(12, 2),
}


def parse_local_time(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def local_to_utc(local_time: str | datetime) -> datetime:
    return (
        parse_local_time(local_time).replace(tzinfo=ZoneInfo(CITY_ZONE)).astimezone(UTC)
    )


def trip(
    pickup="2021-01-04 08:00", minutes=10, fare="10.00", total="12.00", **others
) -> dict:
    pickup = parse_local_time(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": fare and Decimal(fare),
        "total_amount": total and Decimal(total),
        "file_month": date(2021, 1, 1),
        **others,
    }


def make_delivery(service_date: str, delivered_at: str, *trips: dict) -> list[dict]:
    return [
        {
            **row,
            "service_date": date.fromisoformat(service_date),
            "delivered_at": local_to_utc(delivered_at),
        }
        for row in trips
    ]


def observation(time="2021-01-04 07:51", precip=0.0, **others) -> dict:
    return {
        "station_code": "S1",
        "valid_time_gmt": time and int(local_to_utc(time).timestamp()),
        "temp_c": 3,
        "dewpt": 1,
        "rh": 80,
        "pressure": 1013.3,
        "wspd": 4,
        "precip_hrly": precip,
        "feels_like": 0,
        "wx_phrase": "Cloudy",
        "fetched_at": local_to_utc("2021-06-01"),
        **others,
    }


def make_hourly_observations(start: str, hours: int, **others) -> list[dict]:
    start_epoch = int(local_to_utc(start).timestamp())
    return [
        observation(valid_time_gmt=start_epoch + 3600 * hour, **others)
        for hour in range(hours)
    ]


def record(staged: dict, **others) -> dict:
    """Convert a staged observation to a record with the weather API's field names."""
    return {
        field: staged[column] for field, column in zip(RECORD_FIELDS, WEATHER_COLUMNS)
    } | others


def make_response(
    response_id: int,
    request_date: str,
    payload: list | str | None,
    fetched_at="2021-06-01",
    station_code="S1",
) -> dict:
    return {
        "response_id": response_id,
        "station_code": station_code,
        "request_date": date.fromisoformat(request_date),
        "fetched_at": local_to_utc(fetched_at),
        "payload": (
            json.dumps({"observations": payload})
            if isinstance(payload, list)
            else payload
        ),
    }


def make_zone(
    location_id: int, name: str | None = "Quay", release: str = "2021-04-01", **others
) -> dict:
    zone_fields = {
        "location_id": location_id,
        "borough": "North",
        "zone_name": name,
        "service_zone": "Core",
    }
    return {"release_date": date.fromisoformat(release), **zone_fields, **others}


def make_landing_lines(object_key: str, *lines: str) -> list[dict]:
    return [
        {"object_key": object_key, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _make_arrow_table(columns: Columns, rows: list[dict] | list[tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, feed_or_columns: str | Columns, rows: list[dict] | list[tuple]
) -> DataFrame:
    columns = (
        FEEDS[feed_or_columns] if isinstance(feed_or_columns, str) else feed_or_columns
    )
    return spark.createDataFrame(_make_arrow_table(columns, rows), to_ddl(columns))


def write_feeds(data_dir: Path, **rows_by_feed: list[dict]) -> str:
    """Write one Parquet file per feed and return the directory path. Omitted feeds are written with no rows."""
    for feed in FEEDS:
        write_file(data_dir / f"{feed}.parquet", feed, rows_by_feed.get(feed, []))
    return str(data_dir)


def write_file(path: Path, feed: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(FEEDS[feed], rows), path)


def values(df: DataFrame, *column_names: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows

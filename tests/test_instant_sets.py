from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import timestamp_seconds

from ridecast.functions.clock import SECOND
from ridecast.loads.star_schema import append_unseen_instants
from ridecast.model.tables import TIME_TABLE
from tests.rows import make_df, local_to_utc, values

FEBRUARY_START_EPOCH_SECONDS = int(local_to_utc("2021-02-01").timestamp())


def test_large_month_is_written_as_multiple_sorted_non_overlapping_files(
    spark, warehouse
):
    seconds_df = spark.range(
        FEBRUARY_START_EPOCH_SECONDS, FEBRUARY_START_EPOCH_SECONDS + 600_000
    )
    append_unseen_instants(
        warehouse, seconds_df.select(timestamp_seconds("id").alias("time_column"))
    )
    paths = Path(warehouse.folder.path, TIME_TABLE.name).rglob("part-*")
    timestamps_per_file = sorted(
        pq.ParquetFile(path).read()["time_column"].cast("int64").to_pylist()
        for path in paths
    )
    assert len(timestamps_per_file) > 1
    assert sum(timestamps_per_file, []) == list(
        range(
            FEBRUARY_START_EPOCH_SECONDS * SECOND,
            (FEBRUARY_START_EPOCH_SECONDS + 600_000) * SECOND,
            SECOND,
        )
    )


def test_deduplicates_timestamps_at_microsecond_precision_keeping_earliest_arrival(
    spark, warehouse
):
    def append_timestamps(rows: list[tuple[int, int]]) -> None:
        arrivals_df = make_df(spark, {"micros": "bigint", "arrival": "bigint"}, rows)
        select_exprs = (
            "timestamp_micros(micros) AS time_column",
            "timestamp_seconds(arrival) AS added_at",
        )
        append_unseen_instants(warehouse, arrivals_df.selectExpr(*select_exprs))

    offsets = [
        second * SECOND + micros
        for second in (-61, -60, -1, 0, 31, 32, 59, 60)
        for micros in (0, 1, 999_999)
    ]
    timestamps = [
        origin + offset
        for origin in (0, FEBRUARY_START_EPOCH_SECONDS * SECOND)
        for offset in offsets
    ]
    append_timestamps([(ts, 5) for ts in timestamps[::2]])
    append_timestamps([(ts, arrival) for ts in timestamps for arrival in (9, 7, 7)])
    stored_df = (
        warehouse.table(TIME_TABLE)
        .read()
        .selectExpr("unix_micros(time_column)", "unix_seconds(added_at)")
    )
    assert sorted(map(tuple, stored_df.collect())) == [
        (ts, 7 if index % 2 else 5) for index, ts in enumerate(timestamps)
    ]

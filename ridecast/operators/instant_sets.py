"""Timestamp sets packed into per-minute bitmaps, which are cheap to group, shuffle and compare.

Bit n of a packed row's ``seconds`` bitmap represents the timestamp n seconds after ``base``. The base is
the start of the minute plus the timestamps' shared fractional second, in epoch microseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from ridecast.functions.clock import MINUTE, SECOND
from ridecast.functions.numbers import truncating_div
from ridecast.operators.layout import estimate_task_count


def pack_timestamps(timestamps_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pack the distinct ``time_column`` values into bitmaps, grouped by ``group_cols``."""
    second = truncating_div(pmod(unix_micros("time_column"), lit(MINUTE)), lit(SECOND))
    base = unix_micros("time_column") - col("_second") * SECOND
    bitmap = expr("bit_or(shiftleft(1L, int(_second))) AS seconds")
    return (
        timestamps_df.withColumn("_second", second)
        .groupBy(base.alias("base"), *group_cols)
        .agg(bitmap)
    )


def get_packed_bounds(packed_df: DataFrame) -> DataFrame:
    """Return the earliest and latest ``time_column`` that each packed row can represent."""
    bounds_df = packed_df.select(
        explode(array("base", col("base") + (MINUTE - SECOND))).alias("end")
    )
    return bounds_df.select(timestamp_micros("end").alias("time_column"))


def subtract_timestamps(packed_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
    """Remove the ``time_column`` values in ``timestamps_df`` from ``packed_df`` (set difference)."""
    joined_df = packed_df.join(
        pack_timestamps(timestamps_df).toDF("base", "_taken"), "base", "left"
    )
    return (
        joined_df.withColumn("seconds", expr("seconds & ~coalesce(_taken, 0)"))
        .filter("seconds != 0")
        .drop("_taken")
    )


def estimate_unpack_tasks(packed_df: DataFrame) -> int:
    return estimate_task_count(
        packed_df.sparkSession,
        packed_df.agg(F.sum(bit_count("seconds"))).first()[0] or 0,
    )


def unpack_timestamps(packed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Expand bitmaps into one row per ``time_column``, range-partitioned so that each task covers few months."""
    seconds_df = packed_df.repartitionByRange(num_partitions, "base").withColumn(
        "_second", expr("explode(sequence(0, 59))")
    )
    set_bits_df = seconds_df.filter("getbit(seconds, _second) = 1")
    timestamp = timestamp_micros(col("base") + col("_second") * SECOND)
    return set_bits_df.withColumn("time_column", timestamp).drop("seconds", "_second")

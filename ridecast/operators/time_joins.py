"""Range joins and nearest-timestamp joins.

With only a range condition, these joins would compare every left row with every right row. Instead,
time is bucketed into blocks and the join is an equi-join on the block. All ranking is computed on
the right side, so the left side is never sorted, grouped or assigned IDs. Spark uses a broadcast
join when it finds the right side small enough, and otherwise a shuffle join in which adaptive query
execution (AQE) splits skewed blocks.

Time columns must be timestamps, the tolerance is inclusive, and null timestamps never match.
The two sides must not share column names other than ``by``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    rank,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from ridecast.functions.clock import to_micros
from ridecast.functions.numbers import floor_div
from ridecast.operators.frames import repeat_rows

RANGE_COLUMNS = ("range_block", "range_start", "range_end")

# Sentinel for null timestamps: far from any real value, with headroom to add and subtract without overflow.
_SENTINEL_POSITION = -(2**62 + 2**61)

# Block width as a multiple of the tolerance. At this width, only a third of the right side is replicated
# to an adjacent block.
_SWEEP_BLOCK_TOLERANCES = 6


def _tolerance_to_micros(tolerance: timedelta) -> int:
    if tolerance <= timedelta(0):
        raise ValueError("The tolerance must be positive.")
    return to_micros(tolerance)


def _explode_blocks_within_tolerance(
    time_us: Column, tolerance_us: int, block_width: int
) -> Column:
    return explode(
        sequence(
            floor_div(time_us - tolerance_us, block_width),
            floor_div(time_us + tolerance_us, block_width),
        )
    )


def range_lookup(
    df: DataFrame,
    position: Column,
    ranges_df: DataFrame,
    block_width: int,
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the ranges that contain its integer ``position``.

    ``ranges_df`` must have the ``RANGE_COLUMNS``: one row for each block of ``block_width`` in which a
    range applies, with the range's inclusive start and end.
    """
    # A non-nullable position stops Spark from re-evaluating the expression in an inferred null filter.
    probe_df = df.withColumn("_position", coalesce(position, lit(_SENTINEL_POSITION)))
    right_keys = {name: f"_range_{name}" for name in by}
    conditions = [
        in_range_sql("_position", block_width),
        *(f"`{left}` = `{right}`" for left, right in right_keys.items()),
    ]
    joined_df = probe_df.join(
        ranges_df.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop("_position", *RANGE_COLUMNS, *right_keys.values())


def in_range_sql(position: str, block_width: int) -> str:
    """Build the SQL join condition for ``range_lookup``.

    Joining on the block's start rather than its index forces a separate shuffle of the ranges,
    which AQE needs in order to split a skewed block.
    """
    same_block = (
        f"{position} - pmod({position}, {block_width}L) = range_block * {block_width}L"
    )
    return f"{same_block} AND {position} >= range_start AND {position} <= range_end"


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to every right row at most ``tolerance`` before or after it."""
    tolerance_us = _tolerance_to_micros(tolerance)
    time_us = unix_micros(right_time)
    bands_df = right.select(
        "*",
        _explode_blocks_within_tolerance(time_us, tolerance_us, tolerance_us).alias(
            "range_block"
        ),
        (time_us - tolerance_us).alias("range_start"),
        (time_us + tolerance_us).alias("range_end"),
    )
    return range_lookup(left, unix_micros(left_time), bands_df, tolerance_us, by=by)


def build_nearest_ranges(
    df: DataFrame, time_col: str, tolerance: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``RANGE_COLUMNS`` with the disjoint microsecond ranges in which each row is the nearest match.

    Ties go to the earlier timestamp. Rows with equal timestamps are deduplicated by keeping the smallest,
    comparing the other columns in order. A range that spans blocks is split into one row per block.
    """
    non_null_df = df.filter(f"`{time_col}` IS NOT NULL")
    return df.sparkSession.sql(
        build_nearest_ranges_sql("{timed}", time_col, tolerance, by), timed=non_null_df
    )


def build_nearest_ranges_sql(
    source: str, time_col: str, tolerance: timedelta, by: Sequence[str] = ()
) -> str:
    """Return the ``build_nearest_ranges`` SQL for a table or subquery, so that catalog views can reuse it."""
    tolerance_us = f"{_tolerance_to_micros(tolerance)}L"
    time_us = f"unix_micros(`{time_col}`)"
    keys_sql = "".join(f"`{key}`, " for key in by)
    block_sql = f"({time_us} - pmod({time_us}, {tolerance_us})) DIV {tolerance_us}"
    return f"""
        WITH one_per_time AS (
            SELECT smallest.* FROM (SELECT min(struct(*)) AS smallest FROM {source} GROUP BY {keys_sql}`{time_col}`)
        ), spread AS (
            SELECT *, explode(sequence({block_sql} - 1, {block_sql} + 1)) AS range_block FROM one_per_time
        ), bounded AS (
            SELECT *,
                greatest({time_us} - {tolerance_us}, shiftright(lag({time_us}) OVER in_block + {time_us}, 1) + 1, range_block * {tolerance_us})
                    AS range_start,
                least({time_us} + {tolerance_us}, shiftright(lead({time_us}) OVER in_block + {time_us}, 1), (range_block + 1) * {tolerance_us} - 1)
                    AS range_end
            FROM spread
            WINDOW in_block AS (PARTITION BY {keys_sql}range_block ORDER BY `{time_col}`)
        )
        SELECT * FROM bounded WHERE range_start <= range_end"""


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the right row nearest in time, in either direction, within ``tolerance``.

    ``how`` is ``"inner"`` or ``"left"``. Ties are broken as in ``build_nearest_ranges``. ``left`` may be
    a streaming DataFrame. Each left row is compared with every right timestamp in its block, so use
    ``nearest_times`` if the right side has thousands of timestamps per tolerance interval.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A nearest join is 'inner' or 'left', not {how!r}.")
    ranges_df = build_nearest_ranges(right, right_time, tolerance, by)
    return range_lookup(
        left, unix_micros(left_time), ranges_df, to_micros(tolerance), how, by
    )


def ranked_band_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Perform a ``band_join`` and add a ``ranking`` of each left row's matches.

    Matches are ordered by time difference, then timestamp, then the other columns. The right rows
    that outrank a match lie between its timestamp and that timestamp's reflection about the left
    timestamp. The rank is therefore a difference of two positions in the sorted right side, and the
    joined pairs need no shuffle.
    """
    tolerance_us = _tolerance_to_micros(tolerance)
    time_us = unix_micros(right_time)
    block_window = Window.partitionBy("range_block")
    indexed_df = right.withColumn(
        "range_block",
        _explode_blocks_within_tolerance(time_us, tolerance_us, tolerance_us),
    ).withColumns(
        {
            "_at": time_us,
            "_place": row_number().over(
                block_window.orderBy(right_time, *right.columns)
            ),
            "_rows_before": rank().over(block_window.orderBy(right_time)) - 1,
            "_rows_through": count("*").over(block_window.orderBy(right_time)),
            # Split the time span within tolerance of a block into one cell per row, so dense blocks don't slow lookups.
            "_origin": (col("range_block") - 1) * tolerance_us,
            "_cell_width": ceil(3 * tolerance_us / count("*").over(block_window)),
        }
    )
    bands_df = indexed_df.withColumns(
        {"range_start": time_us - tolerance_us, "range_end": time_us + tolerance_us}
    )
    pairs_df = range_lookup(left, unix_micros(left_time), bands_df, tolerance_us)

    lookup_offset = f"2 * unix_micros(`{left_time}`) - _at - 1 - _origin"
    join_condition = f"""_origin = _step_origin AND ({lookup_offset}) DIV _cell_width = _step_cell
        AND {lookup_offset} >= _step_start AND {lookup_offset} <= _step_end"""
    closer_count_sql = f"""CASE
        WHEN `{right_time}` > `{left_time}` THEN _rows_before - nvl(_step_rows, 0)
        ELSE greatest(_step_rows - _rows_through, 0) END"""
    return pairs_df.join(
        _compute_cumulative_row_counts(indexed_df, 3 * tolerance_us),
        expr(join_condition),
        "left",
    ).select(
        *left.columns,
        *right.columns,
        expr(f"int({closer_count_sql} + _place - _rows_before) AS ranking"),
    )


def _compute_cumulative_row_counts(indexed_df: DataFrame, span_us: int) -> DataFrame:
    """Count a block's rows at or before each offset from its origin, as a step function.

    Returns one row per step and cell.
    """
    next_offset = f"lead(_at - _origin, 1, {span_us}L) OVER (PARTITION BY range_block ORDER BY _at)"
    steps_df = indexed_df.filter("_place = _rows_through").selectExpr(
        "_origin AS _step_origin",
        "_at - _origin AS _step_start",
        f"{next_offset} - 1 AS _step_end",
        "_place AS _step_rows",
        "_cell_width",
    )
    cells = expr(
        "explode(sequence(_step_start DIV _cell_width, _step_end DIV _cell_width))"
    )
    return steps_df.withColumn("_step_cell", cells).drop("_cell_width")


def nearest_times(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``by``, ``left_time`` and the nearest ``right_time`` per left row, for two large, dense inputs.

    Ties go to the earlier timestamp, and ``right_time`` is null if there is no match within ``tolerance``.
    Both sides are deduplicated by timestamp and scanned in one sorted pass per key and block. No pairs
    are generated, hot keys are split by time, and duplicate rows add no cost to the search.
    """
    tolerance_us = _tolerance_to_micros(tolerance)
    block_width = tolerance_us * _SWEEP_BLOCK_TOLERANCES
    time_us = col("_at")
    probe_df = left.select(
        *by, unix_micros(left_time).alias("_at"), lit(True).alias("_asks")
    )
    candidates_df = right.select(
        *by, unix_micros(right_time).alias("_at"), lit(False).alias("_asks")
    ).dropna()
    timeline_df = (
        probe_df.withColumn("_block", floor_div(time_us, block_width))
        .unionByName(
            candidates_df.withColumn(
                "_block",
                _explode_blocks_within_tolerance(time_us, tolerance_us, block_width),
            )
        )
        .groupBy(*by, "_block", "_at")
        .agg(
            count_if("_asks").alias("_left_rows"),
            F.min(when(~col("_asks"), time_us)).alias("_offer"),
        )
    )

    def find_nearest_candidate(window_func: str) -> Column:
        window_sql = f"PARTITION BY {', '.join(f'`{key}`' for key in [*by, '_block'])} ORDER BY _at"
        return expr(
            f"coalesce(_offer, {window_func}(_offer) IGNORE NULLS OVER ({window_sql}))"
        )

    prev_us = col("_before")
    next_us = col("_after")
    nearest_us = when(
        next_us.isNull() | (time_us - prev_us <= next_us - time_us), prev_us
    ).otherwise(next_us)
    matches_df = (
        timeline_df.withColumns(
            {
                "_before": find_nearest_candidate("lag"),
                "_after": find_nearest_candidate("lead"),
            }
        )
        .filter("_left_rows > 0")
        .select(
            *by,
            timestamp_micros(time_us).alias(left_time),
            timestamp_micros(
                when(F.abs(nearest_us - time_us) <= tolerance_us, nearest_us)
            ).alias(right_time),
            "_left_rows",
        )
    )
    return repeat_rows(matches_df, "_left_rows")

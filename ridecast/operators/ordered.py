"""Ordered window calculations that scale to groups of any size.

A regular window shuffles an entire group to one task. These operators take a ``block`` expression that
is non-decreasing in the sort order, process the blocks in parallel, and combine them using one or two
rows per block. A task processes one block or one group's block summaries, never an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when


def with_running_totals(
    df: DataFrame,
    amount_cols: Sequence[str],
    order: str,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (``<amount>_so_far``) and group total (``<amount>_in_all``) for each amount column.

    The running total includes the current row. ``order`` must be unique within a group.
    """
    keys = [*by, "_block"]
    blocked_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*by).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .select(
            *(col(key).alias(f"_of_{key}") for key in keys),
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in amount_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_in_all")
                for name in amount_cols
            ),
        )
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocked_df.join(
        offsets_df, [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
    ).select(
        *df.columns,
        *(
            (col(f"_before_{name}") + F.sum(name).over(block_window)).alias(
                f"{name}_so_far"
            )
            for name in amount_cols
        ),
        *(f"{name}_in_all" for name in amount_cols),
    )


def with_previous_values(
    df: DataFrame,
    value_cols: Sequence[str],
    order: str,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<value>`` from the group's preceding row (a lag), even if it is many blocks earlier.

    ``order`` must be unique within a group.
    """
    values = struct(*value_cols)
    block_window = Window.partitionBy(*by, "_block").orderBy(order)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            "_previous": lag(values).over(block_window),
            "_inner_block": _boundary_partition_key(block_window),
        }
    )
    boundary_window = Window.partitionBy(*by, "_inner_block").orderBy(order)
    return lagged_df.withColumn(
        "_previous", coalesce("_previous", lag(values).over(boundary_window))
    ).select(
        *df.columns,
        *(col("_previous")[name].alias(f"previous_{name}") for name in value_cols),
    )


def collapse_consecutive_runs(
    df: DataFrame,
    state: str,
    order: str,
    max_step: int,
    peak_of: str,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Collapse consecutive rows with the same ``state``, at most ``max_step`` apart, into runs (gaps and islands).

    ``order`` must be an integer column that is unique within a group. Returns one row per run with ``by``,
    ``state``, ``run_start``, ``run_end``, ``run_rows`` and ``run_peak``, the maximum of ``peak_of``.
    """

    def continues_run(window: WindowSpec) -> Column:
        same_state = col(state) == lag(state).over(window)
        return same_state & (col("run_start") - lag("run_end").over(window) <= max_step)

    def merge_runs(
        runs_df: DataFrame,
        partition_col: str,
        window: WindowSpec,
        extends_previous: Column,
    ) -> DataFrame:
        return (
            runs_df.withColumn("_starts", when(extends_previous, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(window))
            .groupBy(*by, partition_col, "_run", state)
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("run_rows").alias("run_rows"),
                F.max("run_peak").alias("run_peak"),
            )
        )

    initial_runs_df = df.withColumn("_block", block).withColumns(
        {
            "run_start": col(order),
            "run_end": col(order),
            "run_rows": lit(1),
            "run_peak": col(peak_of),
        }
    )
    block_window = Window.partitionBy(*by, "_block").orderBy("run_start")
    runs_df = merge_runs(
        initial_runs_df, "_block", block_window, continues_run(block_window)
    )

    runs_df = runs_df.withColumn("_inner_block", _boundary_partition_key(block_window))
    boundary_window = Window.partitionBy(*by, "_inner_block").orderBy("run_start")
    crosses_boundary = continues_run(boundary_window) & (
        col("_block") != lag("_block").over(boundary_window)
    )
    return merge_runs(runs_df, "_inner_block", boundary_window, crosses_boundary).drop(
        "_inner_block", "_run"
    )


def _boundary_partition_key(block_window: WindowSpec) -> Column:
    """Return a key that co-locates the first and last rows of all blocks and keeps interior rows in their block."""
    is_interior = (
        lag("_block").over(block_window).isNotNull()
        & lead("_block").over(block_window).isNotNull()
    )
    return when(is_interior, col("_block"))

"""Surrogate keys for rows that have no natural key and may be duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)

from ridecast.session import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_SPARK_ROW_BITS = 33

# Size of the ID range reserved for each write task.
IDS_PER_RANGE = 2**29
_NUM_ID_RANGES = 2**63 // IDS_PER_RANGE

# Enough for a single write of over 100 TB with 128 MB splits.
MAX_TASKS = 2**20


def with_ranged_ids(
    df: DataFrame, id_col: str, first_range: int = 0, max_tasks: int = MAX_TASKS
) -> DataFrame:
    """Prepend a column of unique, non-negative IDs without a shuffle. The IDs are not consecutive.

    Task ``n`` allocates IDs from range ``first_range + n``, so writes with disjoint ranges never
    collide. Write the result without another shuffle, so that a retried task replaces all of its
    own IDs and no others. The write fails if it overflows the reserved ranges.
    """
    if first_range < 0 or first_range + max_tasks > _NUM_ID_RANGES:
        raise ValueError("These ranges do not fit into non-negative 64-bit ids.")
    partition_id = shiftright("_spark_id", _SPARK_ROW_BITS)
    row_idx = col("_spark_id") % 2**_SPARK_ROW_BITS
    in_bounds = (partition_id < max_tasks) & (row_idx < IDS_PER_RANGE)
    overflow_error = raise_error("Too many tasks, or rows in one task, for unique ids.")
    id_expr = when(
        in_bounds, (partition_id + first_range) * IDS_PER_RANGE + row_idx
    ).otherwise(overflow_error)
    return df.withColumn("_spark_id", monotonically_increasing_id()).select(
        id_expr.alias(id_col), *df.columns
    )


def with_dense_ids(
    df: DataFrame, id_col: str, seed: int = 0, step: int = 1
) -> DataFrame:
    """Prepend a column of sequential IDs (``seed``, ``seed + step``, ...) in arbitrary row order.

    The rows are materialized once to keep their positions stable. Only per-partition counts are then shuffled.
    """
    indexed_df = materialize(df.withColumn("_spark_id", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn(
        "_task", shiftright("_spark_id", _SPARK_ROW_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("_task")) - col("count")
    offsets_df = materialize(
        indexed_df.groupBy("_task")
        .count()
        .select("_task", partition_offset.alias("_offset"))
    )
    position = col("_offset") + col("_spark_id") % 2**_SPARK_ROW_BITS
    return indexed_df.join(offsets_df, "_task").select(
        (position * step + seed).alias(id_col), *df.columns
    )

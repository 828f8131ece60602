"""Partitioning helpers for aggregations and writes that avoid small files and oversized tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from ridecast.operators.keys import MAX_TASKS

# Minimum and maximum target rows per write task, and therefore per file, for a single date.
ROWS_PER_FILE = (50_000, 4_000_000)

# Minimum rows that justify a separate task, and the approximate maximum that a task should group or sort.
ROWS_PER_TASK = (100_000, 500_000)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many tasks ``row_count`` rows need to use the available cores and keep each task small."""
    min_rows, max_rows = ROWS_PER_TASK
    return max(
        min(spark.sparkContext.defaultParallelism, row_count // min_rows),
        math.ceil(row_count / max_rows),
        1,
    )


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    **reducers: Callable[[str], Column],
) -> DataFrame:
    """Group by high-cardinality keys and aggregate each named column with a reducer such as ``sum`` or ``min``.

    A plain ``groupBy`` holds all keys of an input split in one task. Here they are hashed across ``num_partitions``
    partitions. Rows are reduced per key and split before the final aggregation, which also spreads out hot keys.
    """
    agg_exprs = [reducer(name).alias(name) for name, reducer in reducers.items()]
    # Grouping normalizes floating-point keys, so Spark would not reuse a partitioning on the raw keys.
    df = df.withColumns({"_hash": F.hash(*keys), "_split": spark_partition_id()})
    for partition_cols in (["_hash", "_split"], ["_hash"]):
        df = (
            df.repartition(num_partitions, *partition_cols)
            .groupBy(*partition_cols, *keys)
            .agg(*agg_exprs)
        )
    return df.drop("_hash")


def repartition_by_date(
    df: DataFrame,
    date_col: str,
    max_tasks: int = MAX_TASKS,
    rows_per_file: tuple[int, int] = ROWS_PER_FILE,
) -> DataFrame:
    """Assign each date to one partition, splitting large dates across several based on row count.

    Small dates are packed into partitions sequentially to avoid skew from hash collisions. Sizing uses row
    counts rather than bytes, because duplicates compress so well that a large date would look small. A row's
    partition depends only on its values and input split, so it is deterministic across retries. One count
    per date is collected to the driver.
    """
    spark, (min_rows, max_rows) = df.sparkSession, rows_per_file
    counts_by_day = dict(df.groupBy(unix_date(date_col)).count().collect())
    num_cores = spark.sparkContext.defaultParallelism
    total_rows = sum(counts_by_day.values())
    target_rows = min(max(total_rows // (2 * num_cores), min_rows), max_rows)
    capacity = min(math.ceil(total_rows / num_cores), target_rows, ROWS_PER_TASK[1])
    assignments = []
    num_partitions = 0
    partition_rows = capacity
    for epoch_day in sorted(counts_by_day.keys() - {None}):
        num_files = math.ceil(counts_by_day[epoch_day] / target_rows)
        if num_files > 1 or partition_rows >= capacity:
            num_partitions = num_partitions + num_files
            partition_rows = 0
        partition_rows += counts_by_day[epoch_day]
        assignments.append(f"({epoch_day}, {num_partitions - num_files}, {num_files})")
    if num_partitions <= 1:
        return df.repartition(1)
    assignments_df = spark.sql(
        f"SELECT * FROM VALUES {', '.join(assignments)} AS dates(_day, _first_task, _files)"
    )
    salt = when(
        col("_files") > 1, pmod(xxhash64(*df.columns, "_split"), "_files")
    ).otherwise(0)
    return (
        df.withColumn("_split", spark_partition_id())
        .join(assignments_df, unix_date(date_col) == col("_day"), "left")
        .withColumn("_task", (coalesce("_first_task", lit(0)) + salt).cast("int"))
        .repartitionById(min(num_partitions, max_tasks), col("_task"))
        .select(*df.columns)
    )

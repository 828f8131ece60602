"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
)

from ridecast.functions.numbers import nan_as_null, truncating_div

_FLOAT_TYPES = ("double", "float")
_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return one row with each DataFrame's row count under its keyword name, using a single aggregation."""
    tagged_df = union_all(
        df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(dfs.values())
    )
    return tagged_df.selectExpr(
        *(f"count_if(tag = {tag}) AS {name}" for tag, name in enumerate(dfs))
    )


def create_df_from_values(
    spark: SparkSession, column_name: str, values: Iterable[object]
) -> DataFrame:
    """Create a DataFrame with one row per value, so that reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in mapping order. Raises an error if a column is missing."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def nans_as_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nan_as_null(name) for name, dtype in df.dtypes if dtype in _FLOAT_TYPES}
    )


def has_values(df: DataFrame, *columns: str) -> Column:
    """Return a predicate that is true when none of ``columns`` is null or NaN. Supports Parquet pushdown."""
    return expr(has_values_sql(df, *columns))


def has_values_sql(df: DataFrame, *columns: str) -> str:
    float_cols = {name.lower() for name, dtype in df.dtypes if dtype in _FLOAT_TYPES}
    conditions = [f"`{name}` IS NOT NULL" for name in columns]
    conditions += [
        f"NOT isnan(`{name}`)" for name in columns if name.lower() in float_cols
    ]
    return " AND ".join(conditions)


def with_share(df: DataFrame, amount_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``share`` of its ``by`` group's total, without shuffling the group into one partition."""
    if by:
        totals_df = df.groupBy(*by).agg(F.sum(amount_col).alias("_total"))
        return df.join(totals_df, list(by)).select(
            *df.columns, try_divide(amount_col, "_total").alias("share")
        )
    return df.withColumn(
        "share", try_divide(amount_col, df.agg(F.sum(amount_col)).scalar())
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, reversing a ``groupBy().count()``. Counts must be at least 1.

    Large counts are split into chunks and repartitioned before the rows are exploded, to avoid skew.
    """
    last_chunk = truncating_div(col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks_df = df.withColumn("_piece", explode(sequence(lit(0), last_chunk)))
    chunk_size = least(
        col(count_col) - col("_piece") * _COPIES_PER_CHUNK, lit(_COPIES_PER_CHUNK)
    )
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size.cast("int"))))
        .drop(count_col, "_piece", "_copy")
    )

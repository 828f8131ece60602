"""Checks for the constraints that Parquet tables cannot declare or do not enforce."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, inline, isnull, posexplode

from ridecast.operators.frames import (
    has_values,
    has_values_sql,
    nans_as_nulls,
    union_all,
)


def count_column_violations(
    df: DataFrame, required_cols: Sequence[str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return ``column_name``, ``rule``, rows ``checked`` and ``violations`` for each rule in a single pass."""
    rules = [
        (name, "not_null", f"NOT ({has_values_sql(df, name)})")
        for name in required_cols
    ]
    rules += [
        (name, "max_length", f"length(`{name}`) > {limit}")
        for name, limit in max_lengths.items()
    ]
    agg_exprs = [
        f"'{name}', '{rule}', count(*), count_if({violation_sql})"
        for name, rule, violation_sql in rules
    ]
    return _aggregate_and_unpivot(df, agg_exprs).toDF(
        "column_name", "rule", "checked", "violations"
    )


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count`` and distinct ``versions``."""
    versions_df = (
        nans_as_nulls(df).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    keys_df = versions_df.groupBy(*key_cols).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    )
    return keys_df.filter((col("row_count") > 1) | ~has_values(keys_df, *key_cols))


def count_orphans(
    parents: DataFrame | Collection[str], children: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the referential integrity of every column of each child table against a dimension's keys.

    ``parents`` is the dimension's key column or, if the dimension isn't stored, the names of the child
    tables it is derived from, which are then scanned only once. Returns ``table_name``, ``column_name``
    and counts of the non-null values ``checked``, the ``orphans`` and the distinct ``orphan_values``.

    Parent and child keys are unioned and aggregated by value, so the dimension can be large and hot
    keys are partially aggregated before the shuffle.
    """
    foreign_keys: list[tuple[str, str]] = []
    value_dfs = []
    for table_name, child_df in children.items():
        unpivoted_df = child_df.select(
            posexplode(array(*child_df.columns)).alias("link", "value")
        )
        value_dfs.append(
            unpivoted_df.withColumn("link", col("link") + len(foreign_keys))
        )
        foreign_keys += [(table_name, column_name) for column_name in child_df.columns]
    if isinstance(parents, DataFrame):
        value_dfs.append(parents.toDF("value"))
        is_parent = isnull("link")
    else:
        is_parent = col("link").isin(
            [
                i
                for i, (table_name, _) in enumerate(foreign_keys)
                if table_name in parents
            ]
        )

    ref_counts_df = (
        union_all(value_dfs)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(
            (~bool_or(is_parent)).alias("is_orphan"),
            *(
                F.expr(f"count_if(link = {i}) AS uses_{i}")
                for i in range(len(foreign_keys))
            ),
        )
    )
    agg_exprs = [
        f"""'{table_name}', '{column_name}', coalesce(sum(uses_{i}), 0),
            coalesce(sum(uses_{i}) FILTER (WHERE is_orphan), 0), count_if(is_orphan AND uses_{i} > 0)"""
        for i, (table_name, column_name) in enumerate(foreign_keys)
    ]
    return _aggregate_and_unpivot(ref_counts_df, agg_exprs).toDF(
        "table_name", "column_name", "checked", "orphans", "orphan_values"
    )


def _aggregate_and_unpivot(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Evaluate several lists of aggregates in one pass, and return each list as a row."""
    structs = ", ".join(f"struct({expr})" for expr in agg_exprs)
    return df.selectExpr(f"array({structs}) AS outcomes").select(inline("outcomes"))

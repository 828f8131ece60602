"""Dry-run checks of CSV objects in the landing zone, given as rows of ``object_key``, ``line_no`` and ``line_text``."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from ridecast.functions.csv_fields import narrowest_type_sql, split_record
from ridecast.loads.staging import LOAD_TARGETS, LoadTarget, parse_lines
from ridecast.operators.frames import union_all


def build_load_report(lines: DataFrame) -> DataFrame:
    """Report each object's target table, its malformed lines, and whether a strict load would accept it."""
    is_data_line = col("line_no") != 1
    data_line_count = count_if(is_data_line).alias("data_lines")
    malformed_line_no = when(is_data_line & isnotnull("problem"), col("line_no"))

    def build_target_report(target: LoadTarget) -> DataFrame:
        return (
            parse_lines(lines.filter(target.holds("object_key")), target)
            .groupBy("object_key")
            .agg(
                lit(target.table.name).alias("target"),
                data_line_count,
                count(malformed_line_no).alias("malformed_lines"),
                F.min(malformed_line_no).alias("first_bad_line"),
                (count(malformed_line_no) == 0).alias("loadable"),
            )
        )

    unmatched_lines = lines.filter(
        ~reduce(or_, (target.holds("object_key") for target in LOAD_TARGETS))
    )
    return union_all(
        [
            *map(build_target_report, LOAD_TARGETS),
            unmatched_lines.groupBy("object_key").agg(data_line_count),
        ]
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each object's schema: its header's column names and the narrowest type that fits each column's values.

    Only lines with the same field count as the header are considered. Lines are counted by their pattern of
    field types, then aggregated by field count, keeping only the group that contains the header. This avoids
    joining lines to their headers and shuffles very little data.
    """
    field_types_sql = f"transform(fields, text -> {narrowest_type_sql('text')})"
    pattern_counts = (
        lines.withColumn("fields", split_record("line_text"))
        .groupBy(
            "object_key",
            expr("line_no = 1 AS is_header"),
            expr(f"if(line_no = 1, fields, {field_types_sql}) AS cells"),
        )
        .count()
    )
    cells = pattern_counts.select(
        "*", posexplode_outer("cells").alias("index", "cell")
    ).withColumns(
        {
            "name": expr("if(is_header, cell, NULL)"),
            "kind": expr("if(is_header, NULL, cell)"),
        }
    )
    inferred_type = expr("""CASE WHEN every(kind = 'bigint') THEN 'bigint'
                WHEN every(kind IN ('bigint', 'double')) THEN 'double'
                WHEN every(kind = 'timestamp') THEN 'timestamp'
                ELSE 'string' END""")
    column_stats = cells.groupBy(
        "object_key",
        size("cells").alias("width"),
        (col("index") + 1).alias("column_no"),
    ).agg(
        F.max("name").alias("column_name"),
        inferred_type.alias("inferred_type"),
        expr("sum(if(kind IS NOT NULL, count, 0)) AS value_count"),
        expr("sum(if(cell IS NULL, count, 0)) AS empty_count"),
    )
    return column_stats.filter("column_name IS NOT NULL").drop("width")

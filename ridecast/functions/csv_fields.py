"""Strict parsing and type casting of CSV lines.

Spark's CSV reader is too lenient for ingestion in some cases: it skips blank lines, parses ``"12,50"`` as
1250 and accepts a date as a timestamp. In others it is too strict: it rejects ``7.0`` as an integer.
The casting rules here are SQL strings, since a line needs one expression per field.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from ridecast.functions.numbers import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

_INTEGER = r"\A-?\d{1,18}\z"
_WHOLE_NUMBER = r"\A-?\d++(?:\.0++)?\z"
_PLAIN_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"
_WALL_CLOCK = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_record(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields. Return null if its quoting is malformed."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), transform(raw_fields, unquote)
    )


def typed_value_sql(field_sql: str, data_type: str) -> str:
    """Build SQL that casts ``field_sql`` to ``data_type``, yielding null for empty or invalid values.

    ``data_type`` is an integer or decimal type, ``double``, ``timestamp_ntz`` or ``varchar(n)``.
    """
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", data_type):
        is_valid = f"length({field_sql}) BETWEEN 1 AND {varchar_match[1]}"
        value = field_sql
    elif data_type in ("smallint", "int", "bigint"):
        is_valid = _matches(field_sql, _WHOLE_NUMBER)
        value = f"try_cast(substring_index({field_sql}, '.', 1) AS {data_type})"
    elif data_type == "timestamp_ntz":
        is_valid = _matches(field_sql, _WALL_CLOCK)
        value = f"try_cast({field_sql} AS {data_type})"
    elif data_type == "double":
        value = f"try_cast({field_sql} AS double)"
        is_valid = f"{_matches(field_sql, _PLAIN_DECIMAL)} AND abs({value}) < double('Infinity')"
    elif data_type.startswith("decimal"):
        is_valid = _matches(field_sql, _PLAIN_DECIMAL)
        value = f"try_cast({field_sql} AS {data_type})"
    else:
        raise ValueError(f"No strict CSV rule for the type {data_type}")
    return f"CASE WHEN {is_valid} THEN {value} END"


def narrowest_type_sql(field_sql: str) -> str:
    """Build SQL that infers a field's type, trying bigint, double, timestamp, then string. Empty fields yield null."""
    return f"""CASE
        WHEN {field_sql} = '' THEN NULL
        WHEN {_matches(field_sql, _INTEGER)} THEN 'bigint'
        WHEN {_matches(field_sql, _PLAIN_DECIMAL)} THEN 'double'
        WHEN {typed_value_sql(field_sql, "timestamp_ntz")} IS NOT NULL THEN 'timestamp'
        ELSE 'string' END"""


def _matches(field_sql: str, pattern: str) -> str:
    return f"{field_sql} RLIKE r'{pattern}'"

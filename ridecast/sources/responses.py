"""Parse raw JSON responses from the weather service.

A response is usable if its payload is a single valid JSON object with an ``observations`` array, which
may be empty. The array is split into one JSON string per record and each record is parsed separately,
so a malformed record or field does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from ridecast.schemas import WEATHER_COLUMNS

# Source names of the nine extracted fields, in the same order as WEATHER_COLUMNS.
RECORD_FIELDS = (
    "valid_time_gmt",
    "temp",
    "dewPt",
    "rh",
    "pressure",
    "wspd",
    "precip_hrly",
    "feels_like",
    "wx_phrase",
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAYLOAD_SCHEMA = "struct<observations: array<string>>"

# Parse numbers as doubles so that 7.0 is accepted as 7. String and bigint fields use variants, because
# the parser would otherwise coerce any value to a string and lose precision on large integers.
_RECORD_SCHEMA = ", ".join(
    f"{field} {'variant' if data_type in ('string', 'bigint') else 'double'}"
    for field, data_type in zip(RECORD_FIELDS, WEATHER_COLUMNS.values())
)


def extract_record_json(payload_col: str = "payload") -> Column:
    """Return a payload's records as an array of JSON strings, or null if the payload is unusable."""
    # The parser ignores anything after the first value. Wrapping it in an array makes trailing text a parse error.
    wrapped_payload = concat(lit("["), col(payload_col), lit(",null]"))
    values = from_json(wrapped_payload, f"array<{_PAYLOAD_SCHEMA}>", _STRICT_JSON)
    return when(size(values) == 2, get(values, 0)["observations"])


def parse_record(json_col: str, schema: str) -> Column:
    return from_json(json_col, schema, _STRICT_JSON)


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(extract_record_json().isNull())


def get_latest_usable_records(
    responses: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``group_cols`` and the ``records`` of each group's latest usable response (null if it has none)."""
    return get_latest_parsed_records(
        responses.withColumn("records", extract_record_json()), group_cols
    )


def get_latest_parsed_records(
    parsed: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_usable_records``, but for responses that already have a ``records`` column."""
    recency = when(col("records").isNotNull(), struct("fetched_at", "response_id"))
    return parsed.groupBy(*group_cols).agg(max_by("records", recency).alias("records"))


def flatten_records(
    df: DataFrame, records: Column, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode ``records`` into rows of ``passthrough_cols``, ``record_no`` (array index) and the nine weather fields.

    Fields that are missing, null or invalid for their type become null; the record is not dropped.
    """
    exploded = df.select(
        *passthrough_cols, posexplode(records).alias("record_no", "record")
    )
    parsed = exploded.withColumn("record", parse_record("record", _RECORD_SCHEMA))
    field_exprs = (
        f"{_safe_cast_sql(f'record.{field}', data_type)} AS {name}"
        for field, (name, data_type) in zip(RECORD_FIELDS, WEATHER_COLUMNS.items())
    )
    return parsed.selectExpr(*passthrough_cols, "record_no", *field_exprs)


def _safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"CASE WHEN schema_of_variant({expr}) = 'STRING' THEN string({expr}) END"
    if data_type == "double":
        return f"CASE WHEN abs({expr}) < double('Infinity') THEN {expr} END"
    if data_type == "bigint":
        is_number = f"substring_index(schema_of_variant({expr}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        as_decimal = f"try_cast({expr} AS decimal(38, 18))"
        return f"CASE WHEN {is_number} AND {as_decimal} = floor({as_decimal}) THEN try_cast({as_decimal} AS bigint) END"
    return f"CASE WHEN {expr} = rint({expr}) THEN try_cast({expr} AS {data_type}) END"

"""Audits of the weather feeds: field completeness, observation gaps and precipitation by weather phrase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    is_variant_null,
    isnotnull,
    lit,
    map_keys,
    nullif,
    schema_of_variant_agg,
    struct,
    try_divide,
)

from ridecast.functions.clock import from_epoch_seconds
from ridecast.functions.numbers import nan_as_null
from ridecast.model.weather import (
    FACT_COLUMN_MAPPING,
    REPORT_INTERVAL_SECONDS,
    epoch_day,
    normalize_weather_phrase,
)
from ridecast.operators.ordered import with_previous_values
from ridecast.sources.responses import (
    RECORD_FIELDS,
    flatten_records,
    parse_record,
    extract_record_json,
)


def flatten_response_records(responses: DataFrame) -> DataFrame:
    """Return one row per record with its response ID and 1-based ``record_no``, using weather fact column names."""
    passthrough_columns = ["response_id", "station_code"]
    records = flatten_records(responses, extract_record_json(), passthrough_columns)
    conversions = {
        "record_no": col("record_no") + 1,
        "valid_time_gmt": from_epoch_seconds("valid_time_gmt"),
    }
    return records.withColumns(conversions).withColumnsRenamed(FACT_COLUMN_MAPPING)


def compute_field_completeness(responses: DataFrame) -> DataFrame:
    """Count the non-null values of each field in each station's records, and flag fields that are always populated.

    ``wanted`` marks the nine fields that the load keeps.
    """
    records = responses.select(
        "station_code", explode(extract_record_json()).alias("record")
    )
    parsed_records = records.withColumn(
        "record", parse_record("record", "map<string, string>")
    )

    # Emit an extra null field name per record; its count is the station's total record count.
    field_names = expr("array_union(coalesce(map_keys(record), array()), array(NULL))")
    counts = (
        parsed_records.withColumn("field_name", explode(field_names))
        .groupBy("station_code", "field_name")
        .agg(
            count("*").alias("occurrences"),
            expr("count(record[field_name]) AS present"),
        )
    )
    return (
        counts.withColumn(
            "records", F.max("occurrences").over(Window.partitionBy("station_code"))
        )
        .filter("field_name IS NOT NULL")
        .select("station_code", "field_name", "records", "present")
        .withColumns(
            {
                "kept": expr("present = records"),
                "wanted": col("field_name").isin(*RECORD_FIELDS),
            }
        )
    )


def select_complete_fields(
    responses: DataFrame,
    passthrough_columns: tuple[str, ...] = ("station_code", "request_date"),
) -> DataFrame:
    """Return one row per record with ``passthrough_columns`` and the always-populated fields, cast to inferred types.

    A field whose name collides with another column (case-insensitively) gets a trailing underscore.
    """
    raw_records = responses.select(
        *passthrough_columns, explode(extract_record_json()).alias("record")
    )
    records = raw_records.withColumn(
        "record", parse_record("record", "map<string, variant>")
    )
    columns = []
    used_names = {name.lower() for name in passthrough_columns}
    for field, data_type in _infer_complete_fields(records).items():
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(col("record")[field].cast(data_type).alias(name))
    return records.select(*passthrough_columns, *columns)


def _infer_complete_fields(records: DataFrame) -> dict[str, str]:
    """Infer the SQL type of each field that is populated in every record.

    Such a field must be in the first record, so only that record's fields are checked, however many exist overall.
    """
    first_row = records.select(map_keys("record").alias("fields")).first()
    if not (first_row and first_row.fields):
        return {}
    values = [col("record")[field] for field in first_row.fields]
    field_stats = records.agg(
        *(
            struct(
                bool_and(isnotnull(v) & ~is_variant_null(v)), schema_of_variant_agg(v)
            )
            for v in values
        )
    ).first()
    complete_fields = {
        field: json_type
        for field, (is_complete, json_type) in zip(first_row.fields, field_stats)
        if is_complete
    }
    return {
        field: _json_type_to_sql_type(complete_fields[field])
        for field in sorted(complete_fields)
    }


def _json_type_to_sql_type(json_type: str) -> str:
    if json_type in ("BIGINT", "BOOLEAN"):
        return json_type
    return "DOUBLE" if json_type.startswith(("DECIMAL", "DOUBLE")) else "STRING"


def find_observation_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between each station's consecutive observations.

    ``uncovered_seconds`` is the part of a gap more than an hour from both ends, where rides have no weather match.
    """
    times = (
        observations.select("station_code", col("valid_time_gmt").alias("time"))
        .dropna()
        .distinct()
    )
    intervals = with_previous_values(
        times, ["time"], "time", epoch_day("time"), ["station_code"]
    )
    gap = col("time") - col("previous_time")
    return intervals.filter(gap > REPORT_INTERVAL_SECONDS).select(
        "station_code",
        from_epoch_seconds("previous_time").alias("gap_start"),
        from_epoch_seconds("time").alias("gap_end"),
        gap.alias("gap_seconds"),
        greatest(gap - 2 * REPORT_INTERVAL_SECONDS, lit(0)).alias("uncovered_seconds"),
    )


def compare_phrase_to_precipitation(observations: DataFrame) -> DataFrame:
    """Count the observations with positive, zero or missing precipitation for each weather phrase."""
    precipitation = nan_as_null("precip_hrly")
    classification = coalesce(
        nullif(normalize_weather_phrase("wx_phrase"), lit("")), lit("unknown")
    )
    return observations.groupBy(classification.alias("classification")).agg(
        count("*").alias("observations"),
        count_if(precipitation > 0).alias("wet"),
        count_if(precipitation <= 0).alias("dry"),
        count_if(precipitation.isNull()).alias("unmeasured"),
        try_divide(count_if(precipitation > 0), count(precipitation)).alias(
            "wet_share"
        ),
        F.max(precipitation).alias("max_precipitation"),
    )

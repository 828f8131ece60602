"""Read landed CSV files with schema inference: column names come from each header, types from all its records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    get,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from ridecast.functions.csv_fields import split_record
from ridecast.quality.landing_audits import infer_schemas
from ridecast.session import materialize
from ridecast.sources.files import Folder
from ridecast.sources.objects import read_numbered_lines
from ridecast.sources.warehouse import TableSpec

NON_RECORDS = TableSpec(
    "landed_non_records",
    {"object_key": "string", "line_no": "bigint", "line_text": "string"},
)

# Maps each inferred type to its Spark type.
_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


class LandedFiles:
    """Reader for the CSV files under a key prefix.

    A record is a non-header line with valid quoting and the same number of fields as the header.
    """

    def __init__(self, landing_folder: Folder, prefix: str = ""):
        lines = read_numbered_lines(landing_folder, prefix)
        columns = sort_array(
            collect_list(struct("column_no", "column_name", "inferred_type"))
        )
        self._schemas = materialize(
            infer_schemas(lines).groupBy("object_key").agg(columns.alias("columns"))
        )
        data_lines = lines.filter("line_no > 1").join(
            self._schemas, "object_key", "left"
        )
        self._lines = data_lines.withColumn("fields", split_record("line_text"))
        self._is_record = (array_size("fields") == array_size("columns")).eqNullSafe(
            True
        )

    def fields(self) -> DataFrame:
        """Return one row per record field, with its value in the column for its inferred type, or null if empty."""
        cells = inline(when(self._is_record, arrays_zip("columns", "fields"))).alias(
            "column", "text"
        )
        inferred_type = col("column.inferred_type")
        text = col("text")
        values = (
            _cast_to_inferred_type(when(inferred_type == dtype, text), dtype).alias(
                f"{dtype}_value"
            )
            for dtype in _TYPES
        )
        key_cols = ["object_key", "line_no"]
        return self._lines.select(*key_cols, cells).select(
            *key_cols, "column.column_no", "column.column_name", *values
        )

    def table(self, object_key: str) -> DataFrame:
        """Return one file's records with its header's column names and inferred types."""
        is_target_file = col("object_key") == object_key
        schema = self._schemas.filter(is_target_file).first()
        if schema is None:
            raise FileNotFoundError(
                f"No file with a readable header has landed as {object_key}"
            )
        values = (
            _cast_to_inferred_type(get("fields", column_no - 1), dtype).alias(name)
            for column_no, name, dtype in schema.columns
        )
        return self._lines.filter(is_target_file & self._is_record).select(*values)

    def non_records(self) -> DataFrame:
        return self._lines.filter(~self._is_record).select(*NON_RECORDS.columns)


def _cast_to_inferred_type(text: Column, inferred_type: str) -> Column:
    return nullif(text, lit("")).cast(_TYPES[inferred_type])

"""Split a table into ascending date or timestamp batches. The range filters are pushed down to the Parquet scan."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

# Functions that convert each supported type to and from an integer epoch offset.
_EPOCH_CONVERTERS = {
    "date": (unix_date, date_from_unix_date),
    "timestamp": (unix_micros, timestamp_micros),
}


def compute_batch_boundaries(
    df: DataFrame, col_name: str, num_batches: int
) -> list[Column]:
    """Compute the boundaries that split a column's range into equal-width batches."""
    to_epoch, from_epoch = _EPOCH_CONVERTERS[dict(df.dtypes)[col_name]]
    min_epoch, max_epoch = (
        bound or 0
        for bound in df.agg(
            to_epoch(F.min(col_name)), to_epoch(F.max(col_name))
        ).first()
    )
    return [
        from_epoch(lit(min_epoch + (max_epoch - min_epoch) * i // num_batches))
        for i in range(1, num_batches)
    ]


def split_at_boundaries(
    df: DataFrame, split_col: Column, boundaries: list[Column]
) -> list[DataFrame]:
    """Split rows into ascending batches, using each boundary as an inclusive upper bound. Nulls go in the first batch."""
    above_bounds = [
        lit(True),
        *(split_col.isNotNull() & (split_col > boundary) for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def split_into_range_batches(
    df: DataFrame, col_name: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into batches that cover equal-width ranges of a column."""
    return split_at_boundaries(
        df, col(col_name), compute_batch_boundaries(df, col_name, num_batches)
    )

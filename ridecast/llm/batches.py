"""Helpers for running vectorised Python over Arrow batches in chunks of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ridecast
from ridecast.session import create_scratch_folder

# A chunk's intermediate arrays use tens of times this much memory.
CHUNK_BYTES = 2 * 2**20

_ARCHIVE = "ridecast-workers.zip"

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    _distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            arrays = [
                _as_arrow(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_transform, schema)


def add_computed_columns(
    docs: DataFrame,
    compute_fn: Callable[..., Columns],
    schema: str,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to chunks of the ``inputs`` columns.

    Existing columns with the same names are replaced. All other columns pass through, and there is no shuffle.
    """
    added_schema = StructType.fromDDL(schema)
    col_names = [name.lower() for name in docs.columns]
    input_indices = [col_names.index(name) for name in inputs]
    passthrough_indices = [
        i for i, name in enumerate(col_names) if name not in added_schema.names
    ]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, input_indices[0]):
            yield [
                *map(chunk.column, passthrough_indices),
                *compute_fn(*map(chunk.column, input_indices)),
            ]

    # Pass columns by position, since their names may contain dots or differ only in case.
    positional_df = docs.toDF(*(f"column_{i}" for i in range(len(col_names))))
    return map_batches(
        positional_df,
        transform,
        StructType([*(docs.schema[i] for i in passthrough_indices), *added_schema]),
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        byte_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch.column(column)).fill_null(0))]
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, side="right"
                    )
                )
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _as_arrow(column: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(ridecast.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive passed to spark-submit, which the executors already have.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(
        create_scratch_folder(spark, "library").write_bytes(_ARCHIVE, buffer.getvalue())
    )

"""Read and write text objects in a landing area, with object-store-style lookup by key prefix.

The object with key ``a/b.csv`` is stored at ``<landing_dir>/a/b.csv``. If an object is too large for one task, or
its key is also the parent of other keys, it is stored as a directory of numbered chunks that each repeat the header.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    size,
    substr,
    try_url_decode,
    when,
)

from ridecast.functions.numbers import floor_div
from ridecast.session import materialize, materialized
from ridecast.sources.files import Folder, escape_glob
from ridecast.sources.warehouse import create_empty_df

LINES_PER_CHUNK = 1_000_000

_LINE_COLUMNS = {
    "object_key": "string",
    "piece": "bigint",
    "split": "bigint",
    "place": "bigint",
    "line_text": "string",
}
_CHUNK_PATH_PATTERN = r"/piece=(-?\d+)/[^/]+\z"

# Percent-encode what is unsafe in a path: colons, names that readers treat as hidden or compressed, and empty names.
_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    (r"(?<![^/])_", "%5F"),
    (r"(?<![^/])\.|\.(?=(?:gz|gzip|bz2|lz4|zst|zstd|snappy|deflate)$)", "%2E"),
    (r"(?<![^/])/|/$", "%2F"),
)


def put_objects(
    lines: DataFrame, landing_dir: Folder, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write rows of ``object_key``, ``line_no`` and ``line_text`` as objects. The keys must not already exist.

    Executors write each file to a temporary path and then rename it, so tasks are safe to retry.
    """
    lines = lines.withColumn("piece", floor_div(col("line_no") - 1, lines_per_piece))
    staging_dir = landing_dir.make_new(f"_incoming-{uuid.uuid4().hex}")
    with materialized(_get_file_paths_and_headers(lines)) as files:
        headers = files.select("path", lit(None).alias("line_no"), "line_text")
        data_lines = lines.filter("line_no != 1").join(
            files.drop("line_text"), ["object_key", "piece"]
        )
        # Readers strip one trailing carriage return and one leading BOM, so add an extra to preserve the original.
        line_ending = when(col("line_text").endswith("\r"), "\r\n").otherwise("\n")
        bom = when(
            isnull("line_no") & col("line_text").startswith("\N{BOM}"), "\N{BOM}"
        ).otherwise("")
        ordered = headers.unionByName(data_lines.select(*headers.columns)).repartition(
            "path"
        )
        ordered = ordered.sortWithinPartitions("path", asc_nulls_first("line_no"))
        _write_files(
            ordered.select("path", concat(bom, "line_text", line_ending).alias("text")),
            staging_dir,
        )
    staging_dir.discard()


def read_lines(landing_dir: Folder, prefix: str = "") -> DataFrame:
    """Read all lines of the objects whose key starts with ``prefix``, including headers and blank lines.

    Large files are split across tasks. ``piece`` is the chunk number, ``split`` is the input split's byte offset
    in that chunk, and ``place`` is the line's zero-based position in the split. No shuffle is required.
    """
    pattern = escape_glob(f"{landing_dir.path}/{_key_to_path(prefix + '*')[:-1]}") + "*"
    if not landing_dir.matches_any(pattern):
        return create_empty_df(landing_dir.spark, _LINE_COLUMNS)
    raw_lines = landing_dir.spark.read.text(
        pattern, lineSep="\n", recursiveFileLookup=True
    )
    lines = _with_line_positions(
        raw_lines.select("_metadata.file_path", "_metadata.file_block_start", "value")
    )
    path = _percent_decode(regexp_replace("file_path", r"\A[^/]*(//[^/]*)?", ""))
    encoded_key = regexp_replace(
        substr(path, lit(len(landing_dir.absolute_path()) + 2)), _CHUNK_PATH_PATTERN, ""
    )
    return lines.select(
        _percent_decode(encoded_key).alias("object_key"),
        coalesce(
            regexp_extract("file_path", _CHUNK_PATH_PATTERN, 1).try_cast("bigint"),
            lit(0),
        ).alias("piece"),
        col("file_block_start").alias("split"),
        "place",
        expr(
            "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line from the ``read_lines`` output and return ``object_key`` and ``line_text``."""
    return lines.filter("split > 0 OR place > 0").select("object_key", "line_text")


def read_numbered_lines(landing_dir: Folder, prefix: str = "") -> DataFrame:
    """Read objects as ``object_key``, ``line_no`` and ``line_text`` rows for ``put_objects`` and the landing audits."""
    lines = materialize(read_lines(landing_dir, prefix))
    split_keys = ["object_key", "piece", "split"]
    object_window = Window.partitionBy("object_key").orderBy("piece", "split")
    has_duplicate_header = (
        (col("split") == 0) & (row_number().over(object_window) > 1)
    ).cast("int")
    line_counts = (
        lines.groupBy(*split_keys).count().withColumn("skipped", has_duplicate_header)
    )
    first_line_no = (
        F.sum(col("count") - col("skipped")).over(object_window) - col("count") + 1
    )
    joined = lines.join(
        materialize(line_counts.withColumn("first_no", first_line_no)), split_keys
    ).filter("place >= skipped")
    return joined.selectExpr("object_key", "first_no + place AS line_no", "line_text")


def _get_file_paths_and_headers(lines: DataFrame) -> DataFrame:
    """Return the output ``path`` and header (as ``line_text``) for each chunk of each object."""
    header = F.max(when(col("line_no") == 1, col("line_text")).otherwise(""))
    path = col("object_key")
    for pattern, replacement in _ESCAPES:
        path = regexp_replace(path, pattern, replacement)
    objects = lines.groupBy("object_key").agg(
        header.alias("line_text"), collect_set("piece").alias("pieces")
    )
    objects = objects.withColumn("path", path)
    parent_paths_sql = "transform(sequence(0, regexp_count(path, '/')), depth -> substring_index(path, '/', depth))"
    parent_dirs = objects.selectExpr(
        f"explode({parent_paths_sql}) AS path", "true AS is_folder"
    ).distinct()
    chunk_path = concat("path", lit("/piece="), "piece", lit("/part-00000.csv"))
    return (
        objects.join(parent_dirs, "path", "left")
        .withColumn("piece", explode("pieces"))
        .withColumn(
            "path",
            when(col("is_folder") | (size("pieces") > 1), chunk_path).otherwise(
                col("path")
            ),
        )
        .select("object_key", "piece", "path", "line_text")
    )


def _write_files(df: DataFrame, staging_dir: Folder) -> None:
    """Write consecutive rows with the same ``path`` to that file, relative to the parent of ``staging_dir``.

    Uses PyArrow because Spark's writers do not support custom file names.
    """
    staging_uri = re.sub(r"\As3[an]:", "s3:", staging_dir.encoded_uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, staging_path = FileSystem.from_uri(staging_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["text"].to_pylist())
        )
        for path, lines in groupby(rows, key=itemgetter(0)):
            temp_path = f"{staging_path}/{uuid.uuid4().hex}"
            target_path = f"{staging_path.rsplit('/', 1)[0]}/{path}"
            with file_system.open_output_stream(temp_path, buffer_size=2**20) as file:
                file.writelines(text.encode() for _, text in lines)
            file_system.create_dir(target_path.rsplit("/", 1)[0])
            file_system.move(temp_path, target_path)
            yield pa.record_batch({"path": [path]})

    df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add each line's position within its input split, in scan order. Spark's text reader does not expose this."""

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split, next_position = None, 0
        for batch in filter(len, batches):
            splits = pc.binary_join_element_wise(
                batch[0], batch[1].cast(batch[0].type), pa.scalar("@", batch[0].type)
            )
            runs = pc.run_end_encode(splits)
            run_ends = runs.run_ends.to_numpy()
            run_starts = np.concatenate(
                [
                    [-next_position if splits[0].as_py() == last_split else 0],
                    run_ends[:-1],
                ]
            )
            positions = np.arange(len(batch)) - np.repeat(
                run_starts, np.diff(run_ends, prepend=0)
            )
            last_split = splits[-1].as_py()
            next_position = positions[-1] + 1
            yield batch.append_column("place", pa.array(positions))

    return lines.mapInArrow(
        add_positions,
        "file_path string, file_block_start bigint, value string, place bigint",
    )


def _key_to_path(key: str) -> str:
    for pattern, replacement in _ESCAPES:
        key = re.sub(pattern, replacement, key)
    return key


def _percent_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)

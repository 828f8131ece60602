"""Helpers for reading the corpus, checkpointing intermediate tables, and joining results back to documents."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ridecast.session import create_scratch_folder
from ridecast.sources.files import Folder

Materializer = Callable[[DataFrame], DataFrame]

_ROW_KEY_TYPE = "struct<doc_id: long, content: long>"
ROW_KEY_DDL = f"row_key {_ROW_KEY_TYPE}"

# Spark's minimum file split size. A table with fewer bytes per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 * 2**20

_BLOOM_FILTER_WORDS = 2**19

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give each core a split."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/documents.parquet").size() < cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(cores) if is_small else docs


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame by writing it to shared scratch space and reading it back.

    A checkpoint survives executor loss and has a known size, which Spark uses to choose join strategies.
    Its shuffle files are released as soon as it is written, and it is deleted when the context exits.
    """
    folder = create_scratch_folder(spark, "corpus")

    def checkpoint(df: DataFrame) -> DataFrame:
        path = (folder / uuid.uuid4().hex).path
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        folder.discard()


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation that reads ``text``, and return only the columns of ``docs``.

    The other columns are temporarily renamed to avoid name collisions.
    """
    temp_names = [
        "text" if name.lower() == "text" else f"hidden_{idx}"
        for idx, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def row_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``, as ids may be null or duplicated."""
    # Matching the stored key's type avoids an implicit cast in joins, so they can reuse a partitioning by this key.
    return (
        struct("doc_id", xxhash64(isnull("text"), "text", *extra_cols))
        .cast(_ROW_KEY_TYPE)
        .alias("row_key")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``df`` whose ``key`` is not in ``keys_df``, to reduce the shuffle when joining the two.

    Broadcasts a Bloom filter of at most ``_BLOOM_FILTER_WORDS`` 64-bit words. It has no false negatives, and
    exceeding a few million keys only raises the false positive rate.
    """
    key_hash = xxhash64(key)
    word_idx = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom = broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom,
        (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per ``row_key``."""
    result_cols = [name for name in results.columns if name != "row_key"]
    keyed_docs = docs.drop(*result_cols).select(
        row_key(), struct("*").alias("document")
    )
    return keyed_docs.join(results, "row_key", "left").select(
        "document.*", *result_cols
    )


def select_by_row_key(docs: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """For each row of ``keys_df``, return one document whose ``key`` matches that row's ``row_key``."""
    keyed_docs = docs.select(key, struct("*").alias("document"))
    tie_breaker = xxhash64(col("document").cast("string"))
    row_num = row_number().over(Window.partitionBy("row_key").orderBy(tie_breaker))
    deduplicated = keyed_docs.withColumn("place", row_num).filter("place = 1")
    return deduplicated.join(keys_df.select("row_key"), "row_key").select("document.*")

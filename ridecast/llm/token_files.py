"""Read and write the corpus as one Huffman-coded stream of token ids in ascending ``doc_id`` order.

A token directory contains three datasets. Parquet is used only as a container, so that Spark's commit
protocol writes each file exactly once on any file system.

``code``
    ``token_id, bits``: the code lengths, which determine the canonical Huffman code.
``segments``
    One file per ``doc_id`` range, one row per chunk of complete documents: their ``doc_ids`` and
    ``doc_tokens``, the encoded ``bits``, and ``checkpoints``, the bit offset of every ``block_size``-th token.
``parts``
    ``part, start``: the global token offset of each file.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from ridecast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
)
from ridecast.llm.batches import Columns, iter_chunks, map_batches
from ridecast.llm.huffman import HuffmanCode, compute_code_lengths
from ridecast.llm.tables import workspace
from ridecast.llm.tokenizing import shared_encoder

_CODEBOOK_SCHEMA = "token_id long, bits int"
_PARTS_SCHEMA = "part int, start long"
_SEGMENTS_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " block_size int, checkpoints array<long>, bits binary"
)

# Segment rows are large: check the write buffer size after every row, and keep row groups small for readers.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    max_bits: int = 18,
    block_size: int = 512,
) -> None:
    """Encode every text with the ``tokenizer`` definition and write a new token directory at ``path``.

    Each text is tokenized once and ``end_id`` is appended. The Huffman code is optimal for the corpus token
    frequencies, with code lengths limited to ``max_bits``. Only those frequencies and one total per file
    are collected to the driver.

    A null or empty text encodes to just ``end_id``, and long texts are not truncated. Rows with duplicate
    ids are all written in a deterministic order, and null ids sort last. Other columns are ignored. Empty
    input produces a directory that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    vocab_size = max(shared_encoder(tokenizer).vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("content"),
        make_valid_utf8("text").alias("text"),
    )
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(tokenizer), end_id, id_type
    )

    with workspace(spark) as materialize:
        tokenized = map_batches(
            texts, tokenize, "doc_id long, content long, ids binary"
        )
        # A unique tiebreaker avoids skew by letting identical rows span multiple range partitions.
        tokenized = materialize(
            tokenized.withColumn("serial", monotonically_increasing_id())
        )
        lengths = compute_code_lengths(
            _count_token_ids(tokenized, vocab_size, id_type), max_bits
        )
        sort_keys = [asc_nulls_last("doc_id"), "content", "serial"]
        sorted_docs = (
            tokenized.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
        )
        segments = map_batches(
            sorted_docs,
            partial(_encode_segments, lengths, id_type, block_size),
            _SEGMENTS_SCHEMA,
        )
        segments.write.options(**_SEGMENT_WRITE_OPTIONS).parquet(f"{path}/segments")

    used_ids = np.flatnonzero(lengths)
    _write_single_file(
        spark,
        {"token_id": used_ids, "bits": lengths[used_ids].astype(np.int32)},
        f"{path}/code",
    )
    totals = sorted(
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    starts = [0, *accumulate(n_tokens for _, n_tokens in totals)][:-1]
    parts = {
        "part": pa.array([part for part, _ in totals], pa.int32()),
        "start": pa.array(starts, pa.int64()),
    }
    _write_single_file(spark, parts, f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into one row per document, without a shuffle.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``, which
    are little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/code").toArrow()
    lengths = np.bincount(
        codebook["token_id"].to_numpy(), codebook["bits"].to_numpy()
    ).astype(np.uint8)
    part_starts = spark.sparkContext.broadcast(
        dict(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").collect())
    )
    return map_batches(
        spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments"),
        partial(_decode_segments, lengths, part_starts),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize(
    tokenizer: Broadcast,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        ids, offsets = shared_encoder(tokenizer.value).encode(chunk["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        byte_offsets = (offsets + np.arange(len(offsets))) * id_type.itemsize
        yield chunk["doc_id"], chunk["content"], binary_array(
            terminated_ids, byte_offsets
        )


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        tokenized.select("ids"), count_partition, "token_id long, uses long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _encode_segments(
    lengths: np.ndarray,
    id_type: np.dtype,
    block_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    codec = HuffmanCode(lengths)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for chunk in iter_chunks(batches, "ids"):
        data, offsets = flatten_bytes(chunk["ids"])
        ids = data.view(id_type)
        bits, checkpoints = codec.encode(ids, block_size)
        doc_ids = list_array(chunk["doc_id"], np.array([0, len(chunk)]))
        doc_tokens = np.diff(offsets) // ids.itemsize
        yield [partition_id], [start], [len(ids)], doc_ids, [doc_tokens], [
            block_size
        ], [checkpoints], [bits]
        start += len(ids)


def _decode_segments(
    lengths: np.ndarray, part_starts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    codec = HuffmanCode(lengths)
    for batch in batches:
        for (
            part,
            start_in_part,
            n_tokens,
            doc_ids,
            doc_tokens,
            block_size,
            checkpoints,
            bits,
        ) in zip(*batch.columns):
            ids = codec.decode(
                bits.as_py(),
                checkpoints.values.to_numpy(),
                block_size.as_py(),
                n_tokens.as_py(),
            )
            offsets = sizes_to_offsets(doc_tokens.values.to_numpy())
            starts = (
                part_starts.value[part.as_py()] + start_in_part.as_py() + offsets[:-1]
            )
            yield doc_ids.values, starts, doc_tokens.values, binary_array(
                ids.astype("<u4", copy=False), 4 * offsets
            )


def _write_single_file(spark: SparkSession, columns: dict, path: str) -> None:
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)

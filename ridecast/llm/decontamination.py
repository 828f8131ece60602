"""Benchmark decontamination: detect word n-grams from benchmark items in training documents.

The n-gram hashes are broadcast, so documents are scanned without a shuffle. Each match is verified
word by word, so hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ridecast.llm.arrays import (
    HashSet,
    count_per_segment,
    ranges_to_mask,
    concat_ranges,
    mark_run_starts,
)
from ridecast.llm.batches import Columns, add_computed_columns
from ridecast.llm.tables import (
    join_by_row_key,
    transform_preserving_columns,
    row_key,
    workspace,
)
from ridecast.llm.words import NOT_PUNCTUATION, SPANS_TYPE, Words
from ridecast.session import materialize

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    hit_percent: int = 5,
    shard_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (sorted strings) and ``contaminated``.

    Text is split into words on ASCII punctuation and whitespace, and A-Z is lowercased. Each ``benchmark``
    item (``item_id``, ``text``) yields n-grams of ``window`` words, or a single n-gram if it is shorter.
    A word is a hit if a matching n-gram covers it. A document is contaminated if it has at least one hit
    and at least ``hit_percent`` percent of its words are hits. A benchmark larger than ``shard_bytes`` is
    broadcast in shards, with one scan per shard. Sharding does not affect the result.

    Null and empty texts have no words, in both documents and items, and long texts are not truncated.
    Items with a null id produce hits but are omitted from ``item_ids``, and duplicate items are listed once.
    Each document row is evaluated independently, regardless of its id. Existing columns with the output
    names are replaced and the rest are preserved. An empty benchmark produces no hits, and empty input
    produces empty output.
    """
    *earlier_shards, last_shard = _split_into_shards(benchmark, shard_bytes)
    scan_input = docs.withColumns(
        {
            "hit_spans": lit(None).cast(SPANS_TYPE),
            "item_ids": lit(None).cast("array<string>"),
        }
    )
    if earlier_shards:
        scan_input = join_by_row_key(
            docs, _find_hits_across_shards(scan_input, earlier_shards, window)
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= hit_percent * col("n_words")
    )
    return _scan(scan_input, _broadcast_index(last_shard, window)).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``with_benchmark_hits`` flags as contaminated, leaving all columns unchanged."""
    return transform_preserving_columns(
        docs,
        lambda df: with_benchmark_hits(df, benchmark, **options).filter(
            "NOT contaminated"
        ),
    )


def remove_hit_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the words matched by ``with_benchmark_hits`` from ``text``, keeping every row."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        words = Words(texts, NOT_PUNCTUATION)
        return [words.texts_without(words.marked_by(spans))]

    def decontaminate(df: DataFrame) -> DataFrame:
        return add_computed_columns(
            with_benchmark_hits(df, benchmark, **options),
            remove_spans,
            "text string",
            ["text", "hit_spans"],
        )

    return transform_preserving_columns(docs, decontaminate)


def _split_into_shards(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, adding shards until each fits in ``shard_bytes`` excluding its largest item."""
    items = (
        benchmark.filter(col("text") != "")
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(num_shards)]
        num_shards = num_shards * largest_size // shard_bytes + 1


def _find_hits_across_shards(
    docs: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Merge the hit spans and item ids from all shards by ``row_key``. Only one shard is in memory at a time."""
    keyed_docs = docs.select(row_key(), "text", "hit_spans", "item_ids")
    with workspace(docs.sparkSession) as materialize_temp:
        shard_hits = []
        for shard in shards:
            index = _broadcast_index(shard, window)
            shard_hits.append(
                materialize_temp(
                    _scan(keyed_docs, index)
                    .filter("n_hit > 0")
                    .select("row_key", "hit_spans", "item_ids")
                )
            )
            index.destroy()
        agg_exprs = [
            flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
        ]
        return materialize(
            reduce(DataFrame.union, shard_hits).groupBy("row_key").agg(*agg_exprs)
        )


def _broadcast_index(shard: DataFrame, window: int) -> Broadcast:
    items = shard.toArrow()
    index = WindowIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), window
    )
    return shard.sparkSession.sparkContext.broadcast(index)


def _scan(docs: DataFrame, index: Broadcast) -> DataFrame:
    return add_computed_columns(
        docs,
        partial(_scan_chunk, index),
        _HITS_SCHEMA,
        inputs=["text", "hit_spans", "item_ids"],
    )


def _scan_chunk(
    index: Broadcast, texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> Columns:
    words = Words(texts, NOT_PUNCTUATION, lower=True)
    is_hit = words.marked_by(earlier_spans)
    item_ids_by_text = [set(ids or ()) for ids in earlier_items.to_pylist()]
    for table, starts, ngram_indices in index.value.occurrences(words):
        is_hit |= ranges_to_mask(len(words), starts, starts + table.size)
        for text_index, item_index in table.holders(
            words.text_of(starts), ngram_indices
        ):
            item_ids_by_text[text_index].add(index.value.item_ids[item_index])
    n_hit = count_per_segment(is_hit, words.bounds)
    return (
        words.counts,
        n_hit,
        words.spans_of(is_hit),
        [sorted(ids - {None}) for ids in item_ids_by_text],
    )


@dataclass(frozen=True)
class _WindowTable:
    """Distinct n-grams of one size, with their hashes, start positions and the items that contain them."""

    size: int
    hashes: HashSet
    firsts: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    def holders(
        self, text_indices: np.ndarray, ngram_indices: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text index, item index) pairs that share a matched n-gram."""
        text_indices, ngram_indices = np.unique(
            np.stack([text_indices, ngram_indices]), axis=1
        )
        counts = self.item_bounds[ngram_indices + 1] - self.item_bounds[ngram_indices]
        item_indices = self.items[
            concat_ranges(self.item_bounds[ngram_indices], counts)
        ]
        return set(zip(np.repeat(text_indices, counts).tolist(), item_indices.tolist()))


class WindowIndex:
    """Inverted index of the word n-grams in one benchmark shard."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        words = Words(texts, NOT_PUNCTUATION, lower=True)
        self.item_ids = item_ids
        self._words = words.take()
        sizes = np.minimum(words.counts, window)
        self._by_size = [
            self._distinct(words, size, sizes == size)
            for size in np.unique(sizes[sizes > 0]).tolist()
        ]

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[_WindowTable, np.ndarray, np.ndarray]]:
        """For each n-gram size, yield its table and the start positions and n-gram indices of verified matches."""
        for table in self._by_size:
            starts, hashes = words.windows(table.size)
            probe_indices, ngram_indices = table.hashes.matches(hashes)
            is_verified = self._agree(
                words, starts[probe_indices], table.firsts[ngram_indices], table.size
            )
            yield table, starts[probe_indices[is_verified]], ngram_indices[is_verified]

    def _distinct(self, words: Words, size: int, item_mask: np.ndarray) -> _WindowTable:
        starts, hashes = words.windows(size)
        selected = np.flatnonzero(item_mask[words.text_of(starts)])
        order = selected[np.argsort(hashes[selected])]
        starts, hashes = starts[order], hashes[order]
        is_run_start = mark_run_starts(hashes)
        duplicate_indices = np.flatnonzero(~is_run_start)
        is_run_start[duplicate_indices] = ~self._agree(
            words, starts[duplicate_indices], starts[duplicate_indices - 1], size
        )
        item_offsets = np.append(np.flatnonzero(is_run_start), len(starts))
        return _WindowTable(
            size,
            HashSet(hashes[is_run_start]),
            starts[is_run_start],
            words.text_of(starts),
            item_offsets,
        )

    def _agree(
        self, words: Words, starts: np.ndarray, benchmark_starts: np.ndarray, size: int
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(size):
            is_equal &= np.asarray(
                pc.equal(
                    words.take(starts + offset),
                    self._words.take(benchmark_starts + offset),
                )
            )
        return is_equal

"""Substring deduplication: remove long word sequences that occur more than once, using suffix automata.

The corpus is matched against itself. Streaming every document through automata of the whole corpus would be
quadratic, so the reference set is first filtered and sharded:

1. Each window of words gets an anchor (minimizer), the smallest hash of a half window inside it. Equal windows
   have equal anchors, so only passages around an anchor that occurs at least twice can contain a repeat.
2. The distinct passages are sharded by anchor. A task builds each shard's suffix automaton, and the
   matching statistics of its passages give their repeated spans, by exact word comparison.
3. The most frequent spans would skew a join, so their automata are broadcast, up to a size limit, and the
   documents are streamed through them. All other spans are joined to their documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ridecast.llm.arrays import (
    HashSet,
    count_per_segment,
    sizes_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from ridecast.llm.batches import (
    Columns,
    add_computed_columns,
    iter_chunks,
    map_batches,
    iter_rows,
)
from ridecast.llm.suffix_automaton import SuffixAutomaton
from ridecast.llm.tables import (
    Materializer,
    join_by_row_key,
    row_key,
    bloom_prefilter,
    workspace,
)
from ridecast.llm.words import NOT_SPACE, SPANS_TYPE, Words
from ridecast.session import materialize

# An automaton uses about 500 bytes per word.
_SHARD_WORDS = 2**15

# Periodic text can keep the same anchor indefinitely, so cap the number of windows per passage.
_PASSAGE_WINDOWS = 128

# Word length is unbounded, so a byte limit is needed to bound the broadcast size. Longer passages are joined.
_BROADCAST_PASSAGE_BYTES = 4096


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    broadcast_words: int = 2**17,
    passages_per_anchor: int = 256,
) -> DataFrame:
    """Remove repeated spans, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace. A word is removed if it is in a sequence of ``min_words`` words that
    also starts elsewhere in the input, in the same document or another. All occurrences are removed. At most
    ``broadcast_words`` reference words are broadcast, and an anchor with more than ``passages_per_anchor``
    distinct passages is split by window. Neither setting changes the result.

    A null text has no words and stays null, an empty text stays empty, and long texts are not truncated.
    Every row counts as an occurrence regardless of its id, so duplicate rows are treated like any other repeat.
    Existing output columns are overwritten and others are preserved. Empty input produces empty output.
    """
    spark = docs.sparkSession
    with workspace(spark) as checkpoint:
        passages = checkpoint(_find_shared_anchor_passages(docs, min_words, checkpoint))
        repeats = checkpoint(
            _find_distinct_passage_repeats(
                passages, min_words, passages_per_anchor, checkpoint
            )
        )
        most_frequent = checkpoint(
            _select_most_frequent(repeats, min_words, broadcast_words)
        )
        shards = spark.sparkContext.broadcast(
            _build_broadcast_shards(most_frequent, min_words)
        )
        to_join = passages.join(
            broadcast(most_frequent.select("digest")), "digest", "anti"
        )
        joined_spans = materialize(
            _group_spans_by_document(
                to_join.join(repeats.select("digest", "spans"), "digest")
            )
        )

    return add_computed_columns(
        join_by_row_key(docs, joined_spans),
        partial(_remove_spans, shards),
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
        inputs=["text", "removed_spans"],
    )


def _digest() -> Column:
    return unhex(substring(sha2("passage", 256), 1, 32))


def _find_shared_anchor_passages(
    docs: DataFrame, min_words: int, checkpoint: Materializer
) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    Columns are ``row_key``, ``anchor``, ``first_word``, ``passage`` (words joined by single spaces) and ``digest``.
    """
    texts = docs.select(xxhash64("doc_id", "text").alias("row"), row_key(), "text")
    schema = "row long, anchor long, first_word int, n_words int, is_periodic boolean"
    anchor_runs = checkpoint(
        map_batches(
            texts.select("row", "text"), partial(_find_anchor_runs, min_words), schema
        )
    )
    occurrences = F.sum(when(col("is_periodic"), 2).otherwise(1)).alias("occurrences")
    shared_anchors = checkpoint(
        anchor_runs.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    candidates = checkpoint(
        bloom_prefilter(anchor_runs, shared_anchors, "anchor")
        .join(shared_anchors, "anchor", "semi")
        .groupBy("row")
        .agg(collect_set(struct("anchor", "first_word", "n_words")).alias("places"))
    )

    def extract_passage(run: Column) -> Column:
        passage = array_join(
            F.slice("words", run["first_word"] + 1, run["n_words"]), " "
        )
        return run.dropFields("n_words").withField("passage", passage)

    return (
        bloom_prefilter(texts, candidates, "row")
        .join(candidates, "row")
        .withColumn("words", regexp_extract_all("text", lit(f"{NOT_SPACE}+"), 0))
        .select("row_key", inline(transform("places", extract_passage)))
        .withColumn("digest", _digest())
    )


def _find_anchor_runs(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per run of up to ``_PASSAGE_WINDOWS`` consecutive windows with the same anchor."""
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        window_counts = words.window_counts(min_words)
        if not window_counts.any():
            continue
        text_indices = sizes_to_row_indices(window_counts)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        anchor_words = (min_words + 1) // 2
        hashes = words.run_hashes(anchor_words)
        anchor_positions = _sliding_argmin(hashes >> 32, min_words - anchor_words + 1)[
            window_starts
        ]
        anchors = hashes[anchor_positions].view(np.int64)

        run_starts = np.flatnonzero(mark_run_starts(anchors, text_indices))
        n_splits = -(
            -np.diff(run_starts, append=len(window_starts)) // _PASSAGE_WINDOWS
        )
        starts = np.repeat(run_starts, n_splits) + _PASSAGE_WINDOWS * concat_ranges(
            np.zeros_like(n_splits), n_splits
        )
        sizes = np.diff(starts, append=len(window_starts))
        yield (
            chunk["row"].take(text_indices[starts]),
            anchors[starts],
            window_starts[starts] - words.bounds[text_indices[starts]],
            sizes + min_words - 1,
            anchor_positions[starts] != anchor_positions[starts + sizes - 1],
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` 32-bit values."""
    minima = (values << 32) | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & (2**32 - 1)).view(np.int64)


def _find_distinct_passage_repeats(
    passages: DataFrame, min_words: int, limit: int, checkpoint: Materializer
) -> DataFrame:
    """Return each distinct ``passage`` that has repeated ``spans``, with its ``digest`` and occurrence ``count``.

    To reduce skew, if an anchor has more than ``limit`` distinct passages, they are split into windows and each
    window is anchored by its own hash.
    """
    passage_counts = checkpoint(passages.groupBy("anchor", "passage").count())
    skewed_anchors = checkpoint(
        passage_counts.groupBy("anchor")
        .count()
        .filter(col("count") > limit)
        .select("anchor")
    )
    if skewed_anchors.isEmpty():
        return _find_repeated_passages(passage_counts, min_words)

    skewed_passages = checkpoint(
        passage_counts.join(skewed_anchors, "anchor", "semi").withColumn(
            "digest", _digest()
        )
    )
    windows = checkpoint(_extract_distinct_windows(skewed_passages, min_words))
    occurrences = F.sum(col("count") * F.size("spans")).alias("count")
    window_counts = windows.groupBy(xxhash64("passage").alias("anchor"), "passage").agg(
        occurrences
    )
    spans = (
        windows.join(
            checkpoint(
                _find_repeated_passages(window_counts, min_words).select("digest")
            ),
            "digest",
            "semi",
        )
        .groupBy(col("whole").alias("digest"))
        .agg(flatten(collect_list("spans")).alias("spans"))
    )
    unskewed_repeats = _find_repeated_passages(
        passage_counts.join(skewed_anchors, "anchor", "anti"), min_words
    )
    return unskewed_repeats.unionByName(
        skewed_passages.drop("anchor").join(spans, "digest")
    )


def _extract_distinct_windows(passages: DataFrame, min_words: int) -> DataFrame:
    """Explode each passage into its distinct windows.

    In the output, ``passage`` is the window, ``whole`` is the source passage's digest, and ``spans`` are the
    window's positions in the source passage.
    """
    windows_expr = f"transform(spans, span -> array_join(slice(words, span.first_word + 1, {min_words}), ' '))"
    span_expr = f"struct(first AS first_word, first + {min_words} AS end_word)"
    return (
        passages.select(
            col("digest").alias("whole"), "count", split("passage", " ").alias("words")
        )
        .withColumn(
            "spans",
            expr(
                f"transform(sequence(0, size(words) - {min_words}), first -> {span_expr})"
            ),
        )
        .withColumn("windows", expr(windows_expr))
        .withColumn("passage", explode(array_distinct("windows")))
        .withColumn(
            "spans", expr("filter(spans, span -> windows[span.first_word] = passage)")
        )
        .select("whole", "count", "spans", "passage", _digest().alias("digest"))
    )


def _find_repeated_passages(passages: DataFrame, min_words: int) -> DataFrame:
    sharded = (
        passages.select("anchor", "passage", "count")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = map_batches(
        sharded,
        partial(_find_repeats, min_words),
        f"passage string, count long, spans {SPANS_TYPE}",
    )
    return repeats.withColumn("digest", _digest())


def _iter_shards(
    passages: Iterable[tuple[int, str, int]],
) -> Iterator[list[tuple[list[bytes], int]]]:
    """Group (anchor, passage, count) rows, sorted by anchor, into shards without splitting an anchor."""
    shard, size, last_anchor = [], 0, None
    for anchor, passage, count in passages:
        if size >= _SHARD_WORDS and anchor != last_anchor:
            yield shard
            shard, size = [], 0
        words = passage.encode().split()
        shard.append((words, count))
        size, last_anchor = size + len(words), anchor
    if shard:
        yield shard


def _find_repeats(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in _iter_shards(iter_rows(batches)):
        automaton = SuffixAutomaton(shard)
        repeats = [
            (b" ".join(words), count, spans)
            for words, count in shard
            if (spans := automaton.repeated_spans(words, min_words))
        ]
        if repeats:
            yield list(map(list, zip(*repeats)))


def _select_most_frequent(
    repeats: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    """Return the most frequent passages, limited to a total of ``max_words`` words across their spans."""
    eligible = repeats.filter(octet_length("passage") <= _BROADCAST_PASSAGE_BYTES)
    top_passages = eligible.orderBy(desc("count"), "digest").limit(
        max_words // min_words
    )
    word_count_expr = (
        "aggregate(spans, 0, (total, span) -> total + span.end_word - span.first_word)"
    )
    running_total = expr(f"sum({word_count_expr}) OVER (ORDER BY count DESC, digest)")
    return top_passages.withColumn("words_so_far", running_total).filter(
        col("words_so_far") <= max_words
    )


def _group_spans_by_document(matched: DataFrame) -> DataFrame:
    spans = matched.select(
        "row_key", col("first_word").alias("offset"), inline("spans")
    )
    document_span = expr(
        "struct(offset + first_word AS first_word, offset + end_word AS end_word)"
    )
    return spans.groupBy("row_key").agg(
        collect_set(document_span).alias("removed_spans")
    )


class _BroadcastShard:
    """A suffix automaton over a shard of repeated spans, with a window hash prefilter to skip non-matching texts."""

    def __init__(self, spans: list[tuple[list[bytes], int]], min_words: int):
        self.min_words = min_words
        self._automaton = SuffixAutomaton(spans)
        _, hashes = Words(pa.array([b" ".join(words) for words, _ in spans])).windows(
            min_words
        )
        self._windows = HashSet(np.unique(hashes))

    def mark(
        self,
        words: Words,
        windows: tuple[np.ndarray, np.ndarray],
        is_removed: np.ndarray,
    ) -> None:
        window_starts, hashes = windows
        for text_idx in np.unique(
            words.text_of(window_starts[self._windows.matches(hashes)[0]])
        ):
            tokens = words.data[
                words.text_bounds[text_idx] : words.text_bounds[text_idx + 1]
            ].split()
            for start, end in self._automaton.repeated_spans(tokens, self.min_words):
                is_removed[
                    words.bounds[text_idx] + start : words.bounds[text_idx] + end
                ] = True


def _build_broadcast_shards(
    most_frequent: DataFrame, min_words: int
) -> list[_BroadcastShard]:
    spans = {
        " ".join(row.passage.split(" ")[start:end])
        for row in most_frequent.select("passage", "spans").collect()
        for start, end in row.spans
    }
    known_repeats = ((idx, span, 2) for idx, span in enumerate(sorted(spans)))
    return [_BroadcastShard(shard, min_words) for shard in _iter_shards(known_repeats)]


def _remove_spans(
    shards: Broadcast, texts: pa.Array, joined_spans: pa.Array
) -> Columns:
    words = Words(texts)
    is_removed = words.marked_by(joined_spans)
    if shards.value:
        windows = words.windows(shards.value[0].min_words)
        for shard in shards.value:
            shard.mark(words, windows, is_removed)
    n_removed = count_per_segment(is_removed, words.bounds)
    return (
        words.counts,
        n_removed,
        words.spans_of(is_removed),
        words.texts_without(is_removed),
    )

"""Line deduplication with a log-template tree, based on the Drain parser of He et al. (2017).

Boilerplate such as "Posted by Ann on 2021-03-04" differs between pages in only a few fields. A fixed-depth
tree routes each line to a leaf by its token count and leading tokens. A line's skeleton consists of its most
frequent tokens, counted by position within the leaf. Lines with the same skeleton are merged into a template
with wildcards where they differ, and lines whose template recurs across documents are dropped.

Drain merges a leaf's lines sequentially. This implementation uses additive counts instead, so a leaf of any
size can be split across tasks and still produce the same templates.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from ridecast.llm.arrays import count_per_segment, list_array
from ridecast.llm.batches import (
    Columns,
    add_computed_columns,
    iter_chunks,
    map_batches,
    iter_rows,
)
from ridecast.llm.tables import (
    ROW_KEY_DDL,
    Materializer,
    join_by_row_key,
    row_key,
    bloom_prefilter,
    workspace,
)
from ridecast.llm.words import Words
from ridecast.session import materialize

# Replaces tokens that contain a digit or an at sign, such as numbers, dates, addresses and keys.
FIELD_PLACEHOLDER = "<#>"
# Marks a token position where the lines of a template differ.
WILDCARD = "<*>"

_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class TemplateTree:
    """Template tree settings. Leaves are keyed by token count and the first ``leading_tokens`` tokens. Lines of
    a template must match in ``similarity_percent`` of positions, including one beyond the leading tokens.

    Large leaves are split into partitions of about ``part_bytes``, which does not affect the result.
    """

    leading_tokens: int = 2
    similarity_percent: int = 70
    part_bytes: int = 2**20

    def skeleton(
        self, tokens: list[str], token_counts: Counter[tuple[int, str]]
    ) -> str:
        """Return the line with its least frequent tokens blanked out. On a tie, later tokens are blanked first.

        ``token_counts`` maps (position, token) to the number of distinct lines in the leaf that contain it. The most
        frequent non-placeholder token is always kept, since placeholders alone would merge unrelated numeric rows.
        """
        min_tokens = max(
            -(-self.similarity_percent * len(tokens) // 100), self.leading_tokens + 1
        )
        ranked = sorted(enumerate(tokens), key=token_counts.get, reverse=True)
        first_word_rank = next(
            (
                rank
                for rank, (_, token) in enumerate(ranked)
                if token != FIELD_PLACEHOLDER
            ),
            0,
        )
        skeleton_tokens = list(tokens)
        for position, _ in ranked[max(min_tokens, first_word_rank + 1) :]:
            skeleton_tokens[position] = ""
        return " ".join(skeleton_tokens)


@dataclass(frozen=True)
class Boilerplate:
    """``templates`` holds each recurring ``template`` and its ``n_documents``; ``lines`` holds the matching line numbers."""

    templates: DataFrame
    lines: DataFrame


def find_boilerplate(
    docs: DataFrame, min_documents: int = 5, tree: TemplateTree = TemplateTree()
) -> Boilerplate:
    """Find line templates that occur in at least ``min_documents`` documents, regardless of row order.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines have no template. Lines made up only
    of variable fields, such as numeric rows, are not masked. Rows with the same id and text count as one document.
    """
    with workspace(docs.sparkSession) as store:
        schema = f"{ROW_KEY_DDL}, line_no int, n_tokens int, line string"
        lines = map_batches(
            docs.select(row_key(), make_valid_utf8("text").alias("text")),
            _mask_lines,
            schema,
        )
        leaf_key = xxhash64(
            "n_tokens", substring_index("line", " ", tree.leading_tokens)
        )
        lines = store(lines.withColumns({"leaf": leaf_key, "shape": xxhash64("line")}))
        # Templates never span leaves, so leaves with fewer than min_documents lines can be pruned.
        frequent_leaves = store(
            lines.groupBy("leaf")
            .count()
            .filter(col("count") >= min_documents)
            .select("leaf")
        )
        lines = store(
            bloom_prefilter(lines, frequent_leaves, "leaf").join(
                frequent_leaves, "leaf", "semi"
            )
        )

        distinct_lines = store(lines.select("leaf", "shape", "line").distinct())
        template_ids = _assign_template_ids(distinct_lines, tree, store)
        occurrences = store(
            lines.join(template_ids, ["leaf", "shape"]).select(
                "template_id", "row_key", "line_no"
            )
        )
        doc_counts = occurrences.groupBy("template_id").agg(
            count_distinct("row_key").alias("n_documents")
        )
        doc_counts = store(doc_counts.filter(col("n_documents") >= min_documents))
        boilerplate_lines = occurrences.join(doc_counts, "template_id", "semi")
        template_lines = distinct_lines.join(
            template_ids.join(doc_counts, "template_id"), ["leaf", "shape"]
        )
        return Boilerplate(
            _merge_into_templates(
                materialize(template_lines.select("template_id", "n_documents", "line"))
            ),
            materialize(
                boilerplate_lines.groupBy("row_key").agg(
                    collect_set("line_no").alias("dropped_lines")
                )
            ),
        )


def drop_boilerplate(docs: DataFrame, boilerplate: Boilerplate) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based) and ``kept_text`` to the documents passed to ``find_boilerplate``.

    Every line matching a recurring template is removed, and other lines are unchanged. A null text has no lines
    and stays null, an empty text has one line, and long texts are not truncated. Null and duplicate ids are
    allowed, and duplicate rows get the same result. Existing columns with the output names are overwritten and
    all others are preserved. An empty input returns no rows.
    """
    schema = "n_lines long, dropped_lines array<int>, kept_text string"
    return add_computed_columns(
        join_by_row_key(docs, boilerplate.lines),
        _drop_lines,
        schema,
        inputs=["text", "dropped_lines"],
    )


def _mask_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield non-blank lines with whitespace collapsed and variable fields replaced by ``FIELD_PLACEHOLDER``."""
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        line_offsets = np.searchsorted(words.starts, words.line_starts)
        non_blank_lines = np.flatnonzero(np.diff(line_offsets))
        offsets = np.append(line_offsets[non_blank_lines], len(words))
        n_tokens = np.diff(offsets)
        doc_indices = words.text_of(offsets[:-1])

        is_field = np.zeros(len(words), bool)
        is_field[
            np.searchsorted(
                words.ends, np.flatnonzero(words.bytes_in("[0-9@]")), side="right"
            )
        ] = True
        is_field &= np.repeat(count_per_segment(is_field, offsets) < n_tokens, n_tokens)
        tokens = pc.if_else(
            is_field,
            pa.scalar(FIELD_PLACEHOLDER, pa.large_string()),
            words.take().view(pa.large_string()),
        )
        masked_lines = pc.binary_join(
            list_array(tokens, offsets), pa.scalar(" ", pa.large_string())
        )
        first_lines = np.searchsorted(words.line_starts, words.text_bounds)
        yield chunk["row_key"].take(doc_indices), non_blank_lines - first_lines[
            doc_indices
        ], n_tokens, masked_lines


def _assign_template_ids(
    distinct_lines: DataFrame, tree: TemplateTree, store: Materializer
) -> DataFrame:
    """Assign a ``template_id`` to each distinct line, keyed by ``leaf`` and ``shape`` (the masked line's hash)."""
    partition_counts = distinct_lines.groupBy("leaf").agg(
        ceil(F.sum(octet_length("line")) / tree.part_bytes).alias("parts")
    )
    large_leaves = store(partition_counts.filter("parts > 1"))
    salt = pmod("shape", coalesce("parts", lit(1)))
    salted_lines = distinct_lines.join(large_leaves, "leaf", "left").withColumn(
        "part", salt
    )
    other_part_counts = _count_tokens_in_other_parts(
        salted_lines.filter("parts > 1"), store
    )
    rows = salted_lines.select("leaf", "part", "shape", "line").unionByName(
        other_part_counts, allowMissingColumns=True
    )
    sorted_rows = rows.repartition("leaf", "part").sortWithinPartitions("leaf", "part")
    skeletons = map_batches(
        sorted_rows,
        partial(_build_skeletons, tree),
        "leaf long, shape long, skeleton string",
    )
    template_id = struct("leaf", xxhash64("skeleton").alias("skeleton")).alias(
        "template_id"
    )
    return store(skeletons.select("leaf", "shape", template_id))


def _explode_tokens() -> Column:
    return posexplode(split("line", " ")).alias("place", "token")


def _count_tokens_in_other_parts(lines: DataFrame, store: Materializer) -> DataFrame:
    """For each (``place``, ``token``) in a ``part``, count the matching lines in the leaf's other parts as ``elsewhere``."""
    token_keys = ["leaf", "place", "token"]
    counts_by_part = store(
        lines.select("leaf", "part", _explode_tokens())
        .groupBy("part", *token_keys)
        .count()
    )
    totals = (
        counts_by_part.groupBy(*token_keys)
        .agg(F.sum("count").alias("total"))
        .filter("total > 1")
    )
    shared_tokens = counts_by_part.join(totals, token_keys).filter("total > count")
    return shared_tokens.selectExpr(
        "leaf", "part", "place", "token", "total - count AS elsewhere"
    )


def _build_skeletons(
    tree: TemplateTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build each line's skeleton. Rows must be sorted by leaf and part, and hold a line or a token count from other parts."""

    def iter_skeletons() -> Iterator[tuple[int, int, str]]:
        for (leaf, _), part_rows in groupby(iter_rows(batches), key=itemgetter(0, 1)):
            token_counts, tokens_by_hash = Counter(), {}
            for _, _, line_hash, line, position, token, other_part_count in part_rows:
                if line is None:
                    token_counts[position, token] += other_part_count
                else:
                    tokens_by_hash[line_hash] = line.split(" ")
                    token_counts.update(enumerate(tokens_by_hash[line_hash]))
            yield from (
                (leaf, line_hash, tree.skeleton(tokens, token_counts))
                for line_hash, tokens in tokens_by_hash.items()
            )

    skeletons = iter_skeletons()
    while rows := list(islice(skeletons, _ROWS_PER_BATCH)):
        yield list(map(list, zip(*rows)))


def _merge_into_templates(template_lines: DataFrame) -> DataFrame:
    """Build each ``template`` string from its lines, with a wildcard at every position where they differ."""
    group_keys = ["template_id", "n_documents"]
    token = when(count("*") == 1, F.min("token")).otherwise(WILDCARD).alias("token")
    template_tokens = (
        template_lines.select(*group_keys, _explode_tokens())
        .distinct()
        .groupBy(*group_keys, "place")
        .agg(token)
    )
    template_text = array_join(
        sort_array(collect_list(struct("place", "token")))["token"], " "
    )
    return (
        template_tokens.groupBy(*group_keys)
        .agg(template_text.alias("template"))
        .select("template", "n_documents")
    )


def _drop_lines(texts: pa.Array, dropped_lines: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    n_dropped = pc.list_value_length(dropped_lines).fill_null(0).to_numpy()
    first_lines = np.repeat(offsets[:-1], n_dropped)
    dropped_indices = np.sort(first_lines + dropped_lines.flatten().to_numpy())
    dropped_offsets = np.searchsorted(dropped_indices, offsets)
    kept_lines = list_array(
        lines.flatten().take(np.delete(np.arange(offsets[-1]), dropped_indices)),
        offsets - dropped_offsets,
    )
    kept_texts = pc.if_else(
        texts.is_null(), None, pc.binary_join(kept_lines, pa.scalar("\n", texts.type))
    )
    return (
        np.diff(offsets),
        list_array(dropped_indices - first_lines, dropped_offsets),
        kept_texts,
    )

"""Near-duplicate detection with bottom-k MinHash sketches, verified by exact Jaccard similarity.

1. Hash each text's shingles to 64-bit values with a single hash function and keep the k smallest as its sketch.
   Texts with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Build an inverted index on each node's rarest sketch values. Similar nodes share many values, so they
   co-occur in a posting list. Boilerplate is frequent and therefore rarely indexed.
3. Pair each node with one central node per posting list instead of generating all pairs.
4. Estimate each pair's similarity from the sketch of its union, then verify the candidates on their full sets.
5. Skip posting lists whose nodes are already connected. For the rest, apply exact prefix and positional filtering
   to the full sets to find all pairs that could still merge two components, and verify them as in step 4.
   Each list's best candidate is checked first, which connects most clusters. If many pairs remain, they are
   processed in batches, and pairs connected by one batch are pruned from the next.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from ridecast.llm.arrays import (
    sizes_to_offsets,
    list_array,
    sizes_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from ridecast.llm.batches import Columns, iter_chunks, map_batches
from ridecast.llm.components import connected_components
from ridecast.llm.tables import (
    ROW_KEY_DDL,
    Materializer,
    select_by_row_key,
    row_key,
    bloom_prefilter,
    workspace,
)
from ridecast.llm.words import Words
from ridecast.session import materialize

# Approximate number of pairs per inverted index entry in the first batch. The batch size quadruples each iteration.
_PAIRS_PER_ENTRY = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` is the maximum false negative probability of the sketches for a pair exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.least_shared < 1:
            raise ValueError(
                "The threshold must lie in 1..100, and a low one needs a larger sketch."
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum overlap of a similar pair in a full union sketch, with probability at least ``1 - miss_rate``."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf))

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` per input row.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one shingle counts
    as a single shingle. Null and blank texts have no shingles and match nothing, and long texts are not
    truncated. Grouping depends only on text: a row with a null id gets its group's smallest id, or null if the
    group has none. Every row whose id equals its ``component_id`` is marked ``kept``. Other columns are ignored.
    An empty input returns no rows.
    """
    return _compute_groups(docs, similarity).select(
        "row_key.doc_id", "n_shingles", "component_id", "kept"
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    Rows with null or blank text are only deduplicated on exact id and text.
    """
    return select_by_row_key(
        docs,
        _compute_groups(docs, similarity)
        .filter("is_first")
        .select("row_key")
        .distinct(),
        row_key(),
    )


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key(), "text")
    # Order by id ascending, nulls last.
    sort_key = struct(isnull("row_key.doc_id").alias("is_unnamed"), "row_key")
    with workspace(docs.sparkSession) as store:
        schema = f"{ROW_KEY_DDL}, digest binary, size long, values array<long>"
        sketches = store(
            map_batches(texts, partial(_compute_sketches, similarity), schema)
        )
        nodes = store(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min(sort_key).alias("first"), first("values").alias("values"))
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _SimilarPairSearch(texts, nodes, similarity, store).components()

        members = store(_with_roots(nodes.select("node", "digest", "first"), roots))
        representatives = store(
            members.groupBy("root").agg(F.min("first")["row_key"].alias("first_key"))
        )
        representative_by_digest = members.join(representatives, "root").select(
            "digest", "first_key"
        )
        first_key = coalesce("first_key", "row_key")
        return materialize(
            sketches.join(representative_by_digest, "digest", "left").select(
                "row_key",
                col("size").alias("n_shingles"),
                first_key["doc_id"].alias("component_id"),
                first_key["doc_id"].eqNullSafe(col("row_key.doc_id")).alias("kept"),
                (first_key == col("row_key")).alias("is_first"),
            )
        )


class _SimilarPairSearch:
    """Finds enough edges between ``nodes`` to put every similar pair in the same connected component."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        store: Materializer,
    ):
        self._similarity, self._store = similarity, store
        prefix_filter = (
            col("remaining") >= similarity.least_shared
        ) | self._covers_threshold()
        self._lists = self._inverted_lists(nodes, prefix_filter)
        indexed_nodes = store(
            nodes.join(self._lists, "node", "semi").select("node", "first.row_key")
        )
        indexed_texts = (
            bloom_prefilter(texts, indexed_nodes, "row_key")
            .join(indexed_nodes, "row_key")
            .dropDuplicates(["row_key"])
        )
        shingle_sets = map_batches(
            indexed_texts,
            partial(_compute_full_shingle_sets, similarity),
            "node long, size long, values array<long>",
        )
        self._sets = store(
            shingle_sets.withColumn(
                "sketch", F.slice("values", 1, similarity.sketch_size)
            )
        )

    def components(self) -> DataFrame:
        roots = connected_components(
            self._links_among(self._pairs_with_centres()), self._store
        )
        unresolved_nodes = self._unsettled_nodes(roots)
        if unresolved_nodes.isEmpty():
            return roots
        inverted_index = self._inverted_lists(
            self._sets.join(unresolved_nodes, "node", "semi"), self._covers_threshold()
        )
        roots = self._joined_by(
            self._pairs_with_best_partners(inverted_index, roots), roots
        )
        return self._joined_across_components(inverted_index, roots)

    def _covers_threshold(self) -> Column:
        return 100 * col("remaining") >= self._similarity.percent * col("size")

    def _inverted_lists(self, nodes: DataFrame, prefix_filter: Column) -> DataFrame:
        """Build an inverted index with one row per node and shared ``value`` that passes ``prefix_filter``.

        With values sorted by ascending frequency, ``remaining`` counts the node's values from the current one
        onward. It is an upper bound on the overlap of two nodes that share no rarer value.
        """
        postings = nodes.withColumn("value", explode("values"))
        shared_values = self._store(
            postings.groupBy("value").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
        remaining = row_number().over(frequency_window).cast("long")
        ranked = (
            bloom_prefilter(postings, shared_values, "value")
            .join(shared_values, "value")
            .withColumn("remaining", remaining)
        )
        return self._store(
            ranked.filter(prefix_filter).select("value", "node", "size", "remaining")
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each posting list's nodes with its centre: the node with the least unique content, most likely the original."""
        centrality = col("remaining") / least("size", lit(self._similarity.sketch_size))
        centre = max_by("node", struct(centrality, "node")).alias("other")
        centres = self._store(self._lists.groupBy("value").agg(centre))
        return self._lists.join(centres, "value").filter("node != other")

    def _unsettled_nodes(self, roots: DataFrame) -> DataFrame:
        """Return the nodes in posting lists that span components. Two-node lists are already fully checked and are skipped."""
        postings = self._store(_with_roots(self._lists.select("value", "node"), roots))
        is_unresolved = (F.min("root") < F.max("root")) & (count("*") > 2)
        unresolved_lists = self._store(
            postings.groupBy("value")
            .agg(is_unresolved.alias("is_open"))
            .filter("is_open")
        )
        return self._store(
            postings.join(unresolved_lists, "value", "semi").select("node").distinct()
        )

    def _pairs_with_best_partners(
        self, inverted_index: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Pair each posting list's best candidate, the node that could match the largest set, with its nodes in other components.

        If the candidate contains a node's remaining values, as a cluster's original does, passing the positional filter
        guarantees a match. A cluster fragmented by sketch error is thus reconnected with one pair per posting.
        """
        percent = self._similarity.percent
        postings = self._store(_with_roots(inverted_index, roots))
        size_bound = (100 + percent) * col("other_remaining") - percent * col(
            "other_size"
        )
        best = F.max(
            struct(
                size_bound.alias("room"),
                "other",
                "other_root",
                "other_size",
                "other_remaining",
            )
        )
        best_candidates = self._store(
            _as_candidates(postings)
            .groupBy("value")
            .agg(best.alias("best"))
            .select("value", "best.*")
        )
        return (
            postings.join(best_candidates, "value")
            .filter("root != other_root")
            .filter(self._has_room())
        )

    def _joined_across_components(
        self, inverted_index: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Merge components by verifying all cross-component pairs that pass the positional filter on their rarest shared shingle.

        Candidates are batched by ``turn``, a hash in [0, 1). Each probe is first checked against the bounds of each
        component in the batch, and is only compared with the component's nodes if that check passes.
        """
        can_be_smaller = self._similarity.is_reached(
            col("remaining"), col("size"), col("size")
        )
        positional_filter = self._has_room_for_smaller()
        progress = 0.0
        batch_size = _PAIRS_PER_ENTRY * inverted_index.count()
        while progress < 1:
            postings = self._store(_with_roots(inverted_index, roots))
            candidates = _as_candidates(postings.filter(can_be_smaller)).filter(
                col("turn") >= progress
            )
            probes = self._contenders(postings, candidates)
            if not (n_pending_pairs := probes.agg(F.sum("rivals")).first()[0]):
                break
            progress = progress + (1 - progress) * batch_size / n_pending_pairs
            batch_size = 4 * batch_size
            batch_candidates = candidates.filter(col("turn") < progress)
            viable_probes = probes.join(
                _compute_component_bounds(batch_candidates), "value"
            ).filter("root != other_root")
            viable_probes = self._store(
                viable_probes.filter(positional_filter).drop(
                    "other_size", "other_remaining"
                )
            )
            roots = self._joined_by(
                viable_probes.join(batch_candidates, ["value", "other_root"]).filter(
                    positional_filter
                ),
                roots,
            )
        return roots

    def _contenders(self, postings: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the postings that may still match, with ``rivals`` counting their list's candidates in other components.

        Each posting is checked against a single bound, however many components its list has. This is the bound over
        the whole list, except for postings in the leading component, which use the bound over all other components.
        """
        component_bounds = self._store(_compute_component_bounds(candidates))
        leader = max_by(
            "other_root", struct("other_remaining", "members", "other_root")
        ).alias("leader")
        list_bounds = self._store(
            component_bounds.groupBy("value").agg(
                leader, F.sum("members").alias("total"), *_candidate_bound_aggregates()
            )
        )
        non_leaders = component_bounds.join(
            list_bounds.select("value", "leader"), "value"
        ).filter("other_root != leader")
        non_leader_bounds = non_leaders.groupBy("value").agg(
            struct(*_candidate_bound_aggregates()).alias("for_leader")
        )
        component_sizes = component_bounds.selectExpr(
            "value", "other_root AS root", "members"
        )
        return self._store(
            postings.join(list_bounds.join(non_leader_bounds, "value", "left"), "value")
            .withColumn(
                "faced",
                expr(
                    "if(root = leader, for_leader, struct(other_size, other_remaining))"
                ),
            )
            .select(*postings.columns, "total", "faced.*")
            .filter(self._has_room_for_smaller())
            .join(component_sizes, ["value", "root"], "left")
            .selectExpr(*postings.columns, "total - coalesce(members, 0) AS rivals")
        )

    def _has_room(self) -> Column:
        return self._similarity.is_reached(
            least("remaining", "other_remaining"), col("size"), col("other_size")
        )

    def _has_room_for_smaller(self) -> Column:
        return (col("other_size") <= col("size")) & self._has_room()

    def _joined_by(self, pairs: DataFrame, roots: DataFrame) -> DataFrame:
        edges = self._links_among(pairs)
        return (
            roots
            if edges.isEmpty()
            else connected_components(roots.union(edges), self._store)
        )

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by the union-sketch estimate, then verify them by exact Jaccard similarity on their full sets."""
        similarity = self._similarity
        pairs = pairs.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        ).distinct()
        union_sketch = F.slice(
            sort_array(array_union("sketch", "other_sketch")), 1, similarity.sketch_size
        )
        sketch_overlap = F.size(
            array_intersect(array_intersect("sketch", "other_sketch"), union_sketch)
        )
        scaled_min_overlap = least(
            lit(100 * similarity.least_shared),
            similarity.percent * F.size(union_sketch),
        )
        candidate_pairs = self._store(
            self._with_both(pairs, "sketch")
            .filter(100 * sketch_overlap >= scaled_min_overlap)
            .select("node", "other")
        )
        if candidate_pairs.isEmpty():
            return candidate_pairs
        overlap = F.size(array_intersect("values", "other_values"))
        is_match = similarity.is_reached(overlap, col("size"), col("other_size"))
        return self._store(
            self._with_both(candidate_pairs, "size", "values")
            .filter(is_match)
            .select("node", "other")
        )

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        node_attributes = self._sets.select("node", *columns)
        return pairs.join(node_attributes, "node").join(
            node_attributes.toDF("other", *(f"other_{name}" for name in columns)),
            "other",
        )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _as_candidates(postings: DataFrame) -> DataFrame:
    renamed = (f"{name} AS other_{name}" for name in ("root", "size", "remaining"))
    return postings.selectExpr(
        "value",
        "node AS other",
        *renamed,
        f"pmod(xxhash64(node), {2**32}) / {2**32} AS turn",
    )


def _candidate_bound_aggregates() -> list[Column]:
    return [
        F.min("other_size").alias("other_size"),
        F.max("other_remaining").alias("other_remaining"),
    ]


def _compute_component_bounds(candidates: DataFrame) -> DataFrame:
    """Compute the best-case size and overlap bounds and the candidate count (``members``) per posting list and component."""
    return candidates.groupBy("value", "other_root").agg(
        *_candidate_bound_aggregates(), count("*").alias("members")
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words = Words(texts, lower=True)
    shingle_counts = words.window_counts(shingle_words)
    short_indices = np.flatnonzero((words.counts > 0) & (shingle_counts == 0))
    short_hashes = [
        xxhash.xxh3_64_intdigest(words.hashes[words.bounds[i] : words.bounds[i + 1]])
        for i in short_indices
    ]
    hashes = np.insert(
        words.windows(shingle_words)[1],
        sizes_to_offsets(shingle_counts)[short_indices],
        np.array(short_hashes, np.uint64),
    )
    shingle_counts[short_indices] = 1
    hashes = hashes.view(np.int64)
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(
        mark_run_starts(hashes, sizes_to_row_indices(shingle_counts))
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        hashes, offsets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        set_sizes = np.diff(offsets)
        sketch_sizes = np.minimum(set_sizes, similarity.sketch_size)
        yield chunk["row_key"], digests, set_sizes, list_array(
            hashes[concat_ranges(offsets[:-1], sketch_sizes)],
            sizes_to_offsets(sketch_sizes),
        )


def _compute_full_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        hashes, offsets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
        yield chunk["node"], np.diff(offsets), list_array(hashes, offsets)

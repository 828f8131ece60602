import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridecast.llm.jobs import assign_cyclic_weights
from ridecast.llm.mixing import apply_mix, plan_mix, compute_word_allocations
from tests.llm.brute_force import compute_capped_targets, words_of
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents
from tests.rows import make_df

WEIGHTS = {"tiny": 9.0, "small": 4.0, "large": 2.0, None: 1.0, "unwanted": 0.0}
SOURCES = (
    ["tiny"] * 3
    + ["small"] * 40
    + ["large"] * 300
    + [None] * 100
    + ["unwanted", "unlisted"] * 20
)
ROWS = [
    (doc_id, "word " * random.Random(doc_id).randint(0, 90), source)
    for doc_id, source in enumerate(SOURCES)
]
BLOCK_WORDS = 32


def build_mix_plan(spark, partitions: int):
    weights = make_df(
        spark, {"source": "string", "weight": "double"}, list(WEIGHTS.items())
    )
    return plan_mix(
        documents(spark, ROWS, partitions), weights, block_words=BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark, partitions=2)


def assert_meets_targets(mix, rows: list[tuple], weights: dict) -> None:
    source_sizes = Counter()
    allocated_words = Counter()
    allocations = compute_word_allocations(mix).collect()
    for _, text, source in rows:
        source_sizes[source] += len(words_of(text))
    targets = compute_capped_targets(source_sizes, weights, source_sizes.total())
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    for row in allocations:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        allocated_words[row.source] += row.taken
    assert all(
        abs(allocated_words[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_each_source_meets_its_capped_target(mix):
    assert_meets_targets(mix, ROWS, WEIGHTS)


def test_blocks_are_full_and_schedule_prefixes_preserve_source_proportions(mix):
    slots = (
        mix.schedule.join(mix.documents, "row")
        .groupBy("slot", "source")
        .agg(F.sum("n_words").alias("words"))
    )
    slots, prefix_counts = sorted(slots.collect()), Counter()
    block_counts = Counter(slot.source for slot in slots)
    assert len({slot.slot for slot in slots}) == len(slots)
    assert (
        max(
            Counter(slot.source for slot in slots if slot.words != BLOCK_WORDS).values()
        )
        == 1
    )
    for prefix_len, slot in enumerate(slots, start=1):
        prefix_counts[slot.source] += 1
        discrepancy = max(
            abs(prefix_counts[source] - prefix_len * total / len(slots))
            for source, total in block_counts.items()
        )
        assert discrepancy <= math.log2(len(slots)) / 2


def test_schedule_is_independent_of_partition_count(spark, mix):
    assert to_multiset(
        build_mix_plan(spark, partitions=5).schedule.drop("row")
    ) == to_multiset(mix.schedule.drop("row"))


def test_apply_mix_repeats_documents_according_to_allocation(spark, mix):
    expected_counts = {
        (row.doc_id,): int(row.taken / row.size + 0.5)
        for row in compute_word_allocations(mix).filter("size > 0").collect()
    }
    assert to_multiset(apply_mix(documents(spark, ROWS), mix), "doc_id") == Counter(
        expected_counts
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    weights = {"Books": 5, "web": 2, "école": 1, None: 5}
    assert dict(assign_cyclic_weights(odd_docs).collect()) == weights
    assert_meets_targets(
        plan_mix(odd_docs, assign_cyclic_weights(odd_docs)), EDGE_CASE_ROWS, weights
    )
    assert (
        compute_word_allocations(
            plan_mix(no_docs, assign_cyclic_weights(no_docs))
        ).count()
        == 0
    )

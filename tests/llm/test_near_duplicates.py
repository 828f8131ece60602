import random
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise
from unittest.mock import patch

import pytest

from ridecast.llm import near_duplicates
from ridecast.llm.components import connected_components
from ridecast.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from ridecast.llm.tables import workspace
from tests.llm.brute_force import (
    find_near_duplicate_components,
    extract_shingles,
    find_connected_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
)
from tests.rows import make_df


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    footer = generate_text(99, 60)
    texts = [
        "Wet Roads",
        "wet\troads",
        "roads wet",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts += [
        f"{footer} {generate_text(seed, rng.randint(1, 14))}"
        for seed in range(200, 260)
    ]
    for seed in range(25):
        variants = [generate_text(seed, rng.choice([40, 70, 130, 400]))]
        for i in range(14):
            positions = rng.sample(range(variants[0].count(" ")), rng.randint(0, 3))
            variants.append(
                replace_words(rng.choice(variants), *positions, mark=str(i))
            )
        texts += variants
    rng.shuffle(texts)

    components = find_near_duplicate_components(dict(enumerate(texts)), 85)
    expected = [
        (doc_id, len(extract_shingles(texts[doc_id])), root, doc_id == root)
        for doc_id, root in components.items()
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(85))
    ) == Counter(expected)


def test_similarity_threshold_is_exact(spark):
    def make_prefix(seed: int, n_shingles: int) -> str:
        return " ".join(generate_text(seed, 2000).split()[: n_shingles + 4])

    groups_df = find_near_duplicate_groups(
        documents(
            spark,
            [
                make_prefix(1, 1000),
                make_prefix(1, 800),
                make_prefix(2, 1000),
                make_prefix(2, 799),
            ],
        )
    )
    assert to_multiset(groups_df, "doc_id", "component_id") == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def get_components_and_comparison_count(
    spark, texts: list[str]
) -> tuple[dict[int, int], int]:
    original_links_among = near_duplicates._SimilarPairSearch._links_among
    comparison_counts = []

    def links_among_spy(search, pairs_df):
        comparison_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_links_among(search, pairs_df)

    with patch.object(
        near_duplicates._SimilarPairSearch, "_links_among", links_among_spy
    ):
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(85)
        )
    return dict(groups_df.select("doc_id", "component_id").collect()), sum(
        comparison_counts
    )


def test_large_cluster_with_outliers_avoids_all_pairs_comparison(spark):
    original = generate_text(1, 140)
    similar = [
        replace_words(original, 10 + i % 50, 70 + i % 60, mark=str(i))
        for i in range(400)
    ]
    outliers = [
        replace_words(original, *range(5 + i % 20, 135, 27), mark=f"far{i}")
        for i in range(200)
    ]
    components, comparisons = get_components_and_comparison_count(
        spark, [*similar, *outliers, *[original] * 300]
    )
    assert len(set(components.values())) == 1 + len(outliers)
    assert comparisons < 5 * (len(similar) + len(outliers))


def test_cluster_without_original_text_is_connected_incrementally(spark):
    original = generate_text(1, 140)
    rng = random.Random(7)
    texts = [
        replace_words(original, *rng.sample(range(5, 135, 20), 1 + n % 2), mark=str(n))
        for n in range(1000)
    ]
    components, comparisons = get_components_and_comparison_count(spark, texts)
    assert components == find_near_duplicate_components(dict(enumerate(texts)), 85)
    assert comparisons < len(texts) ** 2 / 8


def make_near_duplicates_with_fragments(n_variants: int) -> list[str]:
    """Return near-duplicates with a shared prefix, followed by each of its 40 shingles as a separate text.

    The single-shingle texts are central to the cluster but are not near-duplicates of any text.
    """
    words = generate_text(1, 44).split()
    variants = [" ".join([*words, f"own{i}", "end"]) for i in range(n_variants)]
    return variants + [" ".join(words[start : start + 5]) for start in range(40)]


def test_posting_list_with_many_components_avoids_full_self_join(spark):
    texts = make_near_duplicates_with_fragments(500)
    row_counts = []

    @contextmanager
    def workspace_spy(session):
        with workspace(session) as store:

            def store_spy(df):
                stored_df = store(df)
                row_counts.append(stored_df.count())
                return stored_df

            yield store_spy

    with patch.object(near_duplicates, "workspace", workspace_spy):
        components, _ = get_components_and_comparison_count(spark, texts)
    assert components == find_near_duplicate_components(dict(enumerate(texts)), 85)
    assert max(row_counts) < 100 * len(texts)


def test_cluster_with_dissimilar_centres_needs_few_comparisons_per_document(spark):
    texts = make_near_duplicates_with_fragments(500)
    components, comparisons = get_components_and_comparison_count(spark, texts)
    assert components == find_near_duplicate_components(dict(enumerate(texts)), 85)
    assert comparisons < 12 * len(texts)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, len(extract_shingles(text)), doc_id, True)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(find_near_duplicate_groups(odd_docs)) == Counter(expected)
    assert find_near_duplicate_groups(no_docs).count() == 0


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(percent=10)


def test_components_are_merged_across_partitions(spark):
    nodes = random.Random(4).sample(range(-500, 500), 160)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:120]),
        *zip(nodes[120::2], nodes[121::2]),
    ]
    with workspace(spark) as store:
        edges_df = store(
            make_df(spark, {"one": "bigint", "other": "bigint"}, edges).repartition(4)
        )
        actual = to_multiset(connected_components(edges_df, store, links_per_task=40))
    assert actual == Counter(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )

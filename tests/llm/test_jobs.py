"""Check job output on the sample tables against brute-force results and ground-truth labels."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from ridecast.llm import jobs
from ridecast.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.brute_force import sha256, words_of
from tests.llm.corpus import to_multiset


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def to_multiset_with_ids(texts: dict, *columns) -> Counter:
    return Counter(zip(texts, *columns))


def test_token_output_and_counts_match_reference_tokenizer(
    spark, data_dir, texts, library_ids
):
    token_ids = [[*library_ids(text), 0] for text in texts.values()]
    sizes = list(map(len, token_ids))
    checksums = map(brute_force.crc32_of_ids, token_ids)
    assert to_multiset(jobs.token_output(spark, data_dir)) == to_multiset_with_ids(
        texts, accumulate(sizes, initial=0), sizes, checksums
    )
    counts = [
        (len(text.encode()), size - 1, size > 1025)
        for text, size in zip(texts.values(), sizes)
    ]
    assert to_multiset(
        jobs.token_counts(spark, data_dir).drop("chars_within_limit")
    ) == to_multiset_with_ids(texts, *zip(*counts))


def test_benchmark_overlap_matches_brute_force(spark, data_dir, texts):
    hits = brute_force.find_benchmark_hits(
        texts.values(), read_table(spark, data_dir, "benchmark").collect()
    )
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            0 < n_hit >= n_words / 20,
        )
        for n_words, n_hit, item_ids in hits
    ]
    assert to_multiset(jobs.benchmark_overlap(spark, data_dir)) == to_multiset_with_ids(
        texts, *zip(*expected)
    )


def test_substring_dedup_matches_brute_force(spark, data_dir, texts):
    word_counts = [len(words_of(text)) for text in texts.values()]
    retained_words = brute_force.find_unrepeated_words(texts.values(), 35)
    expected = [
        (n_words, n_words - len(words), sha256(" ".join(words)))
        for n_words, words in zip(word_counts, retained_words)
    ]
    assert to_multiset(jobs.substring_dedup(spark, data_dir)) == to_multiset_with_ids(
        texts, *zip(*expected)
    )


def test_near_dedup_matches_brute_force(spark, data_dir, texts):
    components = brute_force.find_near_duplicate_components(texts, 85)
    assert to_multiset(
        jobs.near_dedup(spark, data_dir), "doc_id", "component_id"
    ) == Counter(components.items())


def test_line_dedup_drops_all_frequent_lines_and_retains_most_others(
    spark, data_dir, texts
):
    doc_freq = Counter(
        line
        for text in texts.values()
        for line in set(text.split("\n"))
        if words_of(line)
    )
    retained_lines = {
        line
        for row in jobs.line_dedup(spark, data_dir).collect()
        for line in row.text.split("\n")
    }
    assert not [line for line in retained_lines if doc_freq[line] >= 5]
    assert len(retained_lines) >= 0.97 * sum(count < 5 for count in doc_freq.values())


def test_licence_scan_detects_mit_notices(spark, data_dir, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "Released under the MIT License." in text.split("\n")
    }
    detected_ids = {
        row.doc_id
        for row in jobs.licence_scan(spark, data_dir).collect()
        if "MIT" in row.licences
    }
    assert expected_ids and expected_ids <= detected_ids


def test_source_mix_preserves_total_word_count(spark, data_dir, texts):
    rows = jobs.source_mix(spark, data_dir).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(len(words_of(text)) for text in texts.values()), abs=20
    )


def test_quality_verdicts_agree_with_unseen_labels(spark, data_dir):
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    verdicts = jobs.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    confusion_matrix = to_multiset(verdicts.join(labels, "doc_id"), "is_good", "kept")
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    scored = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scored.join(read_table(spark, large_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )

import random
from collections import Counter

import numpy as np
import pytest

from ridecast.llm.quality import (
    RULES,
    estimate_accuracies,
    fit_rule_model,
    filter_by_quality,
    with_quality,
)
from ridecast.llm.text_signals import with_text_signals
from tests.llm.brute_force import compute_base_counts
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def score_quality(docs_df):
    signals_df = with_text_signals(docs_df)
    return with_quality(signals_df, fit_rule_model(signals_df))


def test_base_counts_match_brute_force(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "é#\n",
        "\r\n",
        "\x0b",
        "<🌧>",
        "\x1c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    expected = Counter(
        (doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert (
        to_multiset(
            with_text_signals(documents(spark, texts)), "doc_id", *BASE_COUNT_COLUMNS
        )
        == expected
    )


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.99, 0.9, 0.8, 0.95, 0.6]
    accuracy_on_bad = [0.6, 0.9, 0.7, 0.8, 0.6]
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)

    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.02
    )


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    # The low-quality texts are synthetic.
    low_quality_texts = [
        generate_text(seed, 80).replace(" ", filler)
        for seed in range(100, 110)
        for filler in ("### ", " | ")
    ]
    unterminated_text = generate_text(0, 80).rstrip(".")
    scored_df = score_quality(
        documents(
            spark,
            [
                unterminated_text,
                *(generate_text(seed, 80) for seed in range(1, 80)),
                *low_quality_texts,
            ],
        )
    )
    assert -1 in scored_df.filter("doc_id = 0").first().votes
    assert to_multiset(scored_df.filter("kept"), "doc_id") == Counter(
        (doc_id,) for doc_id in range(80)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        filter_by_quality(
            documents(spark, [generate_text(seed, 12 + seed) for seed in range(300)])
        ).count()
        == 300
    )


def test_base_check_overrides_rule_votes(spark):
    phrase = generate_text(9, 5)
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        f"{phrase} {generate_text(2, 40)} {phrase}",
        f"{phrase} {generate_text(2, 39)} {phrase}",
    ]
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert to_multiset(
        score_quality(documents(spark, texts)), "doc_id", "base_failed", "kept"
    ) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    counts = [
        (doc_id, *compute_base_counts(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        score_quality(odd_docs), "doc_id", *BASE_COUNT_COLUMNS, "kept"
    ) == Counter((*row, row[1] >= 10) for row in counts)
    assert score_quality(no_docs).count() == 0

import random
from collections import Counter

import pytest

from ridecast.llm.repeated_spans import remove_repeated_spans
from ridecast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import find_unrepeated_words, sliding_windows, words_of
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def assert_equals_brute_force(
    docs_df, rows: list[tuple], min_words: int, **options
) -> None:
    actual_df = remove_repeated_spans(docs_df, min_words, **options).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    unrepeated_words = find_unrepeated_words([row[1] for row in rows], min_words)
    word_counts = [len(words_of(row[1])) for row in rows]
    expected = Counter(
        (row[0], n_words, n_words - len(words), *words)
        for row, n_words, words in zip(rows, word_counts, unrepeated_words)
    )
    assert (
        Counter((*counts, *words_of(text)) for *counts, text in actual_df.collect())
        == expected
    )


def test_matching_statistics_match_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        passages = [
            (rng.choices("abc", k=rng.randint(1, 9)), rng.choice([1, 1, 2]))
            for _ in range(3)
        ]
        occurrences = [words for words, count in passages for _ in range(count)]
        ngram_counts = Counter(
            ngram
            for words in occurrences
            for size in range(1, 10)
            for ngram in sliding_windows(words, size)
        )
        query = rng.choices("abcd", k=15)
        expected = [
            max(
                size
                for size in range(end + 1)
                if not size or ngram_counts[tuple(query[end - size : end])] > 1
            )
            for end in range(1, 16)
        ]
        assert SuffixAutomaton(passages).matching_statistics(query) == expected


@pytest.mark.parametrize(
    "min_words, options",
    [
        (8, {}),
        (9, {"broadcast_words": 0}),
        (8, {"broadcast_words": 300, "passages_per_anchor": 5}),
    ],
    ids=["all broadcast", "all joined", "crowded anchors"],
)
def test_removal_matches_brute_force_for_each_join_strategy(spark, min_words, options):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a ", "b\n", "É  "], k=rng.randint(0, 50)))
        for _ in range(90)
    ]
    rows = list(
        enumerate(
            [*texts, "z " * 700, "y " * min_words, "x " * (min_words + 1), "p q " * 5]
        )
    )
    assert_equals_brute_force(documents(spark, rows), rows, min_words, **options)


def test_removes_self_repeating_passage_with_skewed_anchor(spark):
    line = generate_text(1, 17)
    texts = [f"before{i} {line} {line} after{i}" for i in range(400)]
    rows = list(enumerate([*texts, " ".join([line] * 5)]))
    assert find_unrepeated_words([text for _, text in rows], 35)[-1] == []
    assert_equals_brute_force(documents(spark, rows), rows, 35)


def test_removes_spans_of_at_least_min_words_and_preserves_whitespace(spark):
    long_span = generate_text(1, 35)
    short_span = generate_text(2, 34)
    texts = [
        f"One\n\n{long_span} two",
        f"{long_span}\nthree {short_span}",
        f"four {short_span}",
        None,
    ]
    expected = [("One\n\ntwo",), (f"\nthree {short_span}",), (texts[2],), (None,)]
    assert to_multiset(
        remove_repeated_spans(documents(spark, texts)), "kept_text"
    ) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_equals_brute_force(odd_docs, EDGE_CASE_ROWS, 35)
    assert remove_repeated_spans(no_docs).count() == 0

import random
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest

from ridecast.llm import words
from ridecast.llm.decontamination import (
    WindowIndex,
    with_benchmark_hits,
    drop_contaminated_documents,
    remove_hit_spans,
)
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def make_benchmark_df(spark, items: list[tuple]):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


def expected_hits(rows: list[tuple], items: list[tuple], window: int = 13) -> Counter:
    hits = find_benchmark_hits([row[1] for row in rows], items, window)
    return Counter(
        (row[0], n_words, n_hit, tuple(ids))
        for row, (n_words, n_hit, ids) in zip(rows, hits)
    )


@pytest.mark.parametrize("shard_bytes", [10_000, 150])
def test_hits_match_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(1)

    def random_text(max_words: int) -> str:
        return "".join(
            rng.choice("aAbÉé7") + rng.choice(" ,_\n")
            for _ in range(rng.randint(0, max_words))
        )

    items = [(item_id, random_text(9) + " b b") for item_id in range(14)] + [
        (None, "a a"),
        (2, "7 7 7"),
        (20, None),
        (21, "?!"),
    ]
    rows = [(doc_id, random_text(40)) for doc_id in range(200)]
    result = with_benchmark_hits(
        documents(spark, rows),
        make_benchmark_df(spark, items * 2),
        window=4,
        shard_bytes=shard_bytes,
    )
    assert to_multiset(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == expected_hits(rows, items, window=4)


def test_hash_collisions_do_not_cause_false_positives():
    with patch.object(words, "mix", lambda values: values * 0):
        index = WindowIndex(["1", "2"], pa.array(["wet roads", "dry roads"]), window=13)
        ((_, starts, _),) = index.occurrences(
            words.Words(pa.array(["very dry roads ahead"]))
        )
    assert starts.tolist() == [1]


def test_drops_documents_at_five_percent_overlap(spark):
    item = generate_text(1, 13)
    docs = documents(
        spark,
        [
            f"{generate_text(2, 247)} {item.upper().replace('ÑÉ', 'ñé')}",
            f"{generate_text(2, 248)} {item}",
            "",
        ],
    )
    assert to_multiset(
        drop_contaminated_documents(docs, make_benchmark_df(spark, [(1, item)])),
        "doc_id",
    ) == Counter([(1,), (2,)])


def test_remove_hit_spans_preserves_surrounding_text(spark):
    docs = documents(spark, ["Say:\n  What, IS rain then?", "what is rain", None])
    cleaned = remove_hit_spans(docs, make_benchmark_df(spark, [(1, "What is rain?")]))
    assert to_multiset(cleaned, "text") == Counter([("Say:\n  then?",), ("",), (None,)])


def test_handles_edge_case_rows(spark, odd_docs):
    items = [(10, EDGE_CASE_ROWS[-1][1][-200:]), (9, generate_text(1, 20)), (8, "two")]
    result = with_benchmark_hits(odd_docs, make_benchmark_df(spark, items))
    assert to_multiset(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == expected_hits(EDGE_CASE_ROWS, items)


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert (
        with_benchmark_hits(no_docs, make_benchmark_df(spark, [(1, "rain")])).count()
        == 0
    )
    assert to_multiset(
        drop_contaminated_documents(odd_docs, make_benchmark_df(spark, []))
    ) == to_multiset(odd_docs)

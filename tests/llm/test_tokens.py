"""Tests for token output and token counts, using the tokenizers library as the reference."""

import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size

from ridecast.llm.arrays import BoundedCache
from ridecast.llm.huffman import HuffmanCode, compute_code_lengths
from ridecast.llm.token_counts import (
    PrefixCounter,
    chars_within,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from ridecast.llm.token_files import read_token_files, write_token_files
from ridecast.llm.tokenizing import WHITE_SPACE, Encoder, load_tokenizer, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

_FRAGMENTS = [
    *WHITE_SPACE,
    *"  \n\n''",
    "'re",
    "'ll",
    "'s",
    "r",
    "e",
    "<|endoftext|>",
    "<|",
    "!",
]
_FRAGMENTS += ["...", "----", "12", "é"]
_FRAGMENTS += [
    "🌧",
    "漢字",
    "\x1c",
    "\x00",
    "\N{ZERO WIDTH SPACE}",
    "à",
    "the",
    "international",
    "aaaa",
    "Q",
    "ization",
]


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(0)
    return [
        None,
        "",
        *("".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)),
        "a" * 70,
    ]


def test_piecewise_encoding_matches_full_text_encoding(tokenizer, library_ids):
    texts = generate_edge_case_texts(3000)
    encoder = Encoder(tokenizer)
    for batch in (texts[:2], texts[:900], texts):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(library_ids, batch)
        )


def test_non_byte_level_tokenizer_supports_encoding_but_not_prefix_counts(no_docs):
    word_tokenizer = read_tokenizer("word_bpe_49k.json")
    ids, _ = Encoder(word_tokenizer).encode(pa.array(["Wet  Roads", None]))
    assert (
        ids.tolist()
        == load_tokenizer(word_tokenizer)
        .encode("Wet  Roads", add_special_tokens=False)
        .ids
    )
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(no_docs, word_tokenizer)


def test_bounded_cache_returns_correct_values_after_eviction():
    cache = BoundedCache(lambda missing: [key * 2 for key in missing], max_bytes=1000)
    keys = [b"%d" % n for n in range(50)]
    for _ in range(2):
        assert cache(pa.array(keys)).to_pylist() == [key * 2 for key in keys]


def test_code_lengths_are_optimal_within_limit():
    counts = np.array([1, 0, 1, 2, 4, 9, 20, 50])
    nonzero_counts = counts[counts > 0]
    for limit in (3, 4, 5):
        valid_lengths = (
            candidate
            for candidate in product(range(1, limit + 1), repeat=7)
            if sum(2.0**-bits for bits in candidate) <= 1
        )
        lengths = compute_code_lengths(counts, limit)
        assert (
            counts @ lengths
            == min(nonzero_counts @ candidate for candidate in valid_lengths)
            and lengths.max() <= limit
            and not lengths[1]
        )
    with pytest.raises(ValueError, match="3 to 24 bits"):
        compute_code_lengths(counts, 2)


def test_huffman_code_is_canonical():
    bits, _ = HuffmanCode(np.array([2, 1, 3, 3])).encode(
        np.array([0, 1, 2, 3]), block_size=8
    )
    assert bits == bytes([0b10_0_110_11, 0b1_0000000])


@pytest.mark.parametrize("n_ids, limit", [(1, 1), (2, 1), (3000, 12), (40, 24)])
def test_blocks_decode_independently_from_checkpoints(n_ids, limit):
    counts = 2 ** np.minimum(np.arange(n_ids), 40)
    code = HuffmanCode(compute_code_lengths(counts, limit))
    ids = np.random.default_rng(0).integers(n_ids, size=1000)
    bits, checkpoints = code.encode(ids, block_size=64)
    assert (code.decode(bits, checkpoints, 64, len(ids)) == ids).all()
    assert (code.decode(bits, checkpoints[7:8], 64, 64) == ids[7 * 64 : 8 * 64]).all()


def test_token_files_round_trip_in_doc_id_order(
    spark, odd_docs, tmp_path, tokenizer, library_ids
):
    extra_rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10, 200)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    odd_docs.unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    ).write.parquet(str(tmp_path / "docs"))
    write_token_files(
        session.read.parquet(str(tmp_path / "docs")),
        str(tmp_path / "tokens"),
        tokenizer,
    )

    rows = sorted(
        read_token_files(spark, str(tmp_path / "tokens")).collect(),
        key=lambda row: row.start,
    )
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *library_ids(text), 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert [row.doc_id for row in rows] == [
        *sorted(row.doc_id for row in rows[:-2]),
        None,
        None,
    ]
    assert len(list((tmp_path / "tokens" / "segments").glob("part-*"))) > 1


def test_empty_input_produces_no_tokens(spark, no_docs, tmp_path, tokenizer):
    write_token_files(no_docs, str(tmp_path), tokenizer)
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == with_prefix_counts(no_docs, tokenizer).count()
        == 0
    )


def test_prefix_counts_match_encoding_each_prefix(tokenizer, library_ids):
    texts = [*generate_edge_case_texts(1500), generate_text(0, 60)]
    totals, prefix_tokens, budget_chars = PrefixCounter(tokenizer).tables(
        pa.array(texts)
    )
    for text, total, counts, cutoffs in zip(
        texts, totals, prefix_tokens.to_pylist(), budget_chars.to_pylist()
    ):
        assert counts == [
            len(library_ids((text or "")[:end])) for end in range(len(text or "") + 1)
        ], repr(text)
        assert cutoffs == [
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in range(total + 1)
        ]


def test_token_budget_lookups_use_precomputed_tables(spark, tokenizer, library_ids):
    text = "An international agreement"
    assert len(library_ids("An internatio")) > len(library_ids("An international")) == 2
    counts_df = with_prefix_counts(documents(spark, [text]), tokenizer)
    lookup_exprs = [
        truncate_to_budget(2),
        truncate_to_budget(lit(99)),
        chars_within(-1),
        tokens_in_prefix(13),
        tokens_in_prefix(99),
    ]
    assert tuple(counts_df.select(lookup_exprs).first()) == (
        "An international",
        text,
        0,
        len(library_ids(text[:13])),
        3,
    )


def test_counts_tokens_for_edge_case_rows(odd_docs, tokenizer, library_ids):
    counts_df = with_prefix_counts(odd_docs, tokenizer).withColumn(
        "prefixes", size("prefix_tokens")
    )
    expected = [
        (doc_id, len(library_ids(text)), len(text or "") + 1, "extra")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(counts_df, "doc_id", "n_tokens", "prefixes", "`a.b`") == Counter(
        expected
    )

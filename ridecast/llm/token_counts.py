"""Per-prefix token counts, for token budgeting and truncation without re-encoding.

Truncating a text's token ids is not equivalent to encoding the truncated text: a longer prefix can even
have fewer tokens. However, dropping the last token of a BPE encoding gives the encoding of the shorter
text. The last token of each prefix is therefore the unique vocabulary entry that ends at that position and
is compatible with the last token of the preceding prefix, and ``count[end] = count[end - len(token)] + 1``.
"""

import json
import math
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, greatest, least, lit, make_valid_utf8, size

from ridecast.llm.arrays import (
    BoundedCache,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
)
from ridecast.llm.batches import Columns, add_computed_columns
from ridecast.llm.tokenizing import (
    WHITE_SPACE,
    is_byte_level_bpe,
    load_tokenizer,
    split_pieces,
)

_SPACE_RUNS = re.compile(f"([{WHITE_SPACE}]{{2,}})")

# The pre-tokenizer keeps these intact, but splits after the apostrophe if the second letter is missing.
_TWO_LETTER_CONTRACTIONS = frozenset({"'re", "'ve", "'ll"})


def with_prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens`` and two lookup arrays for a byte-level BPE ``tokenizer`` definition, without a shuffle.

    ``prefix_tokens[i]`` is the exact token count of the first ``i`` characters, encoded on their own.
    ``budget_chars[b]`` is the length of the longest prefix of at most ``b`` tokens, up to ``n_tokens``.

    A null or empty text has 0 tokens and both arrays are ``[0]``. Long texts are not truncated, and
    invalid UTF-8 bytes are replaced first. Rows are processed independently, regardless of id.
    Existing output columns are overwritten and other columns are preserved. Empty input gives empty output.
    """
    if not is_byte_level_bpe(tokenizer):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer without a normaliser."
        )
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return add_computed_columns(
        docs.withColumn("text", make_valid_utf8("text")),
        lambda texts: _get_cached_counter(definition.value).tables(texts),
        "n_tokens long, prefix_tokens array<int>, budget_chars array<int>",
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` characters in ``prefix_tokens``."""
    return _look_up("prefix_tokens", n_chars)


def chars_within(budget: Column | int) -> Column:
    """Look up the length of the longest prefix of at most ``budget`` tokens in ``budget_chars``."""
    return _look_up("budget_chars", budget)


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return F.left("text", chars_within(budget))


def _look_up(array_col: str, index: Column | int) -> Column:
    return get(
        array_col, greatest(lit(0), least(lit(index), size(array_col) - 1)).cast("int")
    )


class PrefixCounter:
    """Computes prefix token counts for one tokenizer by dynamic programming, cached per distinct text piece."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        self._merge_rank = {pair: rank for rank, pair in enumerate(merges)}
        self._made_from = {
            left + right: (rank, left, right)
            for (left, right), rank in self._merge_rank.items()
        }
        if len(self._made_from) < len(merges):
            raise ValueError(
                "Prefix counts need a vocabulary in which every token is made by one merge."
            )
        pre_tokenizer = load_tokenizer(definition).pre_tokenizer
        self._split = pre_tokenizer.pre_tokenize_str
        self._vocabulary = ahocorasick.Automaton()
        for token in [*pre_tokenizer.alphabet(), *self._made_from]:
            if self._encodes_as_itself(token):
                self._vocabulary.add_word(token, token)
        self._vocabulary.make_automaton()
        specials = sorted(
            (token["content"] for token in config.get("added_tokens", [])),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(f"({'|'.join(map(re.escape, specials)) or '(?!)'})")
        self._may_follow = lru_cache(maxsize=2**17)(self._stay_apart)
        self._piece_steps = BoundedCache(
            lambda pieces: [self._piece_counts(piece.decode()) for piece in pieces]
        )

    def tables(self, texts: pa.Array) -> Columns:
        """Return the token count, ``prefix_tokens`` and ``budget_chars`` for each text."""
        data, byte_offsets = flatten_bytes(texts)
        pieces, text_offsets = split_pieces(texts)
        piece_counts, piece_offsets = flatten_bytes(self._piece_steps(pieces))
        piece_counts = piece_counts.view(np.int32)
        piece_offsets = piece_offsets // 4
        piece_token_offsets = sizes_to_offsets(
            piece_counts[piece_offsets[1:] - 1]
        ).astype(np.int32)
        text_token_offsets = piece_token_offsets[text_offsets]
        base_counts = piece_token_offsets[:-1] - np.repeat(
            text_token_offsets[:-1], np.diff(text_offsets)
        )
        counts_by_byte = piece_counts + np.repeat(base_counts, np.diff(piece_offsets))

        continuations = np.flatnonzero((data & 0xC0) == 0x80)
        char_offsets = byte_offsets - np.searchsorted(continuations, byte_offsets)
        counts = np.insert(
            np.delete(counts_by_byte, continuations - 1), char_offsets[:-1], 0
        )
        count_offsets = char_offsets + np.arange(len(char_offsets))
        n_tokens = np.diff(text_token_offsets)
        return (
            n_tokens,
            list_array(counts, count_offsets),
            _find_longest_prefixes(counts, count_offsets, n_tokens),
        )

    def _piece_counts(self, piece: str) -> bytes:
        """Return the token count after each byte. An incomplete special token is counted as plain text."""
        *parts, tail = self._specials.split(piece)
        counts = [0]
        for plain, special in zip(parts[0::2], parts[1::2]):
            plain_end = len(counts) - 1 + len(plain.encode())
            self._count_plain(plain + special, counts)
            counts[-1] = counts[plain_end] + 1
        self._count_plain(tail, counts)
        return array("i", counts[1:]).tobytes()

    def _count_plain(self, text: str, counts: list[int]) -> None:
        """Append the prefix counts of ``text`` to ``counts``, with no special-token handling."""
        offset = len(counts)
        for word, _ in self._split(text):
            self._count_word(word, counts)
            if word in _TWO_LETTER_CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        # The last character of a whitespace run joins the next word, but a trailing run is a single pre-token.
        parts = _SPACE_RUNS.split(text)
        for preceding_text, space_run in zip(parts[0::2], parts[1::2]):
            offset += len(preceding_text.encode())
            ((word, _),) = self._split(space_run)
            run_counts = [counts[offset - 1]]
            self._count_word(word, run_counts)
            counts[offset : offset + len(word)] = run_counts[1:]
            offset += len(word)

    def _count_word(self, word: str, counts: list[int]) -> None:
        """Append the prefix counts of one pre-token, which has one symbol per byte, to ``counts``."""
        is_compatible = self._may_follow
        last_tokens = [""]
        next_end = 0
        for end, token in self._vocabulary.iter(word):
            if end == next_end and is_compatible(last_tokens[-len(token)], token):
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
                next_end += 1

    def _encodes_as_itself(self, token: str) -> bool:
        if token not in self._made_from:
            return True
        rank, left, right = self._made_from[token]
        return self._stay_apart(left, right, rank) and all(
            map(self._encodes_as_itself, (left, right))
        )

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Check that no BPE merge crosses the boundary of two adjacent tokens by undoing their merges, latest first."""
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made_from.get(left, (-1, "", ""))
            right_rank, right_head, _ = self._made_from.get(right, (-1, "", ""))
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _find_longest_prefixes(
    counts: np.ndarray, offsets: np.ndarray, n_tokens: np.ndarray
) -> pa.Array:
    """Invert a batch of prefix counts to get each text's maximum prefix length for every token budget."""
    sizes = np.diff(offsets)
    budget_offsets = sizes_to_offsets(n_tokens + 1)
    budgets = np.minimum(counts, np.repeat(n_tokens, sizes)) + np.repeat(
        budget_offsets[:-1], sizes
    )
    last_index = np.zeros(budget_offsets[-1], np.int64)
    np.maximum.at(last_index, budgets, np.arange(len(counts)))
    return list_array(
        np.maximum.accumulate(last_index) - np.repeat(offsets[:-1], n_tokens + 1),
        budget_offsets,
    )


@lru_cache(maxsize=1)
def _get_cached_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)

"""Encode texts with a ``tokenizers`` file, caching token ids per piece to avoid re-encoding repeated words."""

import json
import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridecast.llm.arrays import (
    BoundedCache,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PIECES_PER_CALL = 128


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer definition from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_byte_level_bpe(definition: str) -> bool:
    """Check for a plain byte-level BPE, whose tokens reproduce the text exactly and never cross piece boundaries."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(WHITE_SPACE)
            for token in config.get("added_tokens", [])
        )
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that follows a non-whitespace character.

    Returns the pieces and each text's offsets into them. A byte-level BPE always starts a new token at
    these boundaries, regardless of the surrounding text.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data <= ord(" "))
    is_boundary[candidates[_is_piece_boundary(data, candidates)]] = True
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def _is_piece_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    current, prev, second_prev = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    return (
        (current == ord(" ")) | (current == ord("\n"))
    ) & ~_build_white_space_suffix_table()[second_prev, prev]


@lru_cache(maxsize=1)
def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, WHITE_SPACE):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


class Encoder:
    """Matches ``tokenizers`` output with ``add_special_tokens=False``. Special tokens in a text map to their ids."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._by_piece = is_byte_level_bpe(definition)
        self._piece_ids = BoundedCache(self._encode_pieces)
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Nulls are treated as empty."""
        if not self._by_piece:
            encoded = [self._encode_whole(text or "") for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), sizes_to_offsets(np.array(list(map(len, encoded))))
        pieces, text_offsets = split_pieces(texts)
        data, piece_offsets = flatten_bytes(self._piece_ids(pieces))
        return data.view(np.uint32), piece_offsets[text_offsets] // 4

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in batches, then split the ids by piece using the byte length of each token."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_binary()))
        is_batch_start = ~_is_piece_boundary(data, offsets)
        is_batch_start[::_PIECES_PER_CALL] = is_batch_start[-1] = True
        batch_texts = (
            binary_array(data, offsets[is_batch_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_whole, batch_texts)), np.uint32
        )
        packed_offsets = 4 * np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(packed_offsets.tolist())]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the piece cache."""
    return Encoder(definition)

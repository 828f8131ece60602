"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridecast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    ranges_to_mask,
    list_array,
    sizes_to_row_indices,
    concat_ranges,
)

# Word character classes: anything except ASCII whitespace, or anything except ASCII punctuation, space and controls.
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_PUNCTUATION = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Half-open ranges of zero-based word indices within a text.
SPANS_TYPE = "array<struct<first_word: int, end_word: int>>"

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    regex = re.compile(pattern.encode())
    return bytes(regex.match(bytes([byte])) is not None for byte in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class Words:
    """The words of an array of texts, indexed consecutively across texts. A null text has no words.

    ``data`` holds the texts with a line feed before and after each. ``starts`` and ``ends`` are the words'
    byte offsets into it, and text ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, pattern: str = NOT_SPACE, lower: bool = False):
        self._is_null = texts.is_null()
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        joined = b"\n".join([b"", *encoded.to_numpy(zero_copy_only=False), b" " * 8])
        self.data = joined.lower() if lower else joined
        self.text_bounds = (
            sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        )
        in_word = self.bytes_in(pattern)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, pattern: str) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that match a character class."""
        return np.frombuffer(self.data.translate(build_byte_class_table(pattern)), bool)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def take(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the given words, or of all words by default."""
        word_indices = np.arange(len(self)) if word_indices is None else word_indices
        return binary_array(self.data, self._edges if len(self) else np.zeros(1)).take(
            2 * word_indices
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges from ``data``. The ranges must be ascending and disjoint."""
        offsets = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
        return binary_array(self.data, offsets).take(np.arange(1, len(offsets), 2))

    @cached_property
    def line_starts(self) -> np.ndarray:
        """The start offset of each line in ``data``, followed by a final end offset."""
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n")) + 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix(
                (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _ODD_MULTIPLIER
            )

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + offsets, sizes[word_indices] - offsets
        )
        hashes[long_indices] += np.add.reduceat(
            extra_hashes, sizes_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def run_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of every n-gram of ``size`` words, including those that cross text boundaries."""
        if len(self) < size:
            return np.empty(0, np.uint64)
        hashes, width = self.hashes, 1
        for bit in bin(size)[3:]:
            hashes = (
                hashes[:-width] * pow(_ODD_MULTIPLIER, width, 2**64) + hashes[width:]
            )
            width = 2 * width
            if bit == "1":
                hashes = hashes[:-1] * _ODD_MULTIPLIER + self.hashes[width:]
                width = width + 1
        return mix(hashes)

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of n-grams of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram of ``size`` words within a single text."""
        starts = concat_ranges(self.bounds[:-1], self.window_counts(size))
        return starts, self.run_hashes(size)[starts]

    def marked_by(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words covered by each text's spans (``SPANS_TYPE``), which may overlap or be null."""
        base = np.repeat(self.bounds[:-1], pc.list_value_length(spans).fill_null(0))
        starts, ends = (base + field.to_numpy() for field in spans.flatten().flatten())
        return ranges_to_mask(len(self), starts, ends)

    def spans_of(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of words selected by ``mask``, as ``SPANS_TYPE``."""
        starts, ends, offsets = self._runs(mask)
        base = self.bounds[sizes_to_row_indices(np.diff(offsets))]
        fields = [(starts - base).astype(np.int32), (ends - base).astype(np.int32)]
        return list_array(
            pa.StructArray.from_arrays(fields, ["first_word", "end_word"]), offsets
        )

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with each run of masked words and one trailing space removed. Nulls are preserved."""
        starts, ends, offsets = self._runs(mask)
        byte_ends = self.ends[ends - 1]
        byte_ends += np.frombuffer(self.data, np.uint8)[byte_ends] == ord(" ")
        fragments = self.slices(
            np.sort(np.concatenate([self.text_bounds[:-1], byte_ends])),
            np.sort(np.concatenate([self.text_bounds[1:] - 1, self.starts[starts]])),
        )
        texts = pc.binary_join(
            list_array(fragments, offsets + np.arange(len(offsets))),
            pa.scalar(b"", pa.large_binary()),
        )
        return pc.if_else(self._is_null, None, texts).view(pa.large_string())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return (
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

"""Canonical, length-limited Huffman coding of token ids, in independently decodable blocks."""

from functools import cached_property

import numpy as np

from ridecast.llm.arrays import sizes_to_offsets, mark_run_starts

# A code plus a bit offset of up to 7 must fit in a single 32-bit read.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit of {(len(used_ids) - 1).bit_length()} to {MAX_CODE_BITS} bits."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency].astype(np.int64)
    packages, is_leaf_by_level = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(is_leaf_by_level):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_frequency[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id code lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        used_ids = np.flatnonzero(lengths)
        self._canonical_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_bits = int(lengths.max(initial=1))
        self._table_shares = 1 << (
            self._table_bits - lengths[self._canonical_order].astype(np.int64)
        )

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._canonical_order] = sizes_to_offsets(self._table_shares)[:-1].astype(
            np.uint64
        ) << (64 - self._table_bits)
        return codes

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table that maps the next ``_table_bits`` bits to a token id and its code length."""
        ids = np.repeat(self._canonical_order.astype(np.uint32), self._table_shares)
        return ids, self._lengths[ids]

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids MSB-first. Return the bitstream and the bit offset of each block of ``block_size`` ids."""
        ids = ids.astype(np.intp)
        offsets = sizes_to_offsets(self._lengths[ids])
        total_bits = int(offsets[-1])
        offsets = offsets[:-1]
        # At least one code starts in every 32-bit word but the last, and it may overflow into the next word.
        shifted_codes = self._left_aligned_codes[ids] >> (offsets & 31).view(np.uint64)
        words_with_overflow = np.add.reduceat(
            shifted_codes, np.flatnonzero(mark_run_starts(offsets >> 5))
        )
        words = np.zeros(len(words_with_overflow) + 1, np.uint32)
        words[:-1] = words_with_overflow >> 32
        words[1:] |= words_with_overflow.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (total_bits + 7) // 8],
            offsets[::block_size],
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids of the blocks at ``block_offsets``. Each step decodes one id from every block."""
        table_ids, table_lengths = self._table
        word_at_byte = np.ndarray(
            len(bitstream) + 1, ">u4", bitstream + bytes(4), strides=(1,)
        ).astype(np.uint32)
        offsets = np.array(block_offsets, np.int64)
        decoded = np.empty((min(block_size, count), len(offsets)), np.uint32)
        for ids in decoded:
            word = word_at_byte.take(offsets >> 3, mode="clip")
            table_indices = (word >> (32 - self._table_bits - (offsets & 7))) & (
                2**self._table_bits - 1
            )
            ids[:] = table_ids[table_indices]
            offsets += table_lengths[table_indices]
        return decoded.T.ravel()[:count]

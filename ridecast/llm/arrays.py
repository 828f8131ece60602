"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element, and each one that differs from the previous in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    order = np.argsort(starts, kind="stable")
    max_ends = np.maximum.accumulate(ends[order])
    clipped_starts = np.maximum(starts[order], np.concatenate([[0], max_ends])[:-1])
    mask = np.zeros(size, bool)
    mask[concat_ranges(clipped_starts, np.maximum(max_ends - clipped_starts, 0))] = True
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets, without copying the bytes."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most non-members in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        prefix_bits = len(sorted_hashes).bit_length() + 3
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays with the probe index and stored hash index of every match."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._hashes, probes[candidates], side="left")
        match_counts = (
            np.searchsorted(self._hashes, probes[candidates], side="right") - starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(starts, match_counts)


class BoundedCache:
    """Memory-bounded cache for an expensive function that maps short byte strings to bytes.

    When full, it evicts the newest half, because frequent words tend to appear early in natural text.
    """

    _ENTRY_OVERHEAD = 130

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = 80 * 2**20,
    ):
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.cast(pa.large_binary()).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, distinct_keys))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        missing_keys = [distinct_keys[i] for i in missing_indices]
        computed = self._compute(missing_keys) if missing_keys else []
        for i, value in zip(missing_indices, computed, strict=True):
            values[i] = value
        self._remember(missing_keys, computed)
        return pa.array(values, pa.large_binary()).take(encoded.indices)

    def _remember(self, keys: list[bytes], values: list[bytes]) -> None:
        self._known.update(zip(keys, values))
        self._bytes += (
            sum(map(len, keys))
            + sum(map(len, values))
            + self._ENTRY_OVERHEAD * len(keys)
        )
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes // 2:
                key, value = self._known.popitem()
                self._bytes -= len(key) + len(value) + self._ENTRY_OVERHEAD

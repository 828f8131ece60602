"""A support vector machine with a gap-weighted subsequence kernel, using the Nyström approximation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from ridecast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    mark_run_starts,
)

# Bit widths of the subsequence hash and of the gap (the number of skipped characters).
_FEATURE_BITS, _GAP_BITS = 22, 3
_STRINGS_PER_BATCH = 512
_ROUNDING_TOLERANCE = 1e-9
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15

Features = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubsequenceKernel:
    """The normalised string kernel of Lodhi et al. (2002), over strings with start and end markers.

    Strings are similar if they share subsequences of the given ``lengths``. An occurrence that skips ``gap``
    characters has weight ``decay ** gap``, or zero if the gap exceeds ``max_gap``, so an inserted character
    weakens a match instead of breaking it.
    """

    lengths: tuple[int, ...] = (3, 4)
    decay: float = 0.7
    max_gap: int = 2

    def __post_init__(self) -> None:
        if self.max_gap >= 2**_GAP_BITS:
            raise ValueError(
                f"A subsequence can skip at most {2**_GAP_BITS - 1} characters."
            )

    def occurrences(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each skip pattern, yield its gap, the subsequence hash at each position, and an in-bounds mask."""
        symbols = np.frombuffer(
            "".join(f"^{string}$" for string in strings).encode("utf-32-le"), "<u4"
        )
        sizes = _lengths_with_markers(strings)
        remaining_chars = np.repeat(sizes_to_offsets(sizes)[1:], sizes) - np.arange(
            len(symbols)
        )
        padded = np.concatenate(
            [symbols, np.zeros(max(self.lengths) + self.max_gap, np.uint64)]
        )
        padded = (padded * _ODD_MULTIPLIER) ^ (padded * _ODD_MULTIPLIER >> 29)

        for offsets in self._offsets():
            hashes = np.zeros(len(symbols), np.uint64)
            for offset in offsets:
                hashes += padded[offset : offset + len(symbols)]
                hashes *= _ODD_MULTIPLIER
            yield offsets[-1] + 1 - len(offsets), hashes >> (
                64 - _FEATURE_BITS
            ), remaining_chars > offsets[-1]

    def features(self, strings: Sequence[str]) -> Features:
        """Return L2-normalised sparse feature vectors in COO format: (string index, subsequence hash, weight)."""
        row_bits = sizes_to_row_indices(_lengths_with_markers(strings)).astype(
            np.uint64
        ) << (_FEATURE_BITS + _GAP_BITS)
        keys = [
            (row_bits | (features << _GAP_BITS) | gap)[mask]
            for gap, features, mask in self.occurrences(strings)
        ]
        keys = np.sort(np.concatenate(keys)).view(np.int64)

        run_starts = np.flatnonzero(mark_run_starts(keys >> _GAP_BITS))
        weights = np.add.reduceat(
            (self.decay ** np.arange(2**_GAP_BITS))[keys & (2**_GAP_BITS - 1)],
            run_starts,
        )
        entries = keys[run_starts] >> _GAP_BITS
        rows = entries >> _FEATURE_BITS
        return (
            rows,
            entries & (2**_FEATURE_BITS - 1),
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
        )

    def matrix(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and ``landmarks``."""
        columns, landmark_features, landmark_weights = self.features(landmarks)
        order = np.argsort(landmark_features)
        columns = columns[order]
        landmark_features = landmark_features[order]
        landmark_weights = landmark_weights[order]
        blocks = []
        for batch in _iter_batches(strings):
            rows, features, weights = self.features(batch)
            starts = np.searchsorted(landmark_features, features)
            counts = np.searchsorted(landmark_features, features, side="right") - starts
            matches = concat_ranges(starts, counts)
            flat_indices = np.repeat(rows * len(landmarks), counts) + columns[matches]
            products = np.repeat(weights, counts) * landmark_weights[matches]
            blocks.append(
                np.bincount(
                    flat_indices, products, len(batch) * len(landmarks)
                ).reshape(len(batch), -1)
            )
        return np.concatenate(blocks)

    def _offsets(self) -> Iterator[tuple[int, ...]]:
        for length in self.lengths:
            for rest in combinations(range(1, length + self.max_gap), length - 1):
                yield 0, *rest


@dataclass(frozen=True)
class SubsequenceSvm:
    """A fitted SVM with the decision function ``bias + sum(coefficient * kernel(string, landmark))``."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    bias: float

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        margins = [np.empty(0)]
        for batch in _iter_batches(strings):
            rows, features, weights = self.kernel.features(batch)
            margins.append(
                self.bias
                + np.bincount(rows, weights * self._weights[features], len(batch))
            )
        return np.concatenate(margins)

    def ceilings(self, strings: Sequence[str]) -> np.ndarray:
        """Compute upper bounds on the ``margins`` without sorting.

        The bounds hold because a feature vector's norm is smallest when no subsequence repeats.
        """
        upper_bounds = [np.empty(0)]
        for batch in _iter_batches(strings):
            offsets = sizes_to_offsets(_lengths_with_markers(batch))
            products, squares = np.zeros((2, offsets[-1]))
            for gap, features, mask in self.kernel.occurrences(batch):
                weights = mask * self.kernel.decay**gap
                products += weights * self._weights.take(features.view(np.int64))
                squares += weights * weights
            products, squares = np.add.reduceat(
                [products, squares], offsets[:-1], axis=1
            )
            upper_bounds.append(
                self.bias
                + products.clip(min=0) / np.sqrt(squares.clip(min=_ROUNDING_TOLERANCE))
                + _ROUNDING_TOLERANCE
            )
        return np.concatenate(upper_bounds)

    @cached_property
    def _weights(self) -> np.ndarray:
        """The precomputed weighted sum of the landmark vectors, so scoring cost is independent of landmark count."""
        rows, features, weights = self.kernel.features(self.landmarks)
        return np.bincount(
            features, weights * np.array(self.coefficients)[rows], 2**_FEATURE_BITS
        ).astype(np.float32)

    def __reduce__(self) -> tuple:
        return SubsequenceSvm, (
            self.kernel,
            self.landmarks,
            self.coefficients,
            self.bias,
        )


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    strings: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
) -> SubsequenceSvm:
    """Fit an SVM by minimising half the squared weight norm plus the cost-weighted squared hinge loss.

    The Nyström feature map (the kernel to the landmarks, whitened by the landmarks' own kernel matrix) makes the
    problem linear. It is solved by Newton steps on the strings inside the margin. ``labels`` are 1 or -1.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    is_stable = eigenvalues > 1e-6
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = np.column_stack(
        [kernel.matrix(strings, landmarks) @ whitening, np.ones(len(strings))]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        active = labels * (features @ weights) < 1
        weighted = features[active].T * (2 * costs[active])
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + weighted @ features[active],
                weighted @ labels[active],
            )
            - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(candidate) > objective(weights) * (1 - 1e-3):
            break
        weights = candidate
    return SubsequenceSvm(
        kernel,
        tuple(landmarks),
        tuple((whitening @ weights[:-1]).tolist()),
        float(weights[-1]),
    )


def _lengths_with_markers(strings: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings)) + 2


def _iter_batches(strings: Sequence[str]) -> Iterator[Sequence[str]]:
    return (
        strings[start : start + _STRINGS_PER_BATCH]
        for start in range(0, len(strings), _STRINGS_PER_BATCH)
    )

"""Feature bundling: compute all histograms in few passes by encoding several features as one integer."""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np

# Maximum bin combinations per bundle at which the busiest nodes' histograms stay in the CPU cache.
_MAX_COMBINATIONS = 1800
_ROWS_PER_STEP = 15_000


class Bundles(NamedTuple):
    """Feature bundles: ``sizes`` holds the bin count per feature, ``members`` the features per bundle."""

    sizes: Sequence[int]
    members: list[list[int]]

    @classmethod
    def of(cls, sizes: Sequence[int]) -> "Bundles":
        """Assign features to bundles by first-fit decreasing on their bin counts."""
        members = []
        for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            capacity = _MAX_COMBINATIONS // sizes[feature]
            eligible = (
                features
                for features in members
                if math.prod(sizes[i] for i in features) <= capacity
            )
            if bundle := next(eligible, None):
                bundle.append(feature)
            else:
                members.append([feature])
        return cls(sizes, members)

    @property
    def cells(self) -> list[int]:
        """Number of distinct codes in each bundle."""
        return [
            2 * math.prod(self.sizes[i] for i in features) for features in self.members
        ]

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Encode each row's label and bins as one integer per bundle. ``bins[-1]`` holds the labels."""
        codes = np.empty(
            (len(self.members), bins.shape[1]), np.min_scalar_type(max(self.cells))
        )
        codes[:] = bins[-1]
        for bundle_codes, features in zip(codes, self.members, strict=True):
            for feature in features:
                bundle_codes *= self.sizes[feature]
                bundle_codes += bins[feature]
        return codes


class HistogramAccumulator:
    """Accumulates histograms of all features for selected rows of ``blocks``, one tree at a time.

    Rows are buffered and then counted one bundle at a time to keep the working set small.
    """

    def __init__(self, bundles: Bundles, blocks: Sequence[np.ndarray]) -> None:
        self._bundles = bundles
        self._cells_per_node = max(bundles.cells)
        self._codes = np.hstack([bundles.codes(bins) for bins in blocks])
        *self._starts, num_rows = accumulate(
            (bins.shape[1] for bins in blocks), initial=0
        )
        self._notes = [
            np.empty(num_rows, dtype) for dtype in (np.int64, np.int32, np.int64)
        ]
        self._noted = 0

    def add(
        self, block: int, rows: np.ndarray, sample_counts: np.ndarray, slots: np.ndarray
    ) -> None:
        """Buffer the given ``rows`` of a block with their ``sample_counts`` and node ``slots``."""
        row_buffer, count_buffer, cell_buffer = self._notes_between(
            self._noted, self._noted + len(rows)
        )
        np.add(rows, self._starts[block], out=row_buffer)
        np.multiply(slots, self._cells_per_node, out=cell_buffer)
        count_buffer[:] = sample_counts
        self._noted += len(rows)

    def drain(self, num_nodes: int) -> np.ndarray:
        """Count the buffered rows per feature, node, label and bin, and clear the buffer."""
        sizes, members = self._bundles
        counts = np.zeros((len(sizes), num_nodes, 2, max(sizes)), np.int32)
        joint = np.empty((num_nodes, self._cells_per_node), np.int32)
        boundaries = [*range(0, self._noted, _ROWS_PER_STEP), self._noted]
        batches, self._noted = (
            list(starmap(self._notes_between, pairwise(boundaries))),
            0,
        )
        for codes, features, num_cells in zip(
            self._codes, members, self._bundles.cells, strict=True
        ):
            remaining = joint[:, :num_cells]
            remaining[:] = 0
            for rows, sample_counts, cells in batches:
                np.add.at(
                    joint.reshape(-1),
                    cells + codes.take(rows, mode="wrap"),
                    sample_counts,
                )
            for feature in features:
                remaining = remaining.reshape(num_nodes, 2, sizes[feature], -1)
                counts[feature, :, :, : sizes[feature]] = np.einsum(
                    "nlbr->nlb", remaining
                )
                remaining = np.einsum("nlbr->nlr", remaining)
        return counts

    def _notes_between(self, start: int, end: int) -> list[np.ndarray]:
        return [buffer[start:end] for buffer in self._notes]

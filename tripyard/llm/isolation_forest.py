"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# A point that falls outside a node's training values by this multiple of the feature's range is
# isolated at that node. A standard tree would isolate it no earlier than the most extreme training
# value, however far out it lies.
_MARGIN = 1.0


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one array row per tree, in heap order: node n has children 2n and 2n + 1.

    A node splits ``feature`` at threshold ``cut`` and accepts values from ``low`` to ``high``. A
    leaf has feature -1, and ``rest`` is the expected remaining path length for its unsplit samples.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    usual_path: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        resolution: float,
        trees: int,
        tree_rows: int,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on a random sample of up to ``tree_rows`` points.

        Samples are first jittered by up to ``resolution``. This lets constant features be split
        too, isolating any new point that deviates from the constant by more than the jitter.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        num_nodes = 2 << math.ceil(math.log2(max(sample_size, 2)))
        feature = np.full((trees, num_nodes), -1)
        threshold, low, high, remaining_depth = np.zeros((4, trees, num_nodes))
        for tree in range(trees):
            sample = rng.choice(points, sample_size, replace=False)
            stack = [(1, sample + rng.uniform(-resolution, resolution, sample.shape))]
            while stack:
                node, node_points = stack.pop()
                if len(node_points) < 2 or 2 * node >= num_nodes:
                    remaining_depth[tree, node] = expected_path_length(len(node_points))
                    continue
                feature[tree, node] = column = rng.integers(points.shape[1])
                values = node_points[:, column]
                margin = _MARGIN * np.ptp(sample[:, column]) + resolution
                low[tree, node], high[tree, node] = (
                    values.min() - margin,
                    values.max() + margin,
                )
                threshold[tree, node] = rng.uniform(values.min(), values.max())
                is_above = values > threshold[tree, node]
                stack += [
                    (2 * node, node_points[~is_above]),
                    (2 * node + 1, node_points[is_above]),
                ]
        return cls(
            feature,
            threshold,
            low,
            high,
            remaining_depth,
            expected_path_length(max(sample_size, 2)),
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, higher for shorter paths."""
        num_trees = len(self.feature)
        total_length = sum(
            self._path_lengths(tree, points) for tree in range(num_trees)
        )
        return 2 ** (-total_length / num_trees / self.usual_path)

    def _path_lengths(self, tree: int, points: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(points))
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        while len(rows):
            columns = self.feature[tree][nodes]
            values = points[rows, columns]
            is_internal = columns >= 0
            lengths[rows] += is_internal + self.rest[tree][nodes]
            low = self.low[tree][nodes]
            high = self.high[tree][nodes]
            is_active = is_internal & (values >= low) & (values <= high)
            rows = rows[is_active]
            nodes = (2 * nodes + (values > self.cut[tree][nodes]))[is_active]
        return lengths


def expected_path_length(num_samples: int) -> float:
    """Return the mean depth at which random splits isolate one of ``num_samples`` points."""
    return 2 * sum(1 / n for n in range(2, num_samples + 1))

"""Range partitioning of vectors into k-d tree cells with roughly equal point counts.

Cells are fitted to histograms of all points. The histograms contain only counts, minima and maxima,
so the result does not depend on how the input is partitioned.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from catalogrec.operators.distances import to_matrix
from catalogrec.schemas import DOUBLE, LONG, build_schema
from catalogrec.storage.scratch import materialize_with_count

# Together these cap each pass at 131,072 collected bins per axis, regardless of input size.
FITTED_LEVELS = 12
BINS = 32

HISTOGRAM_SCHEMA = build_schema(bin=LONG, count=LONG, least=DOUBLE, greatest=DOUBLE)


class KDTree(NamedTuple):
    """A k-d tree in which node ``n`` has children ``2n`` and ``2n + 1``; its leaves are cells.

    Each fitted node stores all ``axes``, best first, with their split thresholds in ``cuts``. Nodes
    below the last fitted level split along the next-best axes of their deepest fitted ancestor.
    ``lows`` and ``highs`` define the bounding boxes of the fitted nodes and their children.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    depth: int

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        for level in range(self.depth):
            axis, threshold = self._halving(nodes, level)
            nodes = 2 * nodes + (points[np.arange(len(points)), axis] > threshold)
        return nodes

    def around(self, points: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the point index, cell and minimum distance for cells within each point's radius."""
        rows, nodes = np.arange(len(points)), np.ones(len(points), np.int64)
        gaps = np.zeros_like(points)
        for level in range(self.depth):
            rows, nodes, gaps = (
                np.repeat(values, 2, axis=0) for values in (rows, nodes, gaps)
            )
            axis, threshold = self._halving(nodes, level)
            indices = np.arange(len(rows))
            nodes = 2 * nodes + indices % 2
            if 2 << level < len(self.lows):
                below = self.lows[nodes] - points[rows]
                above = points[rows] - self.highs[nodes]
                gaps = np.maximum(np.maximum(below, above), 0)
            else:
                signed_distances = (points[rows, axis] - threshold) * (
                    1 - 2 * (nodes % 2)
                )
                gaps[indices, axis] = np.maximum(gaps[indices, axis], signed_distances)
            distances = np.linalg.norm(gaps, axis=1)
            in_radius = np.isfinite(distances) & (distances <= radii[rows])
            rows, nodes, gaps = rows[in_radius], nodes[in_radius], gaps[in_radius]
        return rows, nodes, np.linalg.norm(gaps, axis=1)

    def _halving(self, nodes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        extra_levels = max(0, level + 2 - len(self.axes).bit_length())
        return (
            self.axes[nodes >> extra_levels, extra_levels],
            self.cuts[nodes >> extra_levels, extra_levels],
        )


class _Histograms(NamedTuple):
    """Point counts and minimum and maximum values, indexed by node, axis and bin."""

    counts: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def fit_kd_tree(
    points: DataFrame, cell_rows: int, fitted_levels: int = FITTED_LEVELS
) -> KDTree:
    """Fit cells of about ``cell_rows`` distinct vectors to non-empty input, one pass per level."""
    vectors, count = materialize_with_count(points.select("vector").distinct())
    values = vectors.select(posexplode("vector").alias("axis", "value"))
    bounds = sorted(
        values.groupBy("axis").agg(F.min("value"), F.max("value")).collect()
    )
    lows, highs = (np.array([[row[side] for row in bounds]] * 2) for side in (1, 2))
    tree = KDTree(
        np.zeros((1, len(bounds)), int), np.zeros((1, len(bounds))), lows, highs, 0
    )
    depth = math.ceil(math.log2(max(count / cell_rows, 1)))
    while depth:
        histograms = _compute_histograms(vectors, tree)
        tree.lows[1 << tree.depth :] = histograms.least.min(axis=2)
        tree.highs[1 << tree.depth :] = histograms.greatest.max(axis=2)
        if tree.depth == min(depth, fitted_levels):
            break
        tree = _split_leaves(tree, *_find_best_splits(histograms))
    return tree._replace(depth=min(depth, tree.depth + len(bounds) - 1))


def _compute_histograms(vectors: DataFrame, tree: KDTree) -> _Histograms:
    """Compute histograms for each current leaf over its bounding box."""
    shape = (1 << tree.depth, tree.axes.shape[1], BINS)

    def aggregate_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"])
            nodes = tree.homes(points)
            spans = np.maximum(
                tree.highs[nodes] - tree.lows[nodes], np.finfo(float).tiny
            )
            axis_bins = np.minimum(
                (points - tree.lows[nodes]) / spans * BINS, BINS - 1
            ).astype(int)
            indices = ((nodes - shape[0])[:, None], np.arange(shape[1]), axis_bins)
            bins = np.ravel_multi_index(indices, shape)
            binned = pa.table({"bin": bins.ravel(), "value": points.ravel()})
            bin_stats = binned.group_by("bin", use_threads=False).aggregate(
                [("value", "count"), ("value", "min"), ("value", "max")]
            )
            yield from bin_stats.rename_columns(HISTOGRAM_SCHEMA.names).to_batches()

    grouped = vectors.mapInArrow(aggregate_bins, HISTOGRAM_SCHEMA).groupBy("bin")
    bins, *stats = (
        grouped.agg(F.sum("count"), F.min("least"), F.max("greatest")).toArrow().columns
    )
    histograms = _Histograms(
        *(np.full(shape, fill_value) for fill_value in (0, np.inf, -np.inf))
    )
    for array, column in zip(histograms, stats):
        array.flat[bins.to_numpy()] = column.to_numpy()
    return histograms


def _find_best_splits(histograms: _Histograms) -> tuple[np.ndarray, np.ndarray]:
    """Find each axis's most balanced split, ranked by balance and distance from the points."""
    counts, bin_min, bin_max = histograms
    cumulative_counts = counts.cumsum(axis=2)
    balance = np.minimum(
        cumulative_counts, cumulative_counts[..., -1:] - cumulative_counts
    )
    is_left = np.arange(BINS) <= balance.argmax(axis=2, keepdims=True)
    splittable = balance.max(axis=2) > 0
    left_max = np.where(
        splittable, bin_max.max(axis=2, where=is_left, initial=-np.inf), 0
    )
    right_min = np.where(
        splittable, bin_min.min(axis=2, where=~is_left, initial=np.inf), 0
    )
    thresholds = (left_max + right_min) / 2
    nearest_values = np.where(is_left, bin_max, bin_min)
    distances = np.where(counts > 0, np.abs(nearest_values - thresholds[..., None]), 0)
    # Averaging square roots prevents a few outliers from inflating an axis's spread.
    scores = balance.max(axis=2) * (counts * np.sqrt(distances)).sum(axis=2) ** 2
    ranked_axes = np.argsort(-scores, axis=1, kind="stable")
    return ranked_axes, np.take_along_axis(
        np.where(splittable, thresholds, np.inf), ranked_axes, axis=1
    )


def _split_leaves(tree: KDTree, axes: np.ndarray, thresholds: np.ndarray) -> KDTree:
    """Split each leaf along its best axis, initializing child bounds from the parent's."""
    lows, highs = (
        np.repeat(bounds[len(axes) :], 2, axis=0) for bounds in (tree.lows, tree.highs)
    )
    left = 2 * np.arange(len(axes))
    axis = axes[:, 0]
    threshold = thresholds[:, 0]
    highs[left, axis] = np.minimum(highs[left, axis], threshold)
    lows[left + 1, axis] = threshold
    node_arrays = map(np.vstack, zip(tree, (axes, thresholds, lows, highs)))
    return KDTree(*node_arrays, tree.depth + 1)

"""Task-local distance computation and nearest-neighbour search on a tile of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_PAIRS = 1 << 18
# Well above the relative rounding error of a matrix product.
DOT_PRODUCT_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def closest(queries: pa.Table, targets: pa.Table, exclude_self: bool) -> pa.Table:
    """Return each query's ``wanted`` nearest target ids within its ``radius``, by ``rank``.

    A matrix product selects candidates, whose distances are then computed from vector differences
    so they are exact, symmetric and identical for equal vectors. Ties go to the smaller id.
    """
    targets = targets.sort_by("target_id")
    ids = targets["target_id"].combine_chunks().dictionary_encode()
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(targets):
        query_vectors = to_matrix(queries["vector"])
        points = to_matrix(targets["vector"])
        k = queries["wanted"].to_numpy()
        radii = queries["radius"].to_numpy()
        points, codes = _limit_duplicate_points(
            points, ids.indices.to_numpy(), k.max() + exclude_self
        )
        query_codes = (
            pc.index_in(queries["query_id"], ids.dictionary).fill_null(-1).to_numpy()
        )
        for rows, columns in _iter_candidate_pairs(
            query_vectors, k + exclude_self, radii, points, codes
        ):
            if exclude_self:
                not_self = codes[columns] != query_codes[rows]
                rows, columns = rows[not_self], columns[not_self]
            distances = np.sqrt(
                np.square(query_vectors[rows] - points[columns]).sum(axis=1)
            )
            results.append(_top_k_per_query(rows, codes[columns], distances, k))
    rows, codes, distances = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "rank": _positions_within_groups(rows).astype(np.int32) + 1,
            "target_id": ids.dictionary.take(codes),
            "norm": distances,
        }
    )


def _limit_duplicate_points(
    points: np.ndarray, codes: np.ndarray, max_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``max_ids`` ids per distinct point, since later ids always lose the tie."""
    group_ids = np.unique(points, axis=0, return_inverse=True)[1].ravel()
    unique_indices = np.unique(group_ids * len(codes) + codes, return_index=True)[1]
    selected = np.sort(
        unique_indices[_positions_within_groups(group_ids[unique_indices]) < max_ids]
    )
    return points[selected], codes[selected]


def _iter_candidate_pairs(
    queries: np.ndarray,
    k: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    codes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and point indices of all top-k candidates, one block at a time."""
    centroid = points.mean(axis=0)
    queries = queries - centroid
    points = points - centroid
    query_sq_norms = np.square(queries).sum(axis=1)
    point_sq_norms = np.square(points).sum(axis=1)
    # left @ right is the squared distance minus the query's squared norm.
    left = np.column_stack([queries, np.ones(len(queries))])
    right = np.vstack([-2 * points.T, point_sq_norms])
    tolerances = DOT_PRODUCT_TOLERANCE * (query_sq_norms + point_sq_norms.max())
    thresholds = np.square(radii) - query_sq_norms + tolerances
    id_starts = np.flatnonzero(np.diff(codes, prepend=-1))
    block_size = max(1, BLOCK_PAIRS // len(points))
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        scores = left[block] @ right
        threshold = thresholds[block]
        max_k = k[block].max()
        if max_k < len(id_starts) and np.isinf(threshold).any():
            has_duplicate_ids = len(id_starts) < len(codes)
            id_scores = (
                np.minimum.reduceat(scores, id_starts, axis=1)
                if has_duplicate_ids
                else scores
            )
            kth_score = np.partition(id_scores, max_k - 1, axis=1)[:, max_k - 1]
            threshold = np.minimum(threshold, kth_score + tolerances[block])
        rows, columns = np.divmod(
            np.flatnonzero(scores <= threshold[:, None]), len(points)
        )
        yield start + rows, columns


def _top_k_per_query(
    rows: np.ndarray, codes: np.ndarray, distances: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each query's target ids by minimum distance, then keep the ``k`` nearest."""
    order = np.lexsort((distances, codes, rows))
    rows = rows[order]
    codes = codes[order]
    distances = distances[order]
    is_first = (np.diff(rows, prepend=-1) != 0) | (np.diff(codes, prepend=-1) != 0)
    rows = rows[is_first]
    codes = codes[is_first]
    distances = distances[is_first]
    top_k = np.lexsort((distances, rows))[_positions_within_groups(rows) < k[rows]]
    return rows[top_k], codes[top_k], distances[top_k]


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)

"""Matrix kernels for compute-bound jobs, applied to one Arrow batch at a time."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are computed in tiles that fit in the CPU cache.
TILE_QUERIES = 1024
TILE_ITEMS = 256
NO_PAIRS = np.zeros((2, 0), int)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length numeric lists to a matrix, one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def hinge_sums(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each linear classifier's summed gradient, hinge loss and row count on the last axis.

    ``weights`` is indexed by trial and class, with the intercept as the last coefficient. The
    classifiers are one-vs-rest: a row is positive for its class in ``labels``, otherwise negative.
    """
    n_trials, n_classes, width = weights.shape
    flat_weights = weights.reshape(-1, width)
    class_ids = np.tile(np.arange(n_classes), n_trials)
    sums = np.zeros((len(flat_weights), width + 1))
    for start in range(0, len(features), TILE_QUERIES):
        rows = np.insert(features[start : start + TILE_QUERIES], width - 1, 1, axis=1)
        signs = np.where(
            labels[start : start + TILE_QUERIES, None] == class_ids, 1.0, -1.0
        )
        losses = np.maximum(1 - signs * (rows @ flat_weights.T), 0)
        sums += np.column_stack([-(signs * (losses > 0)).T @ rows, losses.sum(axis=0)])
    return np.insert(sums, width + 1, len(features), axis=1).reshape(
        n_trials, n_classes, -1
    )


class Moments(NamedTuple):
    """Row count, per-column min, max and mean, and centred cross products of a matrix."""

    rows: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    products: np.ndarray


def compute_moments(matrix: np.ndarray) -> Moments:
    """Compute the moments of a matrix with at least one row."""
    mean = matrix.mean(axis=0)
    centred = matrix - mean
    return Moments(
        len(matrix), matrix.min(axis=0), matrix.max(axis=0), mean, centred.T @ centred
    )


def merge_moments(a: Moments, b: Moments) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n_rows = a.rows + b.rows
    delta = b.mean - a.mean
    return Moments(
        n_rows,
        np.minimum(a.low, b.low),
        np.maximum(a.high, b.high),
        a.mean + delta * (b.rows / n_rows),
        a.products + b.products + np.outer(delta, delta) * (a.rows * b.rows / n_rows),
    )


def pack_moments(moments: Moments) -> pa.Table:
    """Serialize moments to a one-row table ``(rows, figures)``."""
    return pa.table(
        {"rows": [moments.rows], "figures": [np.vstack(moments[1:]).ravel()]}
    )


def unpack_moments(table: pa.Table, width: int) -> list[Moments]:
    """Deserialize each row of a non-empty table produced by ``pack_moments``."""
    blocks = to_matrix(table["figures"]).reshape(len(table), -1, width)
    return [
        Moments(n_rows, *block[:3], block[3:])
        for n_rows, block in zip(table["rows"].to_pylist(), blocks, strict=True)
    ]


def top_k_dot_products(
    queries: np.ndarray, items: np.ndarray, k: int, excluded: np.ndarray = NO_PAIRS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each query's top ``k`` items, highest first.

    ``items`` must be sorted by descending norm. A dot product is bounded by the product of the two
    norms, so a query stops early once no remaining item can beat its k-th score (Teflioudi, Gemulla
    and Mykytiuk, 2015).

    Each column of ``excluded`` is a (query, item) index pair that is scored as negative infinity.
    """
    k = min(k, len(items))
    query_norms = np.linalg.norm(queries, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    indices = np.zeros((len(queries), k), dtype=np.int64)
    tile_keys = excluded[0] // TILE_QUERIES * len(items) + excluded[1]
    excluded = excluded[:, np.argsort(tile_keys)]
    tile_keys = np.sort(tile_keys)
    for query_start in range(0, len(queries), TILE_QUERIES):
        active = np.arange(query_start, min(query_start + TILE_QUERIES, len(queries)))
        for item_start in range(0, len(items), TILE_ITEMS):
            upper_bounds = query_norms[active] * np.linalg.norm(items[item_start])
            active = active[upper_bounds > scores[active, 0]]
            if not len(active):
                break
            tile = queries[active] @ items[item_start : item_start + TILE_ITEMS].T
            min_key = query_start // TILE_QUERIES * len(items) + item_start
            masked = excluded[
                :, slice(*tile_keys.searchsorted([min_key, min_key + tile.shape[1]]))
            ]
            masked = masked[:, np.isin(masked[0], active)]
            tile[active.searchsorted(masked[0]), masked[1] - item_start] = -np.inf
            improves = tile.max(axis=1) > scores[active, 0]
            rows = active[improves]
            candidates = np.hstack([scores[rows], tile[improves]])
            # argpartition leaves the lowest of the top-k scores in the first column.
            top_k = np.argpartition(candidates, -k, axis=1)[:, -k:]
            previous_indices = np.take_along_axis(
                indices[rows], np.minimum(top_k, k - 1), axis=1
            )
            indices[rows] = np.where(
                top_k < k, previous_indices, item_start + top_k - k
            )
            scores[rows] = np.take_along_axis(candidates, top_k, axis=1)
    order = np.lexsort((indices, -scores), axis=1)
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )


def rank_songs(users: pa.Table | pa.RecordBatch, songs: pa.Table, k: int) -> pa.Table:
    """Return ``(user_id, rank, song_id, score)`` for each user's top ``k`` songs not in ``heard``.

    ``songs`` must be sorted by descending factor norm.
    """
    heard = pc.index_in(pc.list_flatten(users["heard"]), songs["id"])
    excluded = np.array([pc.list_parent_indices(users["heard"]), heard], int)
    indices, scores = top_k_dot_products(
        to_matrix(users["factors"]), to_matrix(songs["factors"]), k, excluded
    )
    user_rows, ranks = valid = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "user_id": users["id"].take(user_rows),
            "rank": ranks.astype(np.int32) + 1,
            "song_id": songs["id"].take(indices[valid]),
            "score": scores[valid],
        }
    )

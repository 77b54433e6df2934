"""Euclidean k-means for many sets of centres at once, on standardized coordinates.

Choosing the number of segments takes 80 fits. MLlib would scan the customers separately for every
iteration of every fit, and does not accept initial centres. Here each pass over the cached points
advances all unfinished fits, and returns only a count and a few sums per centre.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import SEED
from tillsight.models.passes import (
    add_by_key,
    as_list_array,
    as_matrix,
    choose_num_partitions,
    reduce_batches,
    squared_distances,
    uniform_draws,
)

NUM_INITS = 10
MAX_ITERATIONS = 300
# A fit has converged once the sum of its squared centre shifts is at most this.
TOLERANCE = 1e-4
# Outliers can compress all other points to a scale below TOLERANCE, so when fitting from scratch the shift
# must also be at most this fraction of the points' mean squared distance to their centres.
_RELATIVE_TOLERANCE = 1e-3

# Number of candidates sampled for each new centre in greedy k-means++.
_NUM_SEED_CANDIDATES = 4
# Well above the rounding error of |x|^2 - 2 x.c + |c|^2, relative to the two squared norms.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Final centres, with each cluster's size and inertia (sum of squared distances)."""

    centers: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    rounds: int

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())


@dataclass(frozen=True)
class _CachedPoints:
    """Cached rows of ``coordinates`` and, for initialization, a random ``key``."""

    frame: DataFrame
    partitions: int
    coordinates: Sequence[str]


def fit_kmeans(
    points: DataFrame,
    coordinates: Sequence[str],
    k_values: Sequence[int],
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the lowest-inertia fit of ``starts`` k-means++ initializations per k. Rows need a ``customer_id``.

    With at most k distinct points, each becomes a centre. Empty input returns no fits.
    Every initialization runs on all points, and fits with fewer empty clusters win regardless of inertia.
    """
    num_rows = points.count()
    if not num_rows:
        return {}
    keyed_df = points.select(
        *coordinates, F.xxhash64(F.lit(seed), "customer_id").alias("key")
    )
    with _cache_points(
        keyed_df, coordinates, num_rows, len(k_values) * starts
    ) as cached:
        center_sets = _init_kmeans_plus_plus(cached, max(k_values), starts)
        fits = _iterate_until_converged(
            cached,
            [centers[:k] for k in k_values for centers in center_sets],
            _has_converged,
        )
    best_fits = (
        min(
            fits[offset : offset + starts],
            key=lambda fit: (np.count_nonzero(fit.sizes == 0), fit.inertia),
        )
        for offset in range(0, len(fits), starts)
    )
    return {k: _sort_centers(fit) for k, fit in zip(k_values, best_fits)}


def run_lloyd(
    points: DataFrame,
    coordinates: Sequence[str],
    center_sets: Sequence[np.ndarray],
    max_iter: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of centres. Ties go to the lowest index; empty clusters keep their centre."""
    with _cache_points(
        points.select(*coordinates), coordinates, points.count(), len(center_sets)
    ) as cached:
        return _iterate_until_converged(
            cached, center_sets, lambda moved, _: moved <= tolerance, max_iter
        )


def squared_distances_to_centers(
    coordinates: Sequence[str], centers: np.ndarray
) -> Column:
    """Return an array column of each row's squared distance to every centre."""

    def build_distance_expr(center: list[float]) -> Column:
        diffs = [
            f"(`{name}` - ({value!r}D))" for name, value in zip(coordinates, center)
        ]
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return F.array(*map(build_distance_expr, centers.tolist()))


def nearest_center_indices(
    coordinates: Sequence[str], center_sets: Sequence[np.ndarray]
) -> Column:
    """Return an array column of each row's nearest centre index per set. Ties go to the lowest index.

    With dozens of centres, NumPy is much faster at this than one very long column expression.
    """

    @F.arrow_udf("array<int>")
    def nearest(*columns: pa.Array) -> pa.Array:
        values = np.stack(columns).T
        indices = [
            squared_distances(centers[:, None], values).argmin(axis=0)
            for centers in center_sets
        ]
        return as_list_array(np.column_stack(indices).astype(np.int32))

    return nearest(*coordinates)


@contextmanager
def _cache_points(
    frame: DataFrame, coordinates: Sequence[str], rows: int, fits: int
) -> Iterator[_CachedPoints]:
    num_partitions = choose_num_partitions(frame.sparkSession, rows, fits)
    cached_df = frame.repartition(num_partitions).persist()
    try:
        yield _CachedPoints(cached_df, num_partitions, coordinates)
    finally:
        cached_df.unpersist()


def _init_kmeans_plus_plus(
    points: _CachedPoints, count: int, starts: int
) -> np.ndarray:
    """Choose ``starts`` sequences of up to ``count`` distinct centres by greedy k-means++, using shared passes."""
    center_sets = _sample_candidates(
        points, np.empty((starts, 0, len(points.coordinates))), 1
    )
    while (
        center_sets.shape[1] < count
        and (
            candidates := _sample_candidates(points, center_sets, _NUM_SEED_CANDIDATES)
        )
        is not None
    ):
        best = candidates[
            np.arange(starts),
            _compute_candidate_inertias(points, center_sets, candidates).argmin(axis=1),
        ]
        center_sets = np.concatenate([center_sets, best[:, None]], axis=1)
    return center_sets


def _sample_candidates(
    points: _CachedPoints, center_sets: np.ndarray, count: int
) -> np.ndarray | None:
    """Sample ``count`` points per set, weighted by squared distance to its nearest centre; ``None`` if all are centres.

    Each point is scored by its weight over an exponential variate, so tasks can sample independently and Spark
    can merge by maximum score. The first set uses farthest-point selection instead, which suits isolated outliers.
    """
    coordinates = points.coordinates
    num_inits, num_centers, _ = center_sets.shape

    def sample_batch(batch: pa.RecordBatch) -> list[tuple]:
        values = as_matrix(batch, coordinates)
        keys = batch["key"].to_numpy()
        samples = []
        for init_idx, centers in enumerate(center_sets):
            weights = (
                squared_distances(centers[:, None], values).min(axis=0)
                if num_centers
                else 1.0
            )
            for _ in range(count):
                exp_variates = -np.log(
                    uniform_draws(keys, num_centers * num_inits * count + len(samples))
                )
                scores = (
                    weights if num_centers and init_idx == 0 else weights / exp_variates
                )
                samples.append(
                    (scores.max(), max(values[scores == scores.max()].tolist()))
                )
        return samples

    samples = reduce_batches(
        points.frame, points.partitions, sample_batch, lambda a, b: list(map(max, a, b))
    )
    return (
        np.array([point for _, point in samples]).reshape(num_inits, count, -1)
        if samples[0][0] > 0
        else None
    )


def _compute_candidate_inertias(
    points: _CachedPoints, center_sets: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the inertia of each set of centres after adding each of its candidates."""
    coordinates = points.coordinates

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        values = as_matrix(batch, coordinates)
        min_distances = squared_distances(center_sets[:, :, None], values).min(
            axis=1, keepdims=True
        )
        return np.minimum(
            squared_distances(candidates[:, :, None], values), min_distances
        ).sum(axis=2)

    return reduce_batches(points.frame, points.partitions, summarize, np.add)


def _has_converged(moved: float, spread: float) -> bool:
    return moved <= min(TOLERANCE, _RELATIVE_TOLERANCE * spread)


def _iterate_until_converged(
    points: _CachedPoints,
    center_sets: Sequence[np.ndarray],
    has_converged: Callable[[float, float], bool],
    max_iter: int = MAX_ITERATIONS,
) -> list[Clustering]:
    active = dict(enumerate(center_sets))
    final_iterations: dict[int, int] = {}
    results = {}
    iteration = 0
    while active:
        iteration += 1
        for fit, totals in _member_totals(points, active).items():
            centers = active.pop(fit)
            sizes = totals[:, 0]
            inertias = totals[:, 1]
            offsets = totals[:, 2:]
            if fit in final_iterations:
                results[fit] = Clustering(
                    centers, sizes.astype(np.int64), inertias, final_iterations[fit]
                )
                continue
            shifts = offsets / np.maximum(sizes, 1)[:, None]
            active[fit] = centers + shifts
            if (
                has_converged(
                    np.square(shifts).sum(), inertias.sum() / max(sizes.sum(), 1)
                )
                or iteration >= max_iter
            ):
                final_iterations[fit] = iteration
    return [results[fit] for fit in range(len(center_sets))]


def _member_totals(
    points: _CachedPoints, center_sets: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return each cluster's point count, sum of squared distances, and sum of offsets from its centre."""
    coordinates = points.coordinates

    def summarize(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        values = as_matrix(batch, coordinates)
        terms = np.vstack(
            [np.ones(len(values)), np.square(values).sum(axis=1), values.T]
        )
        return {
            fit: _totals_by_center(terms, centers)
            for fit, centers in center_sets.items()
        }

    zero_totals = {
        fit: np.zeros((len(centers), 2 + len(coordinates)))
        for fit, centers in center_sets.items()
    }
    return (
        reduce_batches(points.frame, points.partitions, summarize, add_by_key)
        or zero_totals
    )


def _totals_by_center(terms: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute :func:`_member_totals` for points given as columns of (1, squared norm, coordinates).

    A matrix product approximates the distances. Near-ties that rounding could affect are recomputed directly.
    """
    norms_sq = terms[1]
    values = terms[2:]
    center_norms_sq = np.square(centers).sum(axis=1)
    approx_distances = (
        np.column_stack([center_norms_sq, np.ones(len(centers)), -2 * centers]) @ terms
    )
    is_nearest = approx_distances <= approx_distances.min(axis=0) + _ROUNDING_MARGIN * (
        norms_sq + center_norms_sq.max()
    )
    if np.count_nonzero(is_nearest) > len(norms_sq):
        ambiguous = np.flatnonzero(is_nearest.sum(axis=0) > 1)
        nearest = squared_distances(centers[:, None], values.T[ambiguous]).argmin(
            axis=0
        )
        is_nearest[:, ambiguous] = np.arange(len(centers))[:, None] == nearest
    assignments = is_nearest.astype(float)
    point_stats = terms.copy()
    point_stats[2:] -= centers.T @ assignments
    np.einsum("ij,ij->j", point_stats[2:], point_stats[2:], out=point_stats[1])
    return assignments @ point_stats.T


def _sort_centers(fit: Clustering) -> Clustering:
    """Sort the centres so that equivalent fits from different initializations get the same cluster labels."""
    order = np.lexsort(fit.centers.round(9).T[::-1])
    return Clustering(
        fit.centers[order], fit.sizes[order], fit.inertias[order], fit.rounds
    )

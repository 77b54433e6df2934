"""Approximate mean Euclidean silhouette over all points, with a guaranteed error bound.

The exact score needs all pairwise distances. Instead, each cluster is summarized by grid cells
with a count, a mean m and a variance v. The mean distance from a point x to a cell's members is
between |x - m| and sqrt(|x - m|^2 + v) (Jensen's inequality), which bounds every point's silhouette.
Each point is compared with fine cells nearby and coarser cells further away, so the cell count is
bounded by the grid rather than the data size. MLlib's evaluator is unsuitable: it uses squared distances.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.models.passes import as_matrix, squared_distances
from tillsight.operators.joins import broadcast_if_small
from tillsight.session import checkpoint

_CLUSTER_KEY = ["clustering", "segment"]
_INITIAL_GRID_STEP = 0.2
_MAX_REFINEMENTS = 10
# Each coarser level merges pairs of adjacent cells along every axis.
_COARSER_LEVELS = 4
_BLOCK_POINTS = 100_000
_NEIGHBOURHOOD_POINTS = 128
# Small enough for a batch's distances to a neighbourhood to fit in the CPU cache.
_CELL_BATCH_SIZE = 256


class _GridLevel(NamedTuple):
    """One level of a clustering's grid. ``parents`` holds row indices into the next coarser level."""

    clusters: np.ndarray
    members: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    parents: np.ndarray


def compute_silhouettes(
    points: DataFrame,
    coordinates: Sequence[str],
    tolerance: float = 0.01,
    max_refinements: int = _MAX_REFINEMENTS,
) -> DataFrame:
    """Compute ``customers``, the mean ``silhouette`` and its ``max_error`` per ``clustering`` and ``segment``.

    ``points`` has one row per customer and clustering. A singleton cluster scores 0, and a clustering with
    one segment has a null silhouette. A clustering's grid step is halved until its errors are within
    ``tolerance``. Raises ``ArithmeticError`` if that takes more than ``max_refinements``.
    """
    typed = points.select(
        *[F.col(name).cast("int") for name in _CLUSTER_KEY], *coordinates
    )
    weighted_points = checkpoint(
        typed.groupBy(*typed.columns).agg(F.count("*").alias("members"))
    )
    normalized = _normalize_by_cluster(weighted_points, coordinates)
    num_distinct = weighted_points.count()
    num_blocks = max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_distinct / _BLOCK_POINTS),
    )
    converged, is_pending = [], F.lit(True)
    for refinement in range(max_refinements + 1):
        step = _INITIAL_GRID_STEP / 2**refinement
        cells = _build_grid_cells(normalized.where(is_pending), coordinates, step)
        result = checkpoint(
            _compute_bounds_by_block(
                weighted_points.where(is_pending), cells, coordinates, step, num_blocks
            )
        )
        pending_ids = (
            result.where(F.col("max_error") > tolerance)
            .agg(F.sort_array(F.collect_set("clustering")))
            .first()[0]
        )
        is_pending = F.col("clustering").isin(pending_ids)
        converged.append(result.where(~is_pending))
        if not pending_ids:
            return reduce(DataFrame.union, converged)
    raise ArithmeticError(
        f"The silhouettes of the clusterings {pending_ids} cannot be proven to within {tolerance}"
    )


def _normalize_by_cluster(points: DataFrame, coordinates: Sequence[str]) -> DataFrame:
    """Add ``_unit_<coordinate>``: the offset from the cluster centroid, divided by the mean distance to it."""
    means = points.groupBy(*_CLUSTER_KEY).agg(
        *[F.avg(name).alias(f"_mean_{name}") for name in coordinates]
    )
    offsets = {name: F.col(name) - F.col(f"_mean_{name}") for name in coordinates}
    radius = F.avg(F.sqrt(sum(offset * offset for offset in offsets.values()))).alias(
        "_radius"
    )
    cluster_stats = (
        points.join(broadcast_if_small(means), _CLUSTER_KEY)
        .groupBy(*means.columns)
        .agg(radius)
    )
    unit_coords = {
        f"_unit_{name}": F.coalesce(F.try_divide(offset, "_radius"), F.lit(0.0))
        for name, offset in offsets.items()
    }
    return points.join(broadcast_if_small(cluster_stats), _CLUSTER_KEY).withColumns(
        unit_coords
    )


def _build_grid_cells(
    normalized: DataFrame, coordinates: Sequence[str], step: float
) -> DataFrame:
    """Aggregate points into grid cells. Cells widen away from the centroid, so outliers add few of them."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("members")) / F.sum("members")

    unit_coords = [F.col(f"_unit_{name}") for name in coordinates]
    cell_key = [
        F.floor(F.asinh(coord) / step).alias(f"_cell_{name}")
        for name, coord in zip(coordinates, unit_coords)
    ]
    # Clamping the mean and variance to the cell's range makes them exact when all its points are identical.
    means = [
        F.least(F.greatest(weighted_mean(F.col(name)), F.min(name)), F.max(name)).alias(
            name
        )
        for name in coordinates
    ]
    axis_variances = [
        F.least(
            F.abs(weighted_mean(x * x) - weighted_mean(x) ** 2),
            (F.max(x) - F.min(x)) ** 2,
        )
        for x in unit_coords
    ]
    variance = (sum(axis_variances) * F.max("_radius") ** 2).alias("variance")
    return normalized.groupBy(*_CLUSTER_KEY, *cell_key).agg(
        F.sum("members").alias("members"), variance, *means
    )


def _compute_bounds_by_block(
    points: DataFrame,
    cells: DataFrame,
    coordinates: Sequence[str],
    step: float,
    num_blocks: int,
) -> DataFrame:
    """Bound the silhouettes by hash-partitioning points into blocks and cogrouping each with its clustering's cells."""

    def compute_block_bounds(block: pa.Table, grid: pa.Table) -> pa.Table:
        bounds = np.full((2, block.num_rows), np.nan)
        clusters = np.unique(grid["segment"].to_numpy())
        if block.num_rows and len(clusters) > 1:
            vectors = as_matrix(block, coordinates)
            levels = _build_grid_levels(grid, coordinates)
            labels = np.searchsorted(clusters, block["segment"].to_numpy())
            for indices in _split_into_neighbourhoods(vectors, np.arange(len(vectors))):
                bounds[:, indices] = _silhouette_bounds(
                    vectors[indices],
                    labels[indices],
                    _select_covering_cells(vectors[indices], levels, step),
                )
        low, high = (
            pa.array(bound * block["members"].to_numpy(), from_pandas=True)
            for bound in bounds
        )
        return (
            block.select([*_CLUSTER_KEY, "members"])
            .append_column("low", low)
            .append_column("high", high)
        )

    bucketed_points = points.withColumn(
        "block", F.pmod(F.hash(*coordinates), F.lit(num_blocks))
    )
    replicated_cells = cells.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # Both sides share lineage, so the cogroup needs the fresh attribute ids that toDF assigns.
    sides = [
        side.toDF(*side.columns).repartitionById(num_blocks, "block")
        for side in (bucketed_points, replicated_cells)
    ]
    left, right = (side.groupBy("block", "clustering") for side in sides)
    cluster_size = F.sum("members")
    return (
        left.cogroup(right)
        .applyInArrow(
            compute_block_bounds,
            "clustering int, segment int, members bigint, low double, high double",
        )
        .groupBy(*_CLUSTER_KEY)
        .agg(
            cluster_size.alias("customers"),
            ((F.sum("high") + F.sum("low")) / (2 * cluster_size)).alias("silhouette"),
            ((F.sum("high") - F.sum("low")) / (2 * cluster_size)).alias("max_error"),
        )
    )


def _build_grid_levels(grid: pa.Table, coordinates: Sequence[str]) -> list[_GridLevel]:
    """Merge the grid into progressively larger cells and return the levels, coarsest first."""
    clusters = np.unique(grid["segment"].to_numpy(), return_inverse=True)[1]
    cell_coords = as_matrix(grid, [f"_cell_{name}" for name in coordinates])
    counts, means, variances = (
        grid["members"].to_numpy(),
        as_matrix(grid, coordinates),
        grid["variance"].to_numpy(),
    )
    levels = []
    for _ in range(_COARSER_LEVELS + 1):
        parent_keys, parents = np.unique(
            np.column_stack([clusters, cell_coords // 2]), axis=0, return_inverse=True
        )
        levels.insert(0, _GridLevel(clusters, counts, means, variances, parents))
        clusters = parent_keys[:, 0]
        cell_coords = parent_keys[:, 1:]
        parent_counts = np.bincount(parents, counts)
        weights = counts / parent_counts[parents]
        parent_means = np.column_stack(
            [np.bincount(parents, weights * axis) for axis in means.T]
        )
        variances = np.bincount(
            parents,
            weights * (variances + squared_distances(means, parent_means[parents])),
        )
        counts, means = parent_counts, parent_means
    return levels


def _split_into_neighbourhoods(
    vectors: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` along the widest axis into groups of at most ``_NEIGHBOURHOOD_POINTS``."""
    if len(indices) <= _NEIGHBOURHOOD_POINTS:
        yield indices
        return
    axis_values = vectors[indices, np.ptp(vectors[indices], axis=0).argmax()]
    for half in np.array_split(indices[np.argsort(axis_values)], 2):
        yield from _split_into_neighbourhoods(vectors, half)


def _select_covering_cells(
    vectors: np.ndarray, levels: Sequence[_GridLevel], step: float
) -> _GridLevel:
    """Cover each point once with the coarsest cells that are small for their distance to the bounding box of ``vectors``."""
    selected = []
    is_expanded = None
    box_min = vectors.min(axis=0)
    box_max = vectors.max(axis=0)
    for level in levels:
        candidates = (
            np.arange(len(level.members))
            if is_expanded is None
            else np.flatnonzero(is_expanded[level.parents])
        )
        is_expanded = np.zeros(len(level.members), bool)
        if level is not levels[-1]:
            means = level.means.take(candidates, axis=0)
            sq_distances = squared_distances(means, means.clip(box_min, box_max))
            is_expanded[candidates] = (
                level.variances[candidates] > (step / 2) ** 2 * sq_distances
            )
        accepted = candidates[~is_expanded[candidates]]
        selected.append([field.take(accepted, axis=0) for field in level])
    return _GridLevel(*map(np.concatenate, zip(*selected)))


def _squared_distances_from(means: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute squared distances from ``means`` to tightly grouped ``vectors`` as one matrix product centred on ``vectors[0]``."""
    mean_offsets = means - vectors[0]
    point_offsets = vectors - vectors[0]
    sq_norms = np.square(point_offsets).sum(axis=1)
    left = np.column_stack(
        [np.square(mean_offsets).sum(axis=1), np.ones(len(mean_offsets)), mean_offsets]
    )
    sq_distances = left @ np.vstack(
        [np.ones(len(point_offsets)), sq_norms, -2 * point_offsets.T]
    )
    # Recompute distances that are tiny relative to the neighbourhood, such as 0: the product loses their precision.
    cell_indices, point_indices = np.divmod(
        np.flatnonzero(sq_distances < 1e-4 * sq_norms.max()), len(vectors)
    )
    sq_distances[cell_indices, point_indices] = squared_distances(
        means[cell_indices], vectors[point_indices]
    )
    return sq_distances


def _silhouette_bounds(
    vectors: np.ndarray, labels: np.ndarray, cells: _GridLevel
) -> np.ndarray:
    """Return lower and upper bounds on each point's silhouette, given its cluster index in ``labels``."""
    sizes = np.bincount(cells.clusters, cells.members)
    weights = (cells.clusters[:, None] == np.arange(len(sizes))) * cells.members[
        :, None
    ].astype(float)
    lower_totals, upper_totals = np.zeros((2, len(vectors), len(sizes)))
    for start in range(0, len(weights), _CELL_BATCH_SIZE):
        batch = slice(start, start + _CELL_BATCH_SIZE)
        sq_distances = _squared_distances_from(cells.means[batch], vectors)
        lower_totals += np.sqrt(sq_distances).T @ weights[batch]
        sq_distances += cells.variances[batch, None]
        upper_totals += np.sqrt(sq_distances, out=sq_distances).T @ weights[batch]
    is_own_cluster = labels[:, None] == np.arange(len(sizes))
    num_peers = sizes[labels] - 1

    def compute_scores(
        intra_totals: np.ndarray, inter_totals: np.ndarray
    ) -> np.ndarray:
        intra_distance = intra_totals[is_own_cluster] / np.maximum(num_peers, 1)
        inter_distance = np.where(is_own_cluster, np.inf, inter_totals / sizes).min(
            axis=1
        )
        denominator = np.maximum(intra_distance, inter_distance)
        return np.divide(
            inter_distance - intra_distance,
            denominator,
            out=np.zeros(len(vectors)),
            where=(num_peers > 0) & (denominator > 0),
        )

    return np.stack(
        [
            compute_scores(upper_totals, lower_totals),
            compute_scores(lower_totals, upper_totals),
        ]
    )

"""Balanced k-d tree that partitions feature space into boxes, both across tasks and within a task."""

import math
from dataclasses import dataclass

import numpy as np

from tillsight.models.passes import squared_distances

_TILE_ROWS = 64
_QUERY_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class Splits:
    """A complete k-d tree in heap order. Ties are broken by row key, so duplicate points are distributed evenly."""

    axes: np.ndarray
    cuts: np.ndarray
    keys: np.ndarray

    @classmethod
    def at_medians(cls, points: np.ndarray, keys: np.ndarray, depth: int) -> "Splits":
        """Build a tree of the given ``depth`` by splitting each node's points at the median of their widest axis."""
        axes, pivots = [0], [0]
        groups = [np.arange(len(points))]
        for _ in range(depth):
            children = []
            for rows in groups:
                low, high = np.quantile(points[rows], [0.1, 0.9], axis=0)
                axis = np.argmax(high - low)
                lower, upper = np.array_split(
                    rows[np.lexsort((keys[rows], points[rows, axis]))], 2
                )
                axes.append(axis)
                pivots.append(lower[-1])
                children += [lower, upper]
            groups = children
        return cls(np.array(axes), points[pivots, axes], keys[pivots])

    @property
    def boxes(self) -> int:
        return len(self.axes)

    def box_of(self, points: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the index of the box that contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int32)
        for _ in range(self.boxes.bit_length() - 1):
            value = points[rows, self.axes[node]]
            threshold = self.cuts[node]
            node = 2 * node + (
                (value > threshold) | ((value == threshold) & (keys > self.keys[node]))
            )
        return node - self.boxes


def find_boxes_within_radius(
    box_min: np.ndarray, box_max: np.ndarray, points: np.ndarray, radius_sq: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, box) index pairs where the squared distance to the bounding box is below ``radius_sq``."""
    if len(box_min) == 1:
        point_idx = np.arange(len(points))
        box_idx = np.zeros(len(points), np.int32)
    else:
        parent_bounds = np.minimum(box_min[::2], box_min[1::2]), np.maximum(
            box_max[::2], box_max[1::2]
        )
        point_idx, parent_idx = find_boxes_within_radius(
            *parent_bounds, points, radius_sq
        )
        point_idx = np.concatenate([point_idx, point_idx])
        box_idx = np.concatenate([2 * parent_idx, 2 * parent_idx + 1])
    values = points[point_idx]
    in_radius = (
        squared_distances(values, values.clip(box_min[box_idx], box_max[box_idx]))
        < radius_sq[point_idx]
    )
    return point_idx[in_radius], box_idx[in_radius]


def nearest(
    points: np.ndarray, queries: np.ndarray, radius_sq: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest points, nearest first.

    If fewer than ``k`` points are strictly within a query's ``radius_sq``, its indices are padded with -1
    and its distances with that squared radius.
    """
    depth = int(math.log2(max(1, len(points) // _TILE_ROWS)))
    keys = np.arange(len(points))
    splits = Splits.at_medians(points, keys, depth)
    tiles = [members for _, members in _group_values(splits.box_of(points, keys), keys)]
    tile_min = np.array([points[members].min(axis=0) for members in tiles])
    tile_max = np.array([points[members].max(axis=0) for members in tiles])

    indices = np.full((len(queries), k), -1)
    distances = np.repeat(radius_sq[:, None], k, axis=1)

    def update_neighbours(query_indices: np.ndarray, tile_indices: np.ndarray) -> None:
        for tile_idx, rows in _group_values(tile_indices, query_indices):
            members = tiles[tile_idx]
            all_distances = np.hstack(
                [
                    distances[rows],
                    squared_distances(queries[rows, None], points[members]),
                ]
            )
            all_indices = np.hstack(
                [indices[rows], np.broadcast_to(members, (len(rows), len(members)))]
            )
            top_k = np.argsort(all_distances, axis=1, kind="stable")[:, :k]
            distances[rows] = np.take_along_axis(all_distances, top_k, axis=1)
            indices[rows] = np.take_along_axis(all_indices, top_k, axis=1)

    query_tiles = splits.box_of(queries, np.arange(len(queries)))
    for rows in np.array_split(
        np.argsort(query_tiles, kind="stable"),
        math.ceil(len(queries) / _QUERY_BATCH_SIZE),
    ):
        update_neighbours(rows, query_tiles[rows])
        query_idx, tile_idx = find_boxes_within_radius(
            tile_min, tile_max, queries[rows], distances[rows, -1]
        )
        is_other_tile = tile_idx != query_tiles[rows][query_idx]
        update_neighbours(rows[query_idx[is_other_tile]], tile_idx[is_other_tile])
    return indices, distances


def _group_values(
    groups: np.ndarray, values: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    group_ids, starts = np.unique(groups[order], return_index=True)
    return list(zip(group_ids, np.split(values[order], starts[1:])))

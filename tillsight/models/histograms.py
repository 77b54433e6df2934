"""Distributed side of gradient boosting: cache binned training rows and compute their gradient histograms."""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.models.passes import is_sampled, reduce_batches, unsampled_indices
from tillsight.models.trees import Node, Tree, add_trees, leaves_of, logistic, shape_of
from tillsight.session import checkpoint, with_settings

BINS = 64
# Derivatives and leaf values are quantized to multiples of this, so sums do not depend on summation order.
UNIT = 2.0**-30

_PASSES_PER_UPDATE = 8
_UPDATES_PER_CHECKPOINT = 6
# About 40 MB of histograms for nine features. Models over this limit are deferred to a later pass.
_LEAVES_PER_PASS = 2_048
_BLOCK_ROWS = 50_000
_BATCH_RECORDS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Features are bundled as long as their bins have at most this many combinations.
_BUNDLE_BINS = BINS * BINS
# Larger trees rarely repeat, so their shapes are not cached.
_MAX_SHAPE_NODES = 15
# Lookahead stats with more counts than this defer their trailing draws to a later pass.
_MAX_LOOKAHEAD_COUNTS = 2**15

# A model is identified by (row subset index, hyperparameter set index).
Fit = tuple[int, int]
# Lookahead stats are passed between tasks as plain tuples, which a worker can unpickle without this package.
_StatsByFit = dict[Fit, np.ndarray | tuple]


class GrowingTree(NamedTuple):
    """An unfinished tree. ``draw_no`` seeds its row sample; ``open_leaves`` maps leaves to candidate split features."""

    draw_no: int
    nodes: Tree
    open_leaves: dict[int, list[int]]


class Lookahead(NamedTuple):
    """Sample draws for upcoming trees that are expected to split only on ``border``, a finished tree's root."""

    border: Node
    draw_nos: list[int]


class LookaheadStats(NamedTuple):
    """Row counts for a :class:`Lookahead`, truncated to the leading draws that fit the size limit.

    A group key is four times its rows' log-odds in multiples of ``UNIT``, plus 2 if they are above the split
    threshold, plus their class. ``drawn`` counts sampled rows by draw and group, and ``at_border`` counts
    each draw's rows in the last bin before the split.
    """

    groups: np.ndarray
    drawn: np.ndarray
    at_border: np.ndarray


class HistogramRequest(NamedTuple):
    """Task inputs for computing one model's histograms or, if ``lookahead`` is set, its lookahead stats."""

    churner_weight: float
    subsample: float
    base: float
    finished: Sequence[Tree]
    growing: GrowingTree
    lookahead: Lookahead | None


def log_loss_derivatives(
    log_odds: np.ndarray, churn: np.ndarray, churner_weight: float
) -> np.ndarray:
    """Return the gradient and Hessian of each row's weighted log loss."""
    probability = logistic(log_odds)
    weight = (1 + (churner_weight - 1.0) * churn) / UNIT
    gradient = weight * (probability - churn)
    hessian = weight * probability * (1 - probability)
    return np.stack([np.rint(gradient), np.ceil(hessian)]) * UNIT


def compute_class_counts_and_bin_edges(
    train_df: DataFrame, features: Sequence[str], num_subsets: int
) -> tuple[np.ndarray, list]:
    """Return the row count per class and the bin edges per feature for each ``subset`` of ``train_df``.

    Edges are midpoints between the quantiles of both classes, including their min and max, so a class
    boundary is always a candidate split.
    """
    percentiles = tuple(np.linspace(0, 1, BINS // 2).tolist())
    quantiles_col = F.array(
        *[
            F.expr(f"percentile_approx(`{name}`, array{percentiles}, 1000)")
            for name in features
        ]
    )
    class_counts = np.zeros((num_subsets, 2), np.int64)
    quantiles = np.zeros((num_subsets, len(features), 2, len(percentiles)))
    for subset, label, count, values in (
        train_df.groupBy("subset", "churn").agg(F.count("*"), quantiles_col).collect()
    ):
        class_counts[subset, label], quantiles[subset, :, label] = count, values
    distinct = [[np.unique(feature) for feature in subset] for subset in quantiles]
    return class_counts, [
        [(values[:-1] + values[1:]) / 2 for values in subset] for subset in distinct
    ]


class BinnedRows:
    """Rows with a ``subset``, a random ``key`` and ``churn``, cached in blocks with each model's log-odds.

    Rewriting the blocks after every tree would cost more than replaying a few recent trees, so they
    are updated every few passes and checkpointed periodically to truncate lineage.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        bin_edges: list,
        num_partitions: int,
    ):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                subsets = batch["subset"].to_numpy()
                for subset in np.unique(subsets).tolist():
                    rows = batch.filter(subsets == subset)
                    bins = [
                        np.searchsorted(edges, rows[name].to_numpy())
                        for name, edges in zip(features, bin_edges[subset])
                    ]
                    codes = (2 * np.array(bins) + rows["churn"].to_numpy()).astype(
                        np.uint8
                    )
                    yield _serialize_block(
                        _RowBlock(subset, codes, rows["key"].to_numpy(), {})
                    )

        partitioned_df = train_df.repartitionByRange(
            num_partitions, "subset", "key"
        ).sortWithinPartitions("subset")
        with with_settings(train_df.sparkSession, {_BATCH_RECORDS: _BLOCK_ROWS}):
            self._blocks = checkpoint(
                partitioned_df.mapInArrow(build_blocks, "block binary")
            ).persist()
        self._partitions = num_partitions
        self._leaf_bytes = np.zeros((len(features), 2, BINS, 2)).nbytes
        self._applied_trees: dict[Fit, int] = {}
        self._passes = 0

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def answers(
        self, requests: Mapping[Fit, HistogramRequest]
    ) -> dict[Fit, np.ndarray | LookaheadStats]:
        """Compute stats in one pass. ``requests`` must cover all unfinished models; some may get no result.

        Histograms hold sums by open leaf, feature, derivative, bin and class.
        """
        # One block per batch overlaps processing with transfer and keeps buffer size independent of partition size.
        with with_settings(self._blocks.sparkSession, {_BATCH_RECORDS: 1}):
            return self._one_pass(requests)

    def _one_pass(
        self, requests: Mapping[Fit, HistogramRequest]
    ) -> dict[Fit, np.ndarray | LookaheadStats]:
        self._passes += 1
        stale_df = (
            self._update(requests) if self._passes % _PASSES_PER_UPDATE == 0 else None
        )
        scheduled, num_leaves = {}, 0
        for fit, request in self._without_applied_trees(requests).items():
            if num_leaves < _LEAVES_PER_PASS:
                scheduled[fit] = request
                num_leaves += len(request.growing.open_leaves)

        def summarize(batch: pa.RecordBatch) -> _StatsByFit:
            return reduce(
                _merge_stats,
                (block.answers(scheduled) for block in _deserialize_blocks(batch)),
            )

        num_lookaheads = sum(
            request.lookahead is not None for request in scheduled.values()
        )
        max_bytes = (
            num_leaves * self._leaf_bytes + num_lookaheads * 16 * _MAX_LOOKAHEAD_COUNTS
        )
        totals = reduce_batches(
            self._blocks, self._partitions, summarize, _merge_stats, max_bytes
        )
        if stale_df is not None:
            stale_df.unpersist()
        return {
            fit: LookaheadStats(*stats) if scheduled[fit].lookahead else stats
            for fit, stats in totals.items()
        }

    def _without_applied_trees(
        self, requests: Mapping[Fit, HistogramRequest]
    ) -> dict[Fit, HistogramRequest]:
        return {
            fit: request._replace(
                finished=request.finished[self._applied_trees.get(fit, 0) :]
            )
            for fit, request in requests.items()
        }

    def _update(self, requests: Mapping[Fit, HistogramRequest]) -> DataFrame:
        """Apply all finished trees to the cached blocks and return the previous blocks for later unpersisting."""
        pending = self._without_applied_trees(requests)

        def apply_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in _deserialize_blocks(batch)
            ):
                log_odds = {
                    fit: block.current_log_odds(fit, pending[fit])
                    for fit in pending
                    if fit[0] == block.subset
                }
                yield _serialize_block(block._replace(log_odds=log_odds))

        stale_df = self._blocks
        updated_df = stale_df.mapInArrow(apply_trees, stale_df.schema)
        if self._passes % (_PASSES_PER_UPDATE * _UPDATES_PER_CHECKPOINT) == 0:
            updated_df = checkpoint(updated_df)
        self._blocks = updated_df.persist()
        self._applied_trees = {
            fit: len(request.finished) for fit, request in requests.items()
        }
        return stale_df


class _LogOdds(NamedTuple):
    """One model's log-odds for a block, stored once per cohort (rows with the same class and leaf assignments).

    ``cohorts`` maps each row to its cohort, ``examples`` holds a representative row per cohort, and ``values``
    holds each cohort's log-odds. Trees with a shape in ``shapes`` are known not to split any cohort.
    """

    cohorts: np.ndarray
    examples: np.ndarray
    values: np.ndarray
    shapes: frozenset[tuple]

    @classmethod
    def at_start(cls, base: float, codes: np.ndarray) -> "_LogOdds":
        churn = codes[0] & 1
        return cls(
            churn,
            np.array([churn.argmin(), churn.argmax()]),
            np.full(2, base),
            frozenset(),
        )

    def after(self, trees: Sequence[Tree], codes: np.ndarray) -> "_LogOdds":
        refined = self
        for tree in trees:
            refined = refined._divided_by(tree, codes)
        values = refined.values.copy()
        add_trees(values, trees, codes.take(refined.examples, axis=1))
        return refined._replace(values=values)

    def _divided_by(self, tree: Tree, codes: np.ndarray) -> "_LogOdds":
        """Assign new cohorts to rows that reach a different leaf than their cohort's representative."""
        if (shape := shape_of(tree)) in self.shapes:
            return self
        leaves = leaves_of(tree, codes)
        mismatched_rows = np.flatnonzero(
            leaves != leaves.take(self.examples).take(self.cohorts)
        )
        cohort_leaf_keys = (
            self.cohorts[mismatched_rows].astype(np.intp) * len(tree)
            + leaves[mismatched_rows]
        )
        _, first_indices, cohort_offsets = np.unique(
            cohort_leaf_keys, return_index=True, return_inverse=True
        )
        examples = np.append(self.examples, mismatched_rows[first_indices]).astype(
            np.min_scalar_type(len(leaves))
        )
        values = np.append(
            self.values, self.values[self.cohorts[mismatched_rows[first_indices]]]
        )
        cohorts = self.cohorts.astype(np.min_scalar_type(len(examples)))
        cohorts[mismatched_rows] = len(self.examples) + cohort_offsets
        shapes = self.shapes | {shape} if len(tree) <= _MAX_SHAPE_NODES else self.shapes
        return _LogOdds(cohorts, examples, values, shapes)


class _FeatureBundle(NamedTuple):
    """Features aggregated in a single scan. ``cells`` holds each row's flat index in the class-by-bins grid."""

    features: list[int]
    grid: list[int]
    cells: np.ndarray


class _RowBlock(NamedTuple):
    """A block of rows from one subset. Each feature value is encoded as ``2 * bin + class``."""

    subset: int
    codes: np.ndarray
    keys: np.ndarray
    log_odds: dict[Fit, _LogOdds]

    def current_log_odds(self, fit: Fit, request: HistogramRequest) -> _LogOdds:
        log_odds = self.log_odds.get(fit) or _LogOdds.at_start(request.base, self.codes)
        return log_odds.after(request.finished, self.codes)

    def answers(self, requests: Mapping[Fit, HistogramRequest]) -> _StatsByFit:
        matching = {
            fit: request for fit, request in requests.items() if fit[0] == self.subset
        }
        stats = self._tallies(
            {fit: request for fit, request in matching.items() if request.lookahead}
        )
        bundles = _bundle_features(self.codes)
        return stats | {
            fit: self._histograms(fit, matching[fit], bundles)
            for fit in matching
            if fit not in stats
        }

    def _tallies(self, requests: Mapping[Fit, HistogramRequest]) -> _StatsByFit:
        """Compute lookahead stats by subtracting unsampled rows from the totals, reusing draws shared by models."""
        counts, fits_by_draw = {}, defaultdict(list)
        for fit, request in requests.items():
            cohorts, examples, log_odds, _ = self.current_log_odds(fit, request)
            split, draw_nos = request.lookahead
            draw_nos = draw_nos[: _MAX_LOOKAHEAD_COUNTS // len(examples)]
            codes = self.codes[split.feature]
            in_split_bin = (codes | 1) == split.threshold
            cohort_codes = codes.take(examples)
            groups = (
                4 * np.rint(log_odds / UNIT).astype(np.int64)
                + 2 * (cohort_codes > split.threshold)
                + (cohort_codes & 1)
            )
            sampled_counts = np.tile(
                np.bincount(cohorts, minlength=len(examples)), (len(draw_nos), 1)
            )
            counts[fit] = (
                groups,
                sampled_counts,
                np.full(len(draw_nos), np.count_nonzero(in_split_bin)),
            )
            for draw_idx, draw_no in enumerate(draw_nos):
                fits_by_draw[draw_no].append((fit, draw_idx, cohorts, in_split_bin))
        for draw_no, entries in fits_by_draw.items():
            fractions = [requests[fit].subsample for fit, *_ in entries]
            for (fit, draw_idx, cohorts, in_split_bin), rows in zip(
                entries, unsampled_indices(self.keys, draw_no, fractions)
            ):
                groups, sampled_counts, split_bin_counts = counts[fit]
                sampled_counts[draw_idx] -= np.bincount(
                    cohorts.take(rows), minlength=len(groups)
                )
                split_bin_counts[draw_idx] -= np.count_nonzero(in_split_bin.take(rows))
        return {
            fit: _aggregate_lookahead_stats(*fields) for fit, fields in counts.items()
        }

    def _histograms(
        self, fit: Fit, request: HistogramRequest, bundles: Sequence[_FeatureBundle]
    ) -> np.ndarray:
        cohorts, examples, log_odds, _ = self.current_log_odds(fit, request)
        gradient, hessian = log_loss_derivatives(
            log_odds, self.codes[0].take(examples) & 1, request.churner_weight
        )
        # Pack both derivatives into a complex number to sum them at once. Unsampled rows map to the leading 0.
        by_cohort = np.append(0, gradient + 1j * hessian)
        draw_no, nodes, open_leaves = request.growing
        leaves = leaves_of(nodes, self.codes)
        histograms = []
        for leaf, features in open_leaves.items():
            rows = np.flatnonzero(leaves == leaf) if leaf else slice(None)
            derivatives = by_cohort.take(
                (cohorts[rows] + 1)
                * is_sampled(self.keys[rows], draw_no, request.subsample)
            )
            histograms.append(_build_histograms(bundles, rows, derivatives, features))
        return np.array(histograms)


def _aggregate_lookahead_stats(
    groups: np.ndarray, sampled_counts: np.ndarray, split_bin_counts: np.ndarray
) -> tuple:
    """Sum counts by group key, keeping as many draws as fit within ``_MAX_LOOKAHEAD_COUNTS``."""
    distinct, inverse = np.unique(groups, return_inverse=True)
    counts = [
        np.bincount(inverse, row)
        for row in sampled_counts[: _MAX_LOOKAHEAD_COUNTS // max(len(distinct), 1)]
    ]
    if not counts:
        return distinct[:0], np.zeros((0, 0)), split_bin_counts[:0]
    return distinct, np.array(counts), split_bin_counts[: len(counts)]


def _merge_stats(left: _StatsByFit, right: _StatsByFit) -> _StatsByFit:
    def add(a: np.ndarray | tuple, b: np.ndarray | tuple) -> np.ndarray | tuple:
        if not isinstance(a, tuple):
            return a + b
        a, b = LookaheadStats(*a), LookaheadStats(*b)
        draws = slice(min(len(a.drawn), len(b.drawn)))
        sampled_counts = np.hstack([a.drawn[draws], b.drawn[draws]])
        return _aggregate_lookahead_stats(
            np.append(a.groups, b.groups),
            sampled_counts,
            a.at_border[draws] + b.at_border[draws],
        )

    return (
        left
        | right
        | {fit: add(left[fit], right[fit]) for fit in left.keys() & right.keys()}
    )


def _bundle_features(codes: np.ndarray) -> list[_FeatureBundle]:
    # A grid with more cells than there are rows would cost more than the scans it saves.
    max_cells = min(2 * _BUNDLE_BINS, codes.shape[1])
    bundles: list[_FeatureBundle] = []
    for feature, bins in enumerate(codes >> 1):
        num_bins = int(bins.max()) + 1
        has_capacity = bundles and math.prod(bundles[-1].grid) * num_bins <= max_cells
        features, grid, cells = (
            bundles.pop()
            if has_capacity
            else ([], [2], (codes[0] & 1).astype(np.uint16))
        )
        bundles.append(
            _FeatureBundle(
                [*features, feature], [*grid, num_bins], cells * num_bins + bins
            )
        )
    return bundles


def _build_histograms(
    bundles: Sequence[_FeatureBundle],
    rows: np.ndarray | slice,
    derivatives: np.ndarray,
    selected_features: list[int],
) -> np.ndarray:
    """Sum the complex-packed ``derivatives`` of ``rows`` by selected feature, derivative, bin and class."""
    totals = np.zeros((len(selected_features), BINS, 2), complex)
    for features, grid, cells in bundles:
        if set(features).isdisjoint(selected_features):
            continue
        sums = np.zeros(math.prod(grid), complex)
        np.add.at(sums, cells[rows].astype(np.intp), derivatives)
        for feature, num_bins in zip(features, grid[1:]):
            sums = sums.reshape(2, num_bins, -1)
            if feature in selected_features:
                totals[selected_features.index(feature), :num_bins] = sums.sum(axis=2).T
            sums = sums.sum(axis=1)
    return np.stack([totals.real, totals.imag], axis=1)


def _serialize_block(block: _RowBlock) -> pa.RecordBatch:
    payload = block._replace(
        log_odds={fit: tuple(log_odds) for fit, log_odds in block.log_odds.items()}
    )
    return pa.record_batch({"block": [pickle.dumps(tuple(payload))]})


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[_RowBlock]:
    for block in batch["block"]:
        *row_data, log_odds = pickle.loads(block.as_buffer())
        yield _RowBlock(
            *row_data, {fit: _LogOdds(*fields) for fit, fields in log_odds.items()}
        )

"""Compare distributed boosting with a reference implementation that evaluates every split on the raw rows."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from tests.helpers import frame
from tillsight.models.passes import reduce_batches, choose_num_streamed_partitions

FEATURE_COLUMNS = ("x", "y", "z")
LABELED_SCHEMA = {
    "id": "bigint",
    **dict.fromkeys(FEATURE_COLUMNS, "double"),
    "churn": "int",
}


def labeled(spark, features, labels):
    indexed_rows = enumerate(
        zip(np.asarray(features, float).tolist(), np.asarray(labels, int).tolist())
    )
    return frame(
        spark,
        LABELED_SCHEMA,
        [(i, *point, label) for i, (point, label) in indexed_rows],
    )


def make_noisy_dataset(num_rows: int, seed: int = 0):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 6, (num_rows, 3)).astype(float)
    signal = (features[:, 0] - 2.5) * (features[:, 1] - 2) + rng.logistic(size=num_rows)
    return features, (signal > 0).astype(int)


def test_reduce_batches_tree_aggregates_many_partitions(spark):
    df = spark.range(1_000, numPartitions=70).filter("id >= 100")
    total = reduce_batches(
        df, 70, lambda batch: batch["id"].to_numpy().sum(), lambda a, b: a + b
    )
    assert total == sum(range(100, 1_000))


@pytest.mark.parametrize(("summary_bytes", "depth"), [(1, 1), (2**27, 3)])
def test_tree_aggregate_depth_grows_with_summary_size(
    spark, monkeypatch, summary_bytes, depth
):
    original_tree_aggregate = RDD.treeAggregate
    depths = []

    def tree_aggregate_spy(rdd, zero_value, seq_op, comb_op, depth):
        depths.append(depth)
        return original_tree_aggregate(rdd, zero_value, seq_op, comb_op, depth)

    monkeypatch.setattr(RDD, "treeAggregate", tree_aggregate_spy)
    df = spark.range(80, numPartitions=8).filter("id >= 30")
    assert reduce_batches(df, 8, len, np.add, summary_bytes) == 50
    assert depths == [depth]


def test_reduce_batches_returns_none_for_empty_dataframe(spark):
    df = spark.range(10, numPartitions=2)
    for empty_df in (df.filter("id < 0"), df.limit(0)):
        assert reduce_batches(empty_df, 2, len, np.add) is None


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the training data."""
    calls = []

    def reduce_batches_spy(*args):
        calls.append(None)
        return reduce_batches(*args)

    monkeypatch.setattr(
        "tillsight.models.histograms.reduce_batches", reduce_batches_spy
    )
    return calls


def test_partition_count_rounds_up_to_multiple_of_cores_for_large_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert choose_num_streamed_partitions(spark, cores * 5_000_000 + 1, 20) == 2 * cores

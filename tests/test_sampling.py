"""Test train/test splits, folds, nearest neighbours and oversampling, using brute-force NumPy references."""

from collections import Counter

import numpy as np
import pytest

from tests.helpers import frame, collect_by_key, run_sql
from tillsight.defaults import CHURN_FEATURES
from tillsight.models import kdtree, neighbours, sampling
from tillsight.models.neighbours import nearest_neighbours
from tillsight.queries import churn as queries
from tillsight.queries import churn_sql

FEATURE_COLUMNS = ("x", "y", "z")
LABELED_SCHEMA = {
    "customer_id": "string",
    **dict.fromkeys(FEATURE_COLUMNS, "double"),
    "churn": "int",
}


def labeled(spark, features, labels):
    pairs = enumerate(zip(np.asarray(features, float).tolist(), labels))
    return frame(
        spark,
        LABELED_SCHEMA,
        [(str(index), *point, label) for index, (point, label) in pairs],
    )


def nearest_distances(points: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    features = np.array(list(points.values()))
    return {
        customer_id: np.sort(np.linalg.norm(features - point, axis=1))[1:6]
        for customer_id, point in points.items()
    }


def assert_exact_neighbours(result, points: dict[str, np.ndarray]):
    actual = collect_by_key(result, "customer_id", "place")
    expected = nearest_distances(points)
    assert len(actual) == sum(map(len, expected.values()))
    for customer_id, expected_distances in expected.items():
        rows = [
            actual[customer_id, rank] for rank in range(1, len(expected_distances) + 1)
        ]
        assert len({customer_id, *[row.neighbour_id for row in rows]}) == len(rows) + 1
        true_distances = [
            np.linalg.norm(points[customer_id] - points[row.neighbour_id])
            for row in rows
        ]
        assert np.allclose(
            [[row.distance for row in rows], true_distances],
            expected_distances,
            rtol=1e-12,
            atol=1e-9,
        )


@pytest.fixture(scope="module")
def training(data):
    sql = f"SELECT features.* FROM ({churn_sql.CHURN_FEATURES}) AS features "
    rows = run_sql(
        data,
        sql
        + f"JOIN ({churn_sql.TRAIN_TEST_SPLIT}) USING (customer_id) WHERE split = 'train'",
    )
    return {
        row["customer_id"]: (
            np.array([row[name] for name in CHURN_FEATURES]),
            row["churn"],
        )
        for row in rows
    }


@pytest.fixture(scope="module")
def minority(training):
    (_, _), (minority_label, _) = Counter(
        label for _, label in training.values()
    ).most_common()
    return {
        customer_id: point
        for customer_id, (point, label) in training.items()
        if label == minority_label
    }


def test_neighbours_of_real_customers_are_exact(spark, data, minority):
    assert_exact_neighbours(queries.minority_neighbours(spark, data), minority)


def test_neighbours_are_exact_with_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(2)
    point_groups = [
        np.full((1_500, 3), 0.5),
        rng.integers(0, 8, (1_000, 3)),
        rng.standard_cauchy((2_000, 3)),
    ]
    features = np.vstack([*point_groups, [[1e12, 0, 0], [1e12, 0.25, 0]]])
    result = nearest_neighbours(
        labeled(spark, features, [0] * len(features)).repartition(3), FEATURE_COLUMNS
    )
    assert_exact_neighbours(
        result, {str(index): point for index, point in enumerate(features)}
    )


def test_salting_splits_skewed_box_without_changing_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PARTY_ROWS", 50)
    query_points = spark.range(900).selectExpr(
        "string(id) AS customer_id", "int(if(id < 600, 0, id)) AS box"
    )
    salted_queries, salted_candidates = neighbours._salt_by_box(
        query_points, spark.sql("SELECT 'host' AS customer_id, 0 AS box")
    )
    bucket_sizes = Counter((row.box, row.party) for row in salted_queries.collect())
    assert bucket_sizes.total() == 900 and max(bucket_sizes.values()) < 75
    assert sorted(
        (row.box, row.party) for row in salted_candidates.collect()
    ) == sorted(key for key in bucket_sizes if key[0] == 0)

    features = np.random.default_rng(1).normal(size=(2_000, 3))
    result = nearest_neighbours(
        labeled(spark, features, [0] * len(features)), FEATURE_COLUMNS
    )
    assert_exact_neighbours(
        result, {str(index): point for index, point in enumerate(features)}
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_all_other_points_are_neighbours_when_fewer_than_k(spark, count):
    features = np.arange(3.0 * count).reshape(-1, 3) ** 2
    result = nearest_neighbours(labeled(spark, features, [0] * count), FEATURE_COLUMNS)
    assert_exact_neighbours(
        result, {str(index): point for index, point in enumerate(features)}
    )


def test_duplicate_points_are_balanced_across_kdtree_leaves():
    rng = np.random.default_rng(0)
    points = np.vstack([np.zeros((10_000, 2)), rng.normal(size=(6_000, 2))])
    keys = rng.permutation(len(points))
    splits = kdtree.Splits.at_medians(points[::16], keys[::16], depth=4)
    assert np.bincount(splits.box_of(points, keys)).max() < 1_500


def test_class_one_is_the_minority_on_a_tie(spark):
    df = labeled(spark, np.arange(12).reshape(4, 3), [0, 1, 0, 1])
    assert {
        row.customer_id
        for row in sampling.minority_neighbours(df, FEATURE_COLUMNS).collect()
    } == {"1", "3"}


def test_smote_interpolates_between_nearest_neighbours(spark, data, training, minority):
    rows = collect_by_key(
        queries.smote_oversample(spark, data), "customer_id", "copy_no"
    )
    neighbour_distances = nearest_distances(minority)
    assert {customer_id for customer_id, copy_no in rows if copy_no == 0} == set(
        training
    )
    assert Counter(row.churn for row in rows.values()) == dict.fromkeys(
        (0, 1), len(training) - len(minority)
    )
    for (customer_id, copy_no), row in rows.items():
        expected, label = training[customer_id]
        if copy_no:
            delta = minority[row.neighbour_id] - minority[customer_id]
            assert (
                customer_id,
                copy_no - 1,
            ) in rows and row.neighbour_id != customer_id
            assert np.linalg.norm(delta) <= neighbour_distances[customer_id][-1] + 1e-9
            expected = expected + row.mix * delta
        assert row[4:] == pytest.approx((*expected, label))
    interpolation_weights = np.sort([row.mix for row in rows.values() if row.copy_no])
    assert (
        np.abs(
            interpolation_weights - np.linspace(0, 1, len(interpolation_weights))
        ).max()
        < 0.1
    )


def test_oversampling_depends_on_seed_but_not_partitioning(spark):
    df = labeled(
        spark, np.random.default_rng(1).integers(0, 2, (40, 3)), [1] * 8 + [0] * 32
    )
    baseline = collect_by_key(
        sampling.oversample(df, FEATURE_COLUMNS), "customer_id", "copy_no"
    )
    assert Counter(row.churn for row in baseline.values()) == {0: 32, 1: 32}
    assert (
        collect_by_key(
            sampling.oversample(df.repartition(5), FEATURE_COLUMNS),
            "customer_id",
            "copy_no",
        )
        == baseline
    )
    assert (
        collect_by_key(
            sampling.oversample(df, FEATURE_COLUMNS, seed=7), "customer_id", "copy_no"
        )
        != baseline
    )


@pytest.mark.parametrize(
    ("churn", "new_rows"),
    [
        ([0, 1, 1, 1], [("0", 1, "0"), ("0", 2, "0")]),
        ([1, 1, 0, 0, 0, 0], [("0", 1, "1"), ("1", 1, "0")]),
        ([1, 1, 1], []),
        ([0, 1], []),
    ],
)
def test_oversampling_handles_tiny_and_missing_classes(spark, churn, new_rows):
    result = sampling.oversample(
        labeled(spark, np.arange(3 * len(churn)).reshape(-1, 3), churn), FEATURE_COLUMNS
    ).collect()
    assert len(result) == len(churn) + len(new_rows)
    assert sorted(row[:3] for row in result if row.copy_no) == new_rows


def test_folds_of_real_customers_are_balanced_within_each_class(spark, data):
    rows = collect_by_key(queries.stratified_folds(spark, data), "customer_id").values()
    for classes in ([0], [1], [0, 1]):
        fold_sizes = np.bincount([row.fold for row in rows if row.churn in classes])
        assert len(fold_sizes) == 5 and np.ptp(fold_sizes) <= 1


@pytest.mark.usefixtures("many_partitions")
def test_folds_depend_on_seed_but_not_partitioning(spark):
    df = labeled(spark, np.zeros((203, 3)), [0] * 101 + [1] * 102)
    baseline = collect_by_key(sampling.with_folds(df), "customer_id")
    reseeded = collect_by_key(sampling.with_folds(df, seed=7), "customer_id")
    assert (
        collect_by_key(sampling.with_folds(df.repartition(5)), "customer_id")
        == baseline
    )
    assert (
        sum(
            baseline[customer_id].fold == reseeded[customer_id].fold
            for customer_id in baseline
        )
        < 70
    )


def test_split_uses_lexicographic_or_custom_order(spark):
    df = labeled(spark, [[-index, 0, 0] for index in range(11)], [0] * 11)

    def get_held_out_ids(**options) -> set[str]:
        return {
            row.customer_id
            for row in sampling.held_out_rows(
                sampling.with_split(df, **options)
            ).collect()
        }

    assert get_held_out_ids() == {"7", "8", "9"}
    assert get_held_out_ids(order_by=["x"], train_share=0.9) == {"0", "1"}

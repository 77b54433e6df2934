"""Compare clustering with NumPy reference implementations that hold all points and pairwise distances in memory."""

from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import frame, collect_by_key, run_sql
from tillsight.models import kmeans, segmentation
from tillsight.models.segmentation import Z_SCORES
from tillsight.models.silhouette import compute_silhouettes
from tillsight.plans.segments import segment_customers
from tillsight.queries import segments as queries
from tillsight.queries.segments_sql import STANDARDIZE_RFM
from tillsight.schemas import CENTROID_SCHEMA, MONEY_TYPE

POINT_SCHEMA = {
    "customer_id": "string",
    **dict.fromkeys(Z_SCORES, "double"),
    "segment": "smallint",
    "clustering": "int",
}
MEASURES_SCHEMA = {
    "customer_id": "string",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": MONEY_TYPE,
    "churn": "int",
}


def create_points_df(spark, points, segments=None):
    segments = [0] * len(points) if segments is None else np.asarray(segments).tolist()
    indexed_rows = enumerate(zip(np.asarray(points, float).tolist(), segments))
    return frame(
        spark,
        POINT_SCHEMA,
        [(str(i), *point, segment, 0) for i, (point, segment) in indexed_rows],
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def run_lloyd_kmeans(points, centers):
    for iterations in range(1, 301):
        assignments = pairwise_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                points[assignments == i].mean(axis=0) if i in assignments else center
                for i, center in enumerate(centers)
            ]
        )
        shift, centers = ((new_centers - centers) ** 2).sum(), new_centers
        if shift <= 1e-4:
            break
    return centers, iterations


def lowest_inertia(points, k, num_inits=25):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(num_inits):
        centers = points[rng.integers(len(points), size=1)]
        while len(centers) < k:
            weights = pairwise_distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        inertias.append(
            (
                pairwise_distances(points, run_lloyd_kmeans(points, centers)[0]).min(
                    axis=1
                )
                ** 2
            ).sum()
        )
    return min(inertias)


def exact_silhouettes(points, segments):
    distances = pairwise_distances(points, points)
    scores = np.zeros(len(points))
    for index, segment in enumerate(segments):
        if num_other_members := (segments == segment).sum() - 1:
            intra_dist = distances[index, segments == segment].sum() / num_other_members
            inter_dist = min(
                distances[index, segments == other].mean()
                for other in np.unique(segments)
                if other != segment
            )
            scores[index] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if intra_dist or inter_dist
                else 0
            )
    return scores


@pytest.fixture(scope="module")
def customers(data):
    sql = f"SELECT z.*, segment FROM ({STANDARDIZE_RFM}) AS z LEFT JOIN customer_scores USING (customer_id) ORDER BY 1"
    return run_sql(data, sql)


@pytest.fixture(scope="module")
def values(customers):
    return np.array([[row[name] for name in Z_SCORES] for row in customers])


def test_refined_centers_match_reference_lloyd(spark, data, values):
    refined_centers = collect_by_key(queries.refine_centers(spark, data), "center_id")
    stored_centers = run_sql(data, "SELECT * FROM start_centers ORDER BY center_id")
    assert len(refined_centers) == len(stored_centers)
    for k in range(2, 10):
        initial_centers = [center for center in stored_centers if center["k"] == k]
        centers, iterations = run_lloyd_kmeans(
            values,
            np.array(
                [[center[name] for name in Z_SCORES] for center in initial_centers]
            ),
        )
        distances = pairwise_distances(values, centers)
        for index, initial_center in enumerate(initial_centers):
            member_distances = distances[distances.argmin(axis=1) == index, index]
            expected = (
                k,
                initial_center["segment"],
                *centers[index],
                iterations,
                len(member_distances),
                (member_distances**2).sum(),
            )
            assert refined_centers[initial_center["center_id"]][1:] == pytest.approx(
                expected, abs=1e-9
            )


def test_ties_break_by_lowest_id_and_empty_cluster_keeps_its_center(spark):
    centers_df = frame(
        spark, CENTROID_SCHEMA, [(8, 2, 0, -1.0, 0.0, 0.0), (5, 2, 1, 1.0, 0.0, 0.0)]
    )
    refined_df = segmentation.refine_centers(
        create_points_df(spark, [[0, 0, 0]]), centers_df
    )
    assert sorted(map(tuple, refined_df.collect())) == [
        (5, 2, 1, 0, 0, 0, 2, 1, 0),
        (8, 2, 0, -1, 0, 0, 2, 0, 0),
    ]
    unchanged_df = segmentation.refine_centers(create_points_df(spark, []), centers_df)
    assert {(row.rounds, row.customers) for row in unchanged_df.collect()} == {(1, 0)}


def test_centroids_converge_near_best_reference_inertia(spark, data, values):
    rows = sorted(queries.kmeans_centroids(spark, data).collect())
    centers = np.array([row[1:4] for row in rows])
    assignments = pairwise_distances(values, centers).argmin(axis=1)
    assert [row.segment for row in rows] == [0, 1, 2, 3]
    assert [row.customers for row in rows] == np.bincount(assignments).tolist()
    assert all(
        np.linalg.norm(values[assignments == i].mean(axis=0) - center) < 0.05
        for i, center in enumerate(centers)
    )
    assert sum(row.inertia for row in rows) <= 1.05 * lowest_inertia(values, 4)


def test_inertia_is_near_best_reference_for_every_k(spark, data, values):
    rows = collect_by_key(queries.select_k(spark, data), "k")
    assert sorted(rows) == list(range(2, 10))
    assert [k for k, row in rows.items() if row.is_best] == [
        max(rows, key=lambda k: rows[k].silhouette)
    ]
    for k, row in rows.items():
        assert row.customers == len(values)
        assert row.inertia <= 1.1 * lowest_inertia(values, k)


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    true_labels = np.repeat([0, 1, 2], [1_500, 700, 30])
    points = rng.normal(size=(len(true_labels), 3)) + 30 * np.eye(3)[true_labels]
    points_df = create_points_df(spark, points)
    selection = segmentation.choose_segments(points_df, range(2, 5), starts=4)
    (best,) = selection.comparison.filter("is_best").collect()
    assert (best.k, best.silhouette) == (
        3,
        pytest.approx(exact_silhouettes(points, true_labels).mean(), abs=0.01),
    )
    refit_df = segmentation.fit_centroids(points_df.repartition(5), 3, starts=4)
    np.testing.assert_allclose(
        [row[1:4] for row in sorted(refit_df.collect())], selection.centers
    )


@pytest.mark.parametrize("spread", [1.0, 0.001])
def test_every_initialization_uses_all_points_of_large_dataset(
    spark, values, spread, monkeypatch
):
    point_counts = []
    original_member_totals = kmeans._member_totals

    def member_totals_spy(*args):
        totals = original_member_totals(*args)
        point_counts.append([sums[:, 0].sum() for sums in totals.values()])
        assert len(point_counts) > 1 or args[0].frame.count() == len(points)
        return totals

    monkeypatch.setattr(kmeans, "_member_totals", member_totals_spy)
    rng = np.random.default_rng(1)
    points = spread * (
        np.repeat(values, 26, axis=0) + rng.normal(size=(26 * len(values), 3)) * 0.01
    )
    rows = segmentation.fit_centroids(create_points_df(spark, points), 4).collect()
    distances = pairwise_distances(points, np.array([row[1:4] for row in rows]))
    assert [row.customers for row in rows] == np.bincount(
        distances.argmin(axis=1)
    ).tolist()
    assert sum(row.inertia for row in rows) == pytest.approx(
        (distances.min(axis=1) ** 2).sum()
    )
    assert sum(row.inertia for row in rows) <= 1.05 * 26 * spread**2 * lowest_inertia(
        values, 4
    )
    assert len(points) > 10_000 and point_counts[0] == [len(points)] * kmeans.NUM_INITS


@pytest.mark.parametrize("copies", [50, 12_000])
def test_cluster_count_is_capped_by_distinct_points(spark, copies):
    points_df = create_points_df(
        spark, [[0.1, 0.2, 0.3]] * copies + [[1.1, 0.7, 0.3]] * 7 + [[9, 9, 9]]
    )
    centroids_df = segmentation.fit_centroids(points_df, 4).select(
        "segment", "customers", "inertia"
    )
    assert sorted(map(tuple, centroids_df.collect())) == [
        (0, copies, 0),
        (1, 7, 0),
        (2, 1, 0),
    ]
    assert [
        row.k for row in segmentation.choose_segments(points_df).comparison.collect()
    ] == [2]
    assert segmentation.fit_centroids(create_points_df(spark, []), 4).count() == 0


def test_stored_segment_silhouettes_match_brute_force(spark, data, customers, values):
    has_segment = np.array([row["segment"] is not None for row in customers])
    segments = np.array([row["segment"] for row in customers])[has_segment].astype(int)
    exact_scores = exact_silhouettes(values[has_segment], segments)
    rows = collect_by_key(queries.silhouette(spark, data), "segment")
    assert sorted(rows) == np.unique(segments).tolist()
    for segment, row in rows.items():
        segment_scores = exact_scores[segments == segment]
        assert row[1:] == pytest.approx(
            (len(segment_scores), segment_scores.mean(), exact_scores.mean()), abs=0.01
        )


@pytest.mark.parametrize("tolerance", [0.01, 0.0002])
def test_silhouette_error_bound_holds_for_outliers_duplicates_and_overlap(
    spark, tolerance
):
    rng = np.random.default_rng(5)
    blobs = [
        rng.standard_cauchy((500, 3)),
        rng.normal(size=(500, 3)) * 0.01,
        np.full((500, 3), 0.3),
        [[7, 7, 7]],
    ]
    points = np.vstack(blobs)
    segments = np.concatenate([rng.integers(0, 2, 700), np.full(800, 2), [3]])
    exact_scores = exact_silhouettes(points, segments)
    for row in compute_silhouettes(
        create_points_df(spark, points, segments), Z_SCORES, tolerance
    ).collect():
        assert (
            abs(row.silhouette - exact_scores[segments == row.segment].mean())
            <= row.max_error + 1e-12
        )
        assert row.max_error <= tolerance


def test_silhouette_refinement_raises_only_for_clusterings_exceeding_tolerance(spark):
    rng = np.random.default_rng(2)
    overlapping_df = create_points_df(
        spark, rng.normal(size=(1_500, 3)), rng.integers(0, 2, 1_500)
    )
    exact_df = create_points_df(
        spark, [[0, 0, 0], [0, 0, 0], [1, 1, 1]], [0, 0, 1]
    ).replace(0, 1, "clustering")
    with pytest.raises(ArithmeticError, match=r"clusterings \[0\]"):
        compute_silhouettes(
            overlapping_df.union(exact_df), Z_SCORES, tolerance=1e-9, max_refinements=1
        )


def test_log_scaling_recovers_synthetic_clusters_despite_extreme_outlier(
    spark, tmp_path
):
    groups = [(5, 40, 9_000), (60, 6, 500), (500, 1, 20)]
    rows = [
        (f"{group}-{i}", recency + i % 3, frequency, Decimal(monetary + i % 7), 0)
        for group, (recency, frequency, monetary) in enumerate(groups)
        for i in range(60)
    ]
    features_df = frame(
        spark, MEASURES_SCHEMA, [*rows, ("huge", 1, 10**5, Decimal(10**9), 0)]
    )
    segmented_rows = segment_customers(
        features_df, str(tmp_path), range(2, 5), starts=3, log_scale=True
    ).collect()
    group_segment_pairs = {
        (row.customer_id[0], row.segment)
        for row in segmented_rows
        if row.customer_id != "huge"
    }
    assert (
        len(group_segment_pairs)
        == len({segment for _, segment in group_segment_pairs})
        == 3
    )


def test_log_scaled_segments_of_real_customers_are_balanced(spark, data):
    rows = queries.robust_segments(spark, data).collect()
    points = np.array([row[4:7] for row in rows])
    segments = np.array([row.segment for row in rows])
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], float))
    np.testing.assert_allclose(
        points, (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0), atol=1e-9
    )
    assert set(segments) == set(range(rows[0].k)) and np.bincount(
        segments
    ).max() <= 0.9 * len(rows)
    assert rows[0].silhouette == pytest.approx(
        exact_silhouettes(points, segments).mean(), abs=0.01
    )


@pytest.mark.parametrize(
    ("places", "segments", "expected"),
    [
        ([0, 2, 10, 12], [0, 0, 1, 1], 79 / 99),
        ([0.1] * 10, [0] * 3 + [1] * 7, 0),
        ([1, 2, 3], [4, 4, None], None),
    ],
)
def test_silhouettes_match_hand_computed_values(spark, places, segments, expected):
    result_df = segmentation.segment_silhouettes(
        create_points_df(spark, [[x, 0, 0] for x in places], segments)
    )
    assert result_df.first()[2:] == pytest.approx((expected, expected))


def test_segments_real_customers(spark, data, customers, values):
    rows = collect_by_key(queries.segment_customers(spark, data), "customer_id")
    segments = np.array(
        [rows[customer["customer_id"]].segment for customer in customers]
    )
    (k,) = {row.k for row in rows.values()}
    means = np.array([values[segments == segment].mean(axis=0) for segment in range(k)])
    assert len(rows) == len(values)
    assert (pairwise_distances(values, means).argmin(axis=1) == segments).mean() >= 0.98
    assert ((values - means[segments]) ** 2).sum() <= 1.1 * lowest_inertia(values, k)
    assert len({(row.segment, row.label) for row in rows.values() if row.label}) == k


def test_job_writes_reports_and_requires_three_distinct_customers(spark, tmp_path):
    rows = [
        (str(i), recency, 1, Decimal("0.10"), 0)
        for i, recency in enumerate([1, 1, 2, 300])
    ]
    segmented_df = segment_customers(frame(spark, MEASURES_SCHEMA, rows), str(tmp_path))
    assert [row.label for row in sorted(segmented_df.collect())] == [
        "Champions"
    ] * 3 + ["Leais"]
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "segment_counts")).first().k == 2
    )
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "segment_summary")).count() == 2
    )
    with pytest.raises(ValueError, match="more than 2 customers"):
        segment_customers(frame(spark, MEASURES_SCHEMA, rows[:3]), str(tmp_path))


@pytest.mark.parametrize(("offset", "step"), [(0.0, 1.0), (3_000.0, 2.0**-20)])
def test_dot_product_assignment_is_exact_for_ties_and_tiny_distances(offset, step):
    points = offset + step * np.random.default_rng(0).integers(0, 5, (500, 3))
    centers = offset + step * np.array([[0, 0, 0], [2, 2, 2], [2, 2, 2], [4, 0, 2]])
    assignments = pairwise_distances(points, centers).argmin(axis=1)
    residuals = [
        points[assignments == index] - center for index, center in enumerate(centers)
    ]
    terms = np.vstack([np.ones(len(points)), np.square(points).sum(axis=1), points.T])
    expected = [
        [len(residual), np.square(residual).sum(), *residual.sum(axis=0)]
        for residual in residuals
    ]
    np.testing.assert_array_equal(kmeans._totals_by_center(terms, centers), expected)

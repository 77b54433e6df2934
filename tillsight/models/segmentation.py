"""Customer segmentation on standardized recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillsight.defaults import RFM_MEASURES, SEED
from tillsight.models import kmeans
from tillsight.models.silhouette import compute_silhouettes
from tillsight.schemas import CENTROID_SCHEMA
from tillsight.session import checkpoint, create_small_dataframe

Z_SCORES = tuple(f"z_{measure}" for measure in RFM_MEASURES)
CANDIDATE_KS = range(2, 10)

_MAX_STORED_CENTERS = 10_000
_CLUSTER_STATS_SCHEMA = {"customers": "bigint", "inertia": "double"}


@dataclass(frozen=True)
class SegmentSelection:
    """Result of selecting k: a ``comparison`` row per candidate, and the ``centers`` of the best fit, if any."""

    comparison: DataFrame
    centers: np.ndarray | None


def standardize(customers: DataFrame, *, log_scale: bool = False) -> DataFrame:
    """Add each RFM measure's z-score (population standard deviation), or 0 if constant. Scans the input twice.

    With ``log_scale``, standardize log(1 + measure) instead, so that one very large account does not dominate.
    """
    measures = [F.log1p(name) if log_scale else F.col(name) for name in RFM_MEASURES]
    moments = customers.agg(
        *[
            F.struct(
                (F.sum(measure).cast("double") / F.count(measure)).alias("mean"),
                F.when(F.min(measure) < F.max(measure), F.stddev_pop(measure)).alias(
                    "deviation"
                ),
            )
            for measure in measures
        ]
    ).first()
    scores = [
        (measure.cast("double") - mean) / stddev if stddev else F.lit(0.0)
        for measure, (mean, stddev) in zip(measures, moments)
    ]
    return customers.withColumns(dict(zip(Z_SCORES, scores)))


def cluster_inertia(points: DataFrame) -> DataFrame:
    """Compute each segment's size, centroid and inertia (within-cluster sum of squares), plus the total inertia."""
    segments = _filter_segmented(points).groupBy("segment")
    inertias = segments.agg(
        F.count("*").alias("customers"),
        *[F.avg(name).alias(name) for name in Z_SCORES],
        (F.count("*") * sum(F.var_pop(name) for name in Z_SCORES)).alias("inertia"),
    )
    return inertias.withColumn(
        "total_inertia", F.sum("inertia").over(Window.partitionBy())
    )


def segment_silhouettes(points: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per segment and over all segmented customers."""
    segments = compute_silhouettes(
        _filter_segmented(points).withColumn("clustering", F.lit(0)), Z_SCORES
    )
    window = Window.partitionBy("clustering")
    overall = F.sum(F.col("silhouette") * F.col("customers")).over(window) / F.sum(
        "customers"
    ).over(window)
    segment = F.col("segment").cast(points.schema["segment"].dataType)
    return segments.select(
        segment, "customers", "silhouette", overall.alias("overall_silhouette")
    )


def fit_centroids(
    points: DataFrame, k: int = 4, starts: int = kmeans.NUM_INITS, seed: int = SEED
) -> DataFrame:
    """Return the centroids of the best k-means fit, each with its customer count and inertia."""
    fits = kmeans.fit_kmeans(points, Z_SCORES, [k], starts, seed)
    rows = [
        (segment, *center, *stats)
        for fit in fits.values()
        for segment, (center, *stats) in enumerate(_center_rows(fit))
    ]
    return create_small_dataframe(
        points.sparkSession,
        rows,
        {
            "segment": "int",
            **dict.fromkeys(Z_SCORES, "double"),
            **_CLUSTER_STATS_SCHEMA,
        },
    )


def choose_segments(
    points: DataFrame,
    ks: Sequence[int] = CANDIDATE_KS,
    starts: int = kmeans.NUM_INITS,
    seed: int = SEED,
) -> SegmentSelection:
    """Fit each k below the number of distinct points and select the highest silhouette (smallest k on a tie)."""
    # Inertia is zero if and only if every distinct point is its own centroid.
    fits = {
        k: fit
        for k, fit in kmeans.fit_kmeans(points, Z_SCORES, ks, starts, seed).items()
        if fit.inertia > 0
    }
    scores = _mean_silhouettes(points, fits) if fits else {}
    best_k = min(fits, key=lambda k: (-scores[k], k), default=None)
    rows = [
        (k, int(fit.sizes.sum()), fit.inertia, scores[k], k == best_k)
        for k, fit in fits.items()
    ]
    schema = {
        "k": "int",
        **_CLUSTER_STATS_SCHEMA,
        "silhouette": "double",
        "is_best": "boolean",
    }
    return SegmentSelection(
        create_small_dataframe(points.sparkSession, rows, schema),
        fits[best_k].centers if fits else None,
    )


def with_segments(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid in ``centers``, and the ``distance`` to it."""
    min_sq_distance = F.array_min("_distances")
    segment_columns = {
        "segment": (F.array_position("_distances", min_sq_distance) - 1).cast("int"),
        "distance": F.sqrt(min_sq_distance),
    }
    distances_df = points.withColumn(
        "_distances", kmeans.squared_distances_to_centers(Z_SCORES, centers)
    )
    return distances_df.withColumns(segment_columns).drop("_distances")


def assign_to_centers(points: DataFrame, centers: DataFrame, k: int = 4) -> DataFrame:
    """Return each customer's nearest stored centroid for ``k`` (smallest id on a tie) and the distance to it."""
    stored_centers = _collect_centers(centers.filter(F.col("k") == k))
    if not stored_centers:
        raise ValueError(f"No centres are stored for k = {k}")
    id_columns = [
        F.get(F.lit([center[name] for center in stored_centers]), "segment")
        .cast(CENTROID_SCHEMA[name])
        .alias(name)
        for name in ("center_id", "segment")
    ]
    return with_segments(points, _centers_to_matrix(stored_centers)).select(
        "customer_id", *id_columns, "distance"
    )


def refine_centers(
    points: DataFrame,
    centers: DataFrame,
    max_iterations: int = kmeans.MAX_ITERATIONS,
    tolerance: float = kmeans.TOLERANCE,
) -> DataFrame:
    """Warm-start k-means from each stored set of centroids, so that segment ids stay stable between runs."""
    center_sets = [
        list(group)
        for _, group in groupby(_collect_centers(centers), key=lambda center: center.k)
    ]
    fits = kmeans.run_lloyd(
        points,
        Z_SCORES,
        [_centers_to_matrix(group) for group in center_sets],
        max_iterations,
        tolerance,
    )
    rows = [
        (initial.center_id, initial.k, initial.segment, *center, fit.rounds, *stats)
        for initial_centers, fit in zip(center_sets, fits)
        for initial, (center, *stats) in zip(initial_centers, _center_rows(fit))
    ]
    return create_small_dataframe(
        points.sparkSession,
        rows,
        {**CENTROID_SCHEMA, "rounds": "int", **_CLUSTER_STATS_SCHEMA},
    )


def _filter_segmented(points: DataFrame) -> DataFrame:
    return points.filter(F.col("segment").isNotNull())


def _mean_silhouettes(
    points: DataFrame, fits: dict[int, kmeans.Clustering]
) -> dict[int, float]:
    nearest = kmeans.nearest_center_indices(
        Z_SCORES, [fit.centers for fit in fits.values()]
    )
    assigned = checkpoint(
        points.select(
            *Z_SCORES, F.map_from_arrays(F.lit(list(fits)), nearest).alias("nearest")
        )
    )
    segments = compute_silhouettes(
        assigned.select(*Z_SCORES, F.explode("nearest").alias("clustering", "segment")),
        Z_SCORES,
    )
    weighted_mean = F.sum(F.col("silhouette") * F.col("customers")) / F.sum("customers")
    return dict(segments.groupBy("clustering").agg(weighted_mean).collect())


def _collect_centers(centers: DataFrame) -> list[Row]:
    stored_centers = centers.orderBy("k", "center_id").take(_MAX_STORED_CENTERS + 1)
    if len(stored_centers) > _MAX_STORED_CENTERS:
        raise ValueError(
            f"A table of centres is a model, and may hold at most {_MAX_STORED_CENTERS} rows"
        )
    return stored_centers


def _centers_to_matrix(centers: Sequence[Row]) -> np.ndarray:
    return np.array([[center[name] for name in Z_SCORES] for center in centers])


def _center_rows(fit: kmeans.Clustering) -> list[tuple]:
    return list(zip(fit.centers.tolist(), fit.sizes.tolist(), fit.inertias.tolist()))

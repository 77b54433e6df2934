"""Queries that cluster customers into segments and profile the segments stored in the CRM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import RFM_MEASURES
from tillsight.models import segmentation
from tillsight.operators import segments
from tillsight.plans import segments as segment_jobs
from tillsight.plans.features import build_features
from tillsight.plans.outputs import read_report
from tillsight.queries.inputs import (
    customers,
    load_labeled_customers,
    raw_lines,
    scored_customers,
    valid_lines,
)
from tillsight.session import checkpoint, new_scratch_path
from tillsight.sources.tables import read_input


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's recency, frequency and monetary value to z-scores."""
    standardized_df = segmentation.standardize(
        customers(spark, data_dir, *RFM_MEASURES)
    )
    return standardized_df.select("customer_id", *segmentation.Z_SCORES)


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with four clusters and return the centroids from the best of ten initializations."""
    return segmentation.fit_centroids(standardize_rfm(spark, data_dir))


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k from 2 to 9, and flag the best k."""
    return segmentation.choose_segments(standardize_rfm(spark, data_dir)).comparison


def refine_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine analyst-supplied initial centroids to convergence for each k."""
    return segmentation.refine_centers(
        standardize_rfm(spark, data_dir), read_input(spark, data_dir, "start_centers")
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest of four stored centroids, without fitting a model."""
    centroids_df = read_input(spark, data_dir, "start_centers")
    return segmentation.assign_to_centers(
        standardize_rfm(spark, data_dir), centroids_df
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new segments and return each customer's segment and label, along with the selected k."""
    output_dir = new_scratch_path(spark, "segments")
    segmented_df = segment_jobs.segment_customers(
        build_features(raw_lines(spark, data_dir), output_dir), output_dir
    )
    k = segmented_df.agg(F.max("segment") + 1).scalar()
    return segmented_df.select(
        "customer_id", *RFM_MEASURES, k.alias("k"), "segment", "label"
    )


def robust_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers on log-scaled measures so that one outlier account cannot dominate the clustering."""
    output_dir = new_scratch_path(spark, "segments")
    features_df = build_features(raw_lines(spark, data_dir), output_dir)
    segmented_df = segment_jobs.segment_customers(
        features_df, output_dir, log_scale=True
    )
    best_fit = (
        read_report(spark, output_dir, "segment_counts").filter("is_best").first()
    )
    best_fit_cols = [F.lit(best_fit[name]).alias(name) for name in ("k", "silhouette")]
    standardized_df = segmentation.standardize(segmented_df, log_scale=True)
    return standardized_df.select(
        "customer_id",
        *RFM_MEASURES,
        *segmentation.Z_SCORES,
        *best_fit_cols,
        "segment",
        "label"
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's inertia (within-cluster sum of squares) in standardized RFM space."""
    return segmentation.cluster_inertia(_load_segment_points(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score per stored segment and overall."""
    return segmentation.segment_silhouettes(
        checkpoint(_load_segment_points(spark, data_dir))
    )


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored segment and assign it a label based on its RFM ranks."""
    return segments.segment_names(scored_customers(spark, data_dir, *RFM_MEASURES))


def labeled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segmented customer with their segment label and RFM measures."""
    labeled_df = load_labeled_customers(spark, data_dir).filter(
        F.col("label").isNotNull()
    )
    return labeled_df.select("customer_id", "segment", "label", *RFM_MEASURES)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean recency, frequency, monetary value and churn per segment label."""
    return segments.segment_summary(load_labeled_customers(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment label, largest first, for the bar chart."""
    return segments.segment_sizes(load_labeled_customers(spark, data_dir))


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segmented customer's label, recency and monetary value for the scatter plot."""
    return segments.segment_points(load_labeled_customers(spark, data_dir))


def segment_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly downsample each labeled segment for the scatter plot of recency and monetary value."""
    return segments.sample_segment_points(load_labeled_customers(spark, data_dir))


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per segment label."""
    return segments.top_products(
        valid_lines(spark, data_dir), load_labeled_customers(spark, data_dir)
    )


def _load_segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    assignments_df = read_input(spark, data_dir, "customer_scores").select(
        "customer_id", "segment"
    )
    return (
        standardize_rfm(spark, data_dir)
        .join(assignments_df, "customer_id")
        .drop("customer_id")
    )

"""Labels, summaries and best-selling products for customer segments.

Segment IDs are 16-bit, so a table with one row per segment or label has at most 65,536 narrow
rows. This bound makes the broadcast and the unpartitioned windows in this module safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import DECISION_THRESHOLD, RFM_MEASURES, SEED
from tillsight.functions.rounding import money_sum, rounded_mean
from tillsight.operators.evaluation import churn_prediction
from tillsight.operators.ranking import top_per_group

# Labels for the top four segments in rank order: champions, loyal, at risk and lost.
SEGMENT_NAMES = ("Champions", "Leais", "Em risco", "Perdidos")


def with_stored_scores(
    customers: DataFrame, scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Join the CRM's ``segment`` and ``churn_probability`` and derive ``churn_predicted``; all null if unmatched."""
    joined = customers.join(
        scores.select("customer_id", "segment", "churn_probability"),
        "customer_id",
        "left",
    )
    return joined.withColumn("churn_predicted", churn_prediction(threshold))


def segment_profiles(customers: DataFrame) -> DataFrame:
    """Compute customer count and mean recency, frequency and spend per segment."""
    # Use exact sums so that floating-point error cannot break ties between equal means.
    means = [
        (money_sum(name) * 100).cast("double") / (F.count("*") * 100)
        for name in RFM_MEASURES
    ]
    return (
        customers.filter(F.col("segment").isNotNull())
        .groupBy(F.col("segment").cast("smallint").alias("segment"))
        .agg(
            F.count("*").alias("customers"),
            *[mean.alias(f"avg_{name}") for name, mean in zip(RFM_MEASURES, means)],
        )
    )


def with_segment_scores(profiles: DataFrame) -> DataFrame:
    """Add ``score`` (frequency rank + spend rank - recency rank) and ``score_rank``, highest score first."""
    recency_rank, frequency_rank, monetary_rank = (
        _average_rank(F.col(f"avg_{name}")) for name in RFM_MEASURES
    )
    scored = profiles.coalesce(1).withColumn(
        "score", frequency_rank + monetary_rank - recency_rank
    )
    return scored.withColumn("score_rank", _average_rank(F.desc("score")))


def segment_names(
    customers: DataFrame, names: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Return each segment's profile, score and ``label``. Fractional or unnamed ranks get labels like ``Cluster 1.5``."""
    rank = F.col("score_rank")
    label_cases = [
        F.when(rank == position, name) for position, name in enumerate(names, start=1)
    ]
    label = F.coalesce(*label_cases, F.format_string("Cluster %.1f", rank))
    return with_segment_scores(segment_profiles(customers)).withColumn("label", label)


def with_labels(
    customers: DataFrame, names: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Add each customer's segment ``label``, or null if they have no segment. Reads ``customers`` twice."""
    labels = segment_names(customers, names).select("segment", "label")
    return customers.join(F.broadcast(labels), "segment", "left").select(
        *customers.columns, "label"
    )


def segment_sizes(customers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute customer count and ``extra_aggs`` per label, ranked by size with ``place`` 1 for the largest."""
    sizes = (
        _filter_labeled(customers)
        .groupBy("label")
        .agg(F.count("*").alias("customers"), *extra_aggs)
    )
    return sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("customers"), "label"))
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    """Return :func:`segment_sizes` with mean RFM measures and churn, rounded half to even to one decimal place."""
    measures = (*RFM_MEASURES, "churn")
    means = [
        rounded_mean(name, 1, half_even=True).cast("double").alias(f"avg_{name}")
        for name in measures
    ]
    return segment_sizes(customers, *means)


def segment_points(customers: DataFrame) -> DataFrame:
    """Select the data points for the recency vs. spend scatter plot."""
    return _filter_labeled(customers).select(
        "customer_id", "label", "recency", "monetary"
    )


def sample_segment_points(
    customers: DataFrame, samples_per_label: int = 200, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of points per label; ``weight`` is the number of customers each represents."""
    points = segment_points(customers)
    sampled = top_per_group(
        points,
        ["label"],
        [F.xxhash64(F.lit(seed), "customer_id"), "customer_id"],
        samples_per_label,
    )
    weight = F.col("customers") / F.least("customers", F.lit(samples_per_label))
    return sampled.join(_label_counts(customers), "label").select(
        *points.columns, weight.alias("weight")
    )


def top_products(lines: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per label, with the share of the label's customers who bought each."""
    purchases = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )
    products = (
        purchases.join(
            _filter_labeled(customers).select("customer_id", "label"), "customer_id"
        )
        .groupBy("label", "stock_code")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("buyers"),
        )
    )
    top_sellers = top_per_group(
        products, ["label"], [F.desc("revenue"), "stock_code"], top_n
    )
    buyer_share = (F.col("buyers") / F.col("customers")).alias("buyer_share")
    return top_sellers.join(_label_counts(customers), "label").select(
        "label", "stock_code", "place", "revenue", "units", "buyers", buyer_share
    )


def _filter_labeled(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("label").isNotNull())


def _label_counts(customers: DataFrame) -> DataFrame:
    return (
        _filter_labeled(customers).groupBy("label").agg(F.count("*").alias("customers"))
    )


def _average_rank(order_by: Column) -> Column:
    """Return the 1-based rank, assigning tied rows the average of their positions."""
    window = Window.orderBy(order_by)
    return (F.rank().over(window) + F.count("*").over(window)) / 2

"""Feature drift detection using the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_FEATURES
from tillsight.operators.ranking import with_running_totals
from tillsight.session import checkpoint

BINS = 10
# Values are rounded to DECIMAL_PLACES before comparison, and bin shares are floored at MIN_BIN_SHARE.
DECIMAL_PLACES = 6
MIN_BIN_SHARE = 1e-4


def feature_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    bins: int = BINS,
) -> DataFrame:
    """Return one row per feature and bin with its ``upper_edge``, both customer counts, and the feature's ``psi``.

    Bin edges are the distinct exact quantiles of the baseline, and the last bin is unbounded. A PSI above
    about 0.25 is a common signal to retrain. An empty baseline returns no rows.
    """

    def unpivot_features(customers: DataFrame, is_baseline: bool) -> DataFrame:
        rounded = customers.select(
            *[
                F.round(F.col(name).cast("double"), DECIMAL_PLACES).alias(name)
                for name in features
            ]
        )
        return rounded.unpivot([], list(features), "feature", "value").withColumn(
            "is_baseline", F.lit(is_baseline)
        )

    grouped = (
        unpivot_features(baseline, True)
        .union(unpivot_features(current, False))
        .groupBy("feature", "value")
    )
    count_filters = {
        "baseline_customers": F.col("is_baseline"),
        "current_customers": ~F.col("is_baseline"),
    }
    counts = checkpoint(
        grouped.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ]
        )
    )

    ranked = with_running_totals(
        counts, ["feature"], ["value"], {"rows": F.col("baseline_customers")}
    )
    # SQL template for the number of quantile positions, ceil(n * i / bins), at or before a given row position.
    quantile_count_sql = f"least(({{}}) * {bins} DIV nullif(total_rows, 0), {bins - 1})"
    is_edge = f"{quantile_count_sql.format('running_rows')} > {quantile_count_sql.format('running_rows - baseline_customers')}"
    # One row per feature, with fewer than ``bins`` edges.
    edges = (
        ranked.filter(is_edge)
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")).alias("edges"))
    )
    edges = checkpoint(edges)

    bin_no = F.size(F.filter("edges", lambda edge: edge < F.col("value"))) + 1
    binned_values = counts.join(F.broadcast(edges), "feature").select(
        "feature", "edges", bin_no.alias("bin"), *count_filters
    )
    # Add a zero-count row for the last bin, the only one that can be empty in both inputs.
    last_bin = edges.select(
        "feature", "edges", F.size("edges") + 1, *[F.lit(0) for _ in count_filters]
    )
    upper_edge = F.try_element_at("edges", "bin").alias("upper_edge")
    bin_counts = (
        binned_values.union(last_bin)
        .groupBy("feature", "bin", upper_edge)
        .agg(*[F.sum(name).alias(name) for name in count_filters])
    )

    feature_window = Window.partitionBy("feature")

    def bin_share(name: str) -> Column:
        return F.greatest(
            F.try_divide(name, F.sum(name).over(feature_window)), F.lit(MIN_BIN_SHARE)
        )

    baseline_share, current_share = map(bin_share, count_filters)
    psi_terms = bin_counts.withColumn(
        "psi", (current_share - baseline_share) * F.log(current_share / baseline_share)
    )
    return psi_terms.withColumn("psi", F.sum("psi").over(feature_window))

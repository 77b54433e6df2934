"""Job that clusters customers into segments and labels them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.defaults import SEED
from tillsight.models.kmeans import NUM_INITS
from tillsight.models.segmentation import (
    CANDIDATE_KS,
    choose_segments,
    standardize,
    with_segments,
)
from tillsight.operators.segments import segment_summary, with_labels
from tillsight.plans.outputs import SEGMENTED_CUSTOMERS, write_report
from tillsight.sources.tables import write_table

log = logging.getLogger(__name__)


def segment_customers(
    features: DataFrame,
    output: str,
    candidate_ks: Sequence[int] = CANDIDATE_KS,
    starts: int = NUM_INITS,
    seed: int = SEED,
    *,
    log_scale: bool = False,
) -> DataFrame:
    """Overwrite and return the segmented table: all ``features`` columns plus ``segment`` and ``label``.

    The inertia and silhouette score for each k, and a summary of each label, are written as reports.
    ``log_scale`` log-transforms the features before clustering so that outliers do not dominate the segments.
    """
    scaled_features = standardize(features, log_scale=log_scale)
    selection = choose_segments(scaled_features, candidate_ks, starts, seed)
    if selection.centers is None:
        raise ValueError(
            f"Segmenting needs more than {min(candidate_ks)} customers with different measures"
        )
    log.info("%d segments separate best", len(selection.centers))
    write_report(selection.comparison, output, "segment_counts")
    labeled = with_labels(
        with_segments(scaled_features, selection.centers).select(
            *features.columns, "segment"
        )
    )
    stored = write_table(labeled, f"{output}/{SEGMENTED_CUSTOMERS}")
    write_report(segment_summary(stored), output, "segment_summary")
    return stored

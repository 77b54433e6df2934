from collections import Counter
from decimal import Decimal

import numpy as np

from tests.helpers import frame, collect_by_key, run_sql
from tillsight.operators.segments import (
    sample_segment_points,
    segment_names,
    segment_summary,
    with_labels,
)
from tillsight.queries.segments import segment_points_sample
from tillsight.queries.segments_sql import LABELED_CUSTOMERS
from tillsight.schemas import MONEY_TYPE

SEGMENTED_SCHEMA = {
    "segment": "smallint",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": MONEY_TYPE,
    "churn": "int",
}
POINT_SCHEMA = {
    "customer_id": "string",
    "label": "string",
    "recency": "bigint",
    "monetary": "int",
}
TIED_SEGMENTS = [
    (0, 10, 5, Decimal(200), 0),
    (1, 30, 9, Decimal("300.10"), 1),
    (2, 20, 1, Decimal(100), 0),
]


def test_tied_segments_share_a_label_and_are_aggregated_together(spark):
    customers = frame(
        spark, SEGMENTED_SCHEMA, [*TIED_SEGMENTS, (None, 1, 99, Decimal(999), 0)]
    )
    labels = collect_by_key(segment_names(customers), "segment")
    assert {segment: (row.score, row.label) for segment, row in labels.items()} == {
        0: (3, "Cluster 1.5"),
        1: (3, "Cluster 1.5"),
        2: (0, "Em risco"),
    }
    assert sorted(map(tuple, segment_summary(with_labels(customers)).collect())) == [
        ("Cluster 1.5", 2, 20.0, 7.0, 250.0, 0.5, 1),
        ("Em risco", 1, 20.0, 1.0, 100.0, 0.0, 2),
    ]


def test_labels_are_assigned_by_rank_not_segment_id(spark):
    rows = [
        (segment, rank, 10 - rank, Decimal(10 - rank), 0)
        for rank, segment in enumerate([7, 0, 3, -1, 2])
    ]
    labels = segment_names(frame(spark, SEGMENTED_SCHEMA, rows)).select(
        "segment", "label"
    )
    assert dict(labels.collect()) == {
        7: "Champions",
        0: "Leais",
        3: "Em risco",
        -1: "Perdidos",
        2: "Cluster 5.0",
    }


def test_equal_means_tie_regardless_of_segment_size(spark):
    rows = [(0, 1, 1, Decimal("0.10"), 0)] * 3 + [(1, 1, 1, Decimal("0.10"), 0)] * 7
    assert {
        row.label
        for row in segment_names(frame(spark, SEGMENTED_SCHEMA, rows)).collect()
    } == {"Cluster 1.5"}


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [(str(index), "big", index, 1) for index in range(3_000)] + [
        ("x", "small", 1, 1),
        ("y", None, 1, 1),
    ]
    sample = collect_by_key(
        sample_segment_points(frame(spark, POINT_SCHEMA, rows)), "customer_id"
    )
    assert Counter((row.label, row.weight) for row in sample.values()) == {
        ("big", 15.0): 200,
        ("small", 1.0): 1,
    }
    quantiles = (
        np.sort([row.recency for row in sample.values() if row.label == "big"]) / 3_000
    )
    assert np.abs(quantiles - np.linspace(0, 1, 200)).max() < 0.12

    reordered = frame(spark, POINT_SCHEMA, rows[::-1]).repartition(7)
    assert collect_by_key(sample_segment_points(reordered), "customer_id") == sample
    assert (
        collect_by_key(sample_segment_points(reordered, seed=1), "customer_id")
        != sample
    )


def test_weighted_sample_of_real_customers_represents_population(spark, data):
    population = {row["customer_id"]: row for row in run_sql(data, LABELED_CUSTOMERS)}
    sample = collect_by_key(segment_points_sample(spark, data), "customer_id")
    segment_sizes = Counter(row["label"] for row in population.values())
    assert Counter(row.label for row in sample.values()) == {
        label: min(size, 200) for label, size in segment_sizes.items()
    }
    assert round(sum(row.weight for row in sample.values())) == len(population)
    assert all(
        population[customer_id]["monetary"] == row.monetary
        for customer_id, row in sample.items()
    )

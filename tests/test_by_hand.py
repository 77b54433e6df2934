"""Small test cases with expected results computed by hand, independently of the library and its SQL."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import at, frame, make_line, create_lines_df
from tillsight.models.segmentation import Z_SCORES, cluster_inertia
from tillsight.operators import evaluation, features, segments
from tillsight.operators.cleaning import clean_transactions
from tillsight.operators.drift import feature_drift
from tillsight.schemas import PREDICTION_SCHEMA, SCORED_CUSTOMER_SCHEMA

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2023, month, 1) for month in range(1, 6))


def rows(df, *sort_columns) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*sort_columns).collect()]


def close(expected: list[tuple]) -> list:
    return [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def sales(spark):
    """Return cleaned purchases for Ann (January, May), Bob (January) and Cy (March). The cutoff is 9 February."""
    purchases = [
        make_line("ann", "2023-01-10", price="10.00", invoice="1"),
        make_line("ann", "2023-05-10", price="5.00", invoice="2", stock_code="B"),
        make_line("bob", "2023-01-20", price="20.00", invoice="3"),
        make_line("cy", "2023-03-15", price="7.00", invoice="4"),
    ]
    return clean_transactions(create_lines_df(spark, purchases))


@pytest.fixture(scope="module")
def predictions(spark):
    scores_and_labels = [(0.9, 1), (0.8, 0), (0.4, 1), (0.4, 0), (0.1, 0)]
    january_rows = [
        (i, 1, "c", at("2023-01-05"), *pair) for i, pair in enumerate(scores_and_labels)
    ]
    return frame(
        spark,
        PREDICTION_SCHEMA,
        [*january_rows, (9, 1, "c", at("2023-02-05"), 0.3, None)],
    )


@pytest.fixture(scope="module")
def scored(spark):
    columns = (
        "customer_id",
        "label",
        "country",
        "monetary",
        "churn_probability",
        "churn_predicted",
    )
    customers = [
        ("ann", "top", "UK", Decimal(300), 0.9, 1),
        ("bob", "top", "UK", Decimal(100), 0.7, 1),
        ("cy", "low", "UK", Decimal(900), 0.1, 0),
        ("di", "low", None, Decimal(50), 0.8, 1),
    ]
    return frame(
        spark,
        SCORED_CUSTOMER_SCHEMA,
        [dict(zip(columns, customer)) for customer in customers],
    )


def test_invoice_level_features(spark):
    orders = [
        ("1", "01-01", 2),
        ("1", "01-09", 4),
        ("2", "01-02", 1),
        ("3", "01-04", 2),
        ("4", "01-13", 3),
    ]
    lines = [
        make_line(when=f"2023-{day}", quantity=quantity, invoice=invoice)
        for invoice, day, quantity in orders
    ]
    result_df = features.invoice_level_features(
        clean_transactions(create_lines_df(spark, lines))
    )
    # The order totals are 6, 1, 2 and 3 GBP, with gaps of 1, 2 and 9 days between orders.
    assert rows(result_df, "customer_id") == [("1", 4, 3.0, 6, 1.25, 4.0, 2.0)]


def test_gains_by_decile(predictions):
    assert rows(evaluation.gains_by_decile(predictions), "decile") == close(
        [
            (1, 1, 1, 0.9, 1, 2.5, 0.5),
            (3, 1, 0, 0.8, 0, 0, 0.5),
            (5, 1, 1, 0.4, 1, 2.5, 1),
            (7, 1, 0, 0.4, 0, 0, 1),
            (9, 1, 0, 0.1, 0, 0, 1),
        ]
    )


def test_performance_by_month(predictions):
    classified_df = predictions.withColumn(
        "churn_predicted", evaluation.churn_prediction()
    )
    january, february = rows(
        evaluation.performance_by_month(classified_df), "month_start"
    )
    # Of the six positive-negative pairs, four are concordant and one is tied; TP = FN = FP = 1.
    assert january[1:] == pytest.approx((5, 0.52, 5, 0.4, 0.75, 0.5))
    assert february == (FEBRUARY, 1, 0.3, 0, None, None, None)


@pytest.mark.parametrize(
    ("min_recall", "expected"),
    [(0.5, (0.9, 1, 0, 1.0, 0.5)), (0.9, (0.4, 2, 2, 0.5, 1.0))],
)
def test_threshold_for_recall(predictions, min_recall, expected):
    counts_df = evaluation.counts_by_threshold(predictions)
    assert (
        evaluation.threshold_for_recall(counts_df, min_recall=min_recall).first()
        == expected
    )


def test_top_products_by_segment(sales, scored):
    assert rows(segments.top_products(sales, scored), "label", "place") == [
        ("low", "A", 1, 7, 1, 1, 0.5),
        ("top", "A", 1, 30, 2, 2, 1.0),
        ("top", "B", 2, 5, 1, 1, 0.5),
    ]


def test_cluster_inertia(spark):
    points = [
        (0, 0.0, 0.0, 0.0),
        (0, 2.0, 4.0, 0.0),
        (1, 5.0, 5.0, 5.0),
        (None, 9.0, 9.0, 9.0),
    ]
    result_df = cluster_inertia(
        frame(
            spark, {"segment": "smallint", **dict.fromkeys(Z_SCORES, "double")}, points
        )
    )
    assert rows(result_df, "segment") == close(
        [(0, 2, 1, 2, 0, 10, 10), (1, 1, 5, 5, 5, 0, 10)]
    )


def test_feature_drift(spark):
    baseline_df, current_df = (
        frame(spark, {"x": "double"}, zip(values))
        for values in ([1, 2, 3, 4], [2.0000004, 3, 4, 9])
    )
    # Bin proportions shift from (1/2, 1/2) to (1/4, 3/4).
    psi = -0.25 * math.log(0.5) + 0.25 * math.log(1.5)
    drift_df = feature_drift(baseline_df, current_df, ["x"], bins=2)
    assert rows(drift_df, "bin") == close(
        [("x", 1, 2.0, 2, 1, psi), ("x", 2, None, 2, 3, psi)]
    )

import math
import random
from bisect import bisect_left
from decimal import Decimal

import pandas as pd
import pytest

from tests.helpers import at, frame, make_line, create_lines_df
from tillsight.operators.cleaning import clean_transactions, validation_report
from tillsight.operators.features import churn_rate, customer_rfm, model_inputs
from tillsight.operators.quintiles import with_rfm_scores
from tillsight.queries.customers import approx_rfm_scores
from tillsight.schemas import CUSTOMER_FEATURES_SCHEMA, MONEY_TYPE

RFM_SCHEMA = {
    "customer_id": "string",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": MONEY_TYPE,
}

SALES = [
    make_line(
        customer,
        invoice_date,
        quantity,
        price,
        invoice=invoice,
        stock_code=code,
        country=country,
    )
    for invoice, code, quantity, invoice_date, price, customer, country in [
        ("1001", "A", 2, "2011-01-10 10:00", "5.00", "10", "UK"),
        ("1001", "B", 1, "2011-01-10 10:00", "20.00", "10", "UK"),
        ("1002", "A", 4, "2011-12-09 12:00", "5.00", "10", "France"),
        ("1003", "A", 1, "2011-11-01 23:00", "5.00", "9", "UK"),
        ("1004", "C", 3, "2011-12-03 01:00", "15.00", "9", "France"),
        ("1005", "B", 1, "2011-09-10 13:00", "20.00", "11", "Spain"),
        ("1006", "A", 2, "2011-09-10 12:00", "5.00", "12", "UK"),
        ("1006", "A", 2, "2011-09-10 12:00", "5.00", "12", "UK"),
        (None, "C", 1, "2011-03-01 09:00", "15.00", "13", "Germany"),
        ("c1007", "C", 6, "2011-06-01 09:00", "15.00", "13", "Germany"),
        ("C1008", "A", 1, "2011-12-20 09:00", "5.00", "10", "UK"),
        ("1009", "A", 0, "2011-12-01 09:00", "5.00", "9", "UK"),
        ("1010", "A", 1, "2011-12-01 09:00", "0.00", "9", "UK"),
        ("1011", "A", 1, "2011-12-01 09:00", "5.00", None, "UK"),
        ("1012", "A", 1, None, "5.00", "never dated", "UK"),
    ]
]


def test_removed_lines_are_counted_under_first_failed_rule(spark):
    line_failing_all_rules = make_line(None, quantity=None, price=None, invoice="C1")
    assert tuple(
        validation_report(
            create_lines_df(spark, [*SALES, line_failing_all_rules])
        ).first()
    ) == (16, 2, 1, 1, 1, 5, 11, 5 / 16)


@pytest.mark.parametrize(("window_days", "churned"), [(90, 2), (89, 3), (192, 0)])
def test_churn_window_is_strict(spark, window_days, churned):
    summary = churn_rate(
        customer_rfm(clean_transactions(create_lines_df(spark, SALES))), window_days
    )
    assert tuple(summary.first()) == (at("2011-12-10 12:00"), 5, churned, churned / 5)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("count", [2, 3, 7, 8, 204])
def test_quintiles_match_pandas(spark, count):
    rng = random.Random(count)
    recencies = (
        rng.choices(range(1, 60), k=count)
        if count > 100
        else rng.sample(range(1, 60), count)
    )
    rows = [
        (str(n), days, rng.randint(0, 3), Decimal(rng.randint(1, 9)))
        for n, days in enumerate(recencies)
    ]
    pandas_df = pd.DataFrame(sorted(rows), columns=list(RFM_SCHEMA)).astype(
        {"monetary": float}
    )
    scores = sorted(with_rfm_scores(frame(spark, RFM_SCHEMA, rows)).collect())
    assert [row.r_score for row in scores] == list(
        5 - pd.qcut(pandas_df.recency, 5, labels=False)
    )
    for score_col, metric_col in [("f_score", "frequency"), ("m_score", "monetary")]:
        ranks = pandas_df[metric_col].argsort(kind="stable").argsort()
        assert [row[score_col] for row in scores] == list(
            1 + pd.qcut(ranks, 5, labels=False)
        )


def test_single_customer_is_scored(spark):
    assert with_rfm_scores(frame(spark, RFM_SCHEMA, [("1", 1, 1, Decimal(1))])).first()[
        4:
    ] == (5, 1, 1, 7)


def test_missing_model_inputs_become_zero(spark):
    schema = {"customer_id": "string", "a": "int", "b": "double", "churn": "int"}
    df = frame(spark, schema, [("1", None, math.nan, 1)])
    assert tuple(model_inputs(df, ["b", "a"]).first()) == ("1", 0.0, 0.0, 1)


def test_approximate_scores_are_within_rank_tolerance(spark, data):
    rows = approx_rfm_scores(spark, data).collect()
    tolerance = 0.005 * len(rows) + 2

    def rank_to_quintile(rank: float) -> int:
        return min(5, max(1, math.ceil(5 * (rank - 1) / (len(rows) - 1))))

    quintile_getters = {
        "recency": lambda row: 6 - row.r_score,
        "frequency": lambda row: row.f_score,
        "monetary": lambda row: row.m_score,
    }
    for metric_col, get_quintile in quintile_getters.items():
        values = sorted(row[metric_col] for row in rows)
        assignments = sorted({(row[metric_col], get_quintile(row)) for row in rows})
        assert len(assignments) == len(set(values))
        assert [pair[1] for pair in assignments] == sorted(
            pair[1] for pair in assignments
        )
        for value, quintile in assignments:
            rank = bisect_left(values, value) + 1
            assert (
                rank_to_quintile(rank - tolerance)
                <= quintile
                <= rank_to_quintile(rank + tolerance)
            )

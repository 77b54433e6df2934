import math
from decimal import ROUND_HALF_UP, Decimal

from tests.helpers import frame, collect_by_key
from tillsight.queries import churn, customers


def test_net_rfm_scores_rank_net_spend_and_preserve_r_and_f_scores(spark, tiny_data):
    net = collect_by_key(customers.net_customer_value(spark, tiny_data), "customer_id")
    gross = collect_by_key(customers.rfm_scores(spark, tiny_data), "customer_id")
    rows = collect_by_key(customers.net_rfm_scores(spark, tiny_data), "customer_id")
    assert rows.keys() == gross.keys() and any(
        row.monetary < row.gross_monetary for row in rows.values()
    )
    for rank, customer_id in enumerate(
        sorted(
            net, key=lambda customer_id: (net[customer_id].net_monetary, customer_id)
        )
    ):
        row = rows[customer_id]
        assert (row.gross_monetary, row.monetary) == (
            net[customer_id].monetary,
            net[customer_id].net_monetary,
        )
        assert row.m_score == max(1, math.ceil(5 * rank / (len(net) - 1)))
        assert (row.r_score, row.f_score) == (
            gross[customer_id].r_score,
            gross[customer_id].f_score,
        )


def test_retention_targets_are_ranked_by_churn_probability_times_net_spend(
    spark, tiny_data
):
    net = collect_by_key(customers.net_customer_value(spark, tiny_data), "customer_id")
    spend_at_risk = {}
    for row in churn.forecast_churn(spark, tiny_data).collect():
        probability = Decimal(str(row.churn_probability)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        expected_loss = net[row.customer_id].net_monetary * probability
        spend_at_risk[row.customer_id] = expected_loss.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    expected = sorted(spend_at_risk.items(), key=lambda item: (-item[1], item[0]))[:20]
    targets = (
        churn.forecast_retention_targets(spark, tiny_data).orderBy("place").collect()
    )
    assert [(row.customer_id, row.spend_at_risk) for row in targets] == expected

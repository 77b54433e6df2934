import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.helpers import frame, collect_by_key, pairwise_auc
from tillsight.operators import evaluation

SCORED_SCHEMA = {"churn_probability": "double", "churn": "int"}
SAMPLE_PREDICTIONS = [
    (0.9, 1),
    (0.8, 1),
    (0.6, 1),
    (0.6, 0),
    (0.3, 0),
    (0.1, 0),
    (None, 1),
    (0.99, None),
]


def test_metrics_match_hand_computed_values(spark):
    predictions = frame(spark, SCORED_SCHEMA, SAMPLE_PREDICTIONS)
    threshold_counts = evaluation.counts_by_threshold(predictions)
    assert tuple(evaluation.roc_auc(threshold_counts).first()) == pytest.approx(
        (3, 3, 17 / 18)
    )
    assert tuple(evaluation.best_threshold(threshold_counts).first()) == pytest.approx(
        (0.6, 0.75, 1, 6 / 7)
    )

    classified_df = predictions.withColumn(
        "churn_predicted", evaluation.churn_prediction(0.6)
    )
    cells = sorted(map(tuple, evaluation.confusion_matrix(classified_df).collect()))
    assert cells == [(0, 0, 2), (0, 1, 1), (1, 0, 0), (1, 1, 3)]
    report = collect_by_key(evaluation.classification_report(classified_df), "entry")
    assert report["Ativo"][1:] == pytest.approx((1, 2 / 3, 0.8, 3))
    assert report["accuracy"][1:] == pytest.approx((5 / 6, 5 / 6, 5 / 6, 6))


def test_best_threshold_is_lowest_when_there_are_no_positives(spark):
    threshold_counts = evaluation.counts_by_threshold(
        frame(spark, SCORED_SCHEMA, [(0.2, 0), (0.7, 0)])
    )
    assert tuple(evaluation.best_threshold(threshold_counts).first()) == (0.2, 0, 0, 0)
    assert evaluation.roc_auc(threshold_counts).first().auc is None


@pytest.mark.usefixtures("many_partitions")
def test_auc_matches_pairwise_definition_and_mllib(spark):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(3_000) < 0.4, 0.5, rng.random(3_000))
    labels = (rng.random(3_000) < scores).astype(int)
    predictions = frame(spark, SCORED_SCHEMA, zip(scores.tolist(), labels.tolist()))
    auc = evaluation.roc_auc(evaluation.counts_by_threshold(predictions)).first().auc
    mllib_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="churn", numBins=0
    )
    assert auc == pytest.approx(pairwise_auc(scores, labels))
    assert auc == pytest.approx(mllib_evaluator.evaluate(predictions))

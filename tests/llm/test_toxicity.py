import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, pairwise_auc
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, stored, table
from tillsight.llm.queries import toxicity_scores
from tillsight.llm.toxicity import PENALTY, hash_ngrams, train_toxicity, with_toxicity

# Made-up insults.
INSULTS = ["gruxwhap", "QUAXTHIP", "whuzzgax"]
TEXTS = [prose(i, 30) + f" {INSULTS[i % 3]}" * (i % 4 == 0) for i in range(120)]
LABELS = [(i, None, int(i % 4 == 0)) for i in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 1, 1), (1, 1, None), (0, 1, 0), (555, 1, 1)]
    return train_toxicity(
        documents(spark, enumerate(TEXTS)),
        table(spark, "labels", LABELS + invalid_labels),
    )


def test_weights_minimize_regularized_loss_on_scaled_features(model):
    doc_ngrams = [np.unique(hash_ngrams(text)) for text in TEXTS]
    is_toxic = np.array([label for _, _, label in LABELS]) == 1
    all_ngrams = np.unique(np.concatenate(doc_ngrams))
    has_ngram = np.array([np.isin(all_ngrams, ngrams) for ngrams in doc_ngrams])
    toxic_counts = has_ngram[is_toxic].sum(axis=0) + 1
    clean_counts = has_ngram[~is_toxic].sum(axis=0) + 1
    feature_indices = np.searchsorted(all_ngrams, model.grams)
    log_ratios = np.log(
        toxic_counts / toxic_counts.sum() / (clean_counts / clean_counts.sum())
    )[feature_indices]
    residuals = (
        1
        / (
            1
            + np.exp(-(has_ngram[:, feature_indices] @ model.weights) - model.intercept)
        )
        - is_toxic
    )
    gradient = (
        residuals @ (has_ngram[:, feature_indices] * log_ratios)
        + PENALTY * np.array(model.weights) / log_ratios
    )
    assert (
        len(feature_indices) > 50
        and np.abs(gradient).max() < 0.02
        and abs(residuals.sum()) < 0.02
    )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_DOCS, (1, EDGE_CASE_DOCS[-1][1] + " Quaxthip"), (2, "gruxwhap")]
    scored = with_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.predicted) == [1, 2]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([1, 1], 1), ([0], 0), ([0, 0, 0, 1, 1], 0.25)]
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, labels, score
):
    docs_df = documents(spark, enumerate("abcdd"))
    fitted_model = train_toxicity(
        docs_df,
        table(spark, "labels", [(i, 1, label) for i, label in enumerate(labels)]),
    )
    assert with_toxicity(docs_df, fitted_model).agg(F.collect_set("score")).first()[
        0
    ] == [pytest.approx(score)]


def test_duplicate_rows_do_not_change_model(spark, model):
    docs_df = documents(spark, [*enumerate(TEXTS), *[(4, TEXTS[4])] * 60])
    retrained = train_toxicity(docs_df, table(spark, "labels", LABELS))
    assert retrained.grams == model.grams and retrained.weights == pytest.approx(
        model.weights, abs=1e-4
    )


def test_training_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, enumerate(TEXTS))
    train_toxicity(
        docs_df.mapInArrow(count_rows, docs_df.schema), table(spark, "labels", LABELS)
    )
    assert rows_read.value == len(TEXTS)


def test_held_out_scores_meet_auc_and_accuracy_thresholds(spark, data):
    rows = collect_by_key(toxicity_scores(spark, data), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
    labeled_rows = [
        (rows[label["doc_id"]], label["toxic"]) for label in stored(data, "labels")
    ]
    held_out = [(row, toxic) for row, toxic in labeled_rows if row.held_out]
    assert (
        pairwise_auc(
            [row.score for row, _ in held_out], [toxic for _, toxic in held_out]
        )
        >= 0.85
    )
    assert np.mean([row.predicted == toxic for row, toxic in held_out]) >= 0.92

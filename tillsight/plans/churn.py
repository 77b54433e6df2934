"""Jobs that train, evaluate, save and apply churn models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_FEATURES, CHURN_WINDOW_DAYS, SEED
from tillsight.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    fit_boosted_trees,
    fit_many,
)
from tillsight.models.churn import (
    FORWARD_SETTINGS,
    ChurnModel,
    feature_importance,
    fit_forward_model,
    held_out_aucs,
)
from tillsight.models.sampling import (
    class_balance,
    held_out_rows,
    oversample,
    training_rows,
    with_split,
)
from tillsight.models.trees import BoostedTrees, probabilities
from tillsight.models.tuning import NUM_TRIALS, sample_settings, search_settings
from tillsight.operators import evaluation
from tillsight.operators.cleaning import clean_transactions
from tillsight.operators.drift import feature_drift
from tillsight.operators.features import churn_features, customer_features, model_inputs
from tillsight.operators.history import forward_labels, rolling_labels
from tillsight.plans.outputs import (
    CHURN_BACKTEST,
    CHURN_FORECAST,
    CHURN_MODEL,
    FORECAST_MODEL,
    FORWARD_CHURN,
    SCORED_CUSTOMERS,
    write_report,
)
from tillsight.session import checkpoint, create_small_dataframe
from tillsight.sources.tables import write_table

log = logging.getLogger(__name__)

BACKTEST_CUTOFFS = 4


@dataclass(frozen=True)
class ChurnRun:
    """Training job result: the saved ``model``, the ``scored`` table and the train/test ``split``."""

    model: ChurnModel
    scored: DataFrame
    split: DataFrame


def train_and_score(
    customers: DataFrame,
    output: str,
    *,
    tune: bool = False,
    trials: int = NUM_TRIALS,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = CHURN_FEATURES,
    seed: int = SEED,
) -> ChurnRun:
    """Split and oversample the data, optionally tune, then fit, evaluate and save a model and score all customers.

    The default features leak the target because recency defines churn, and the threshold is selected
    on the test set. The reported metrics therefore only confirm that training works; use
    :func:`predict_forward_churn` to measure predictive performance.
    """
    spark = customers.sparkSession
    split = with_split(model_inputs(customers, features))
    for row in write_report(class_balance(split), output, "class_balance").collect():
        log.info(
            "Class %d: %d training rows, %d after balancing",
            row.churn,
            row.train_rows,
            row.balanced_rows,
        )
    balanced = checkpoint(oversample(training_rows(split), features, seed=seed))
    if tune:
        search = search_settings(
            balanced, sample_settings(trials, seed), features, seed=seed
        )
        best_trial = (
            write_report(search.trials, output, "tuning_trials")
            .filter("is_best")
            .first()
        )
        log.info(
            "Trial %d is the best, with a cross-validated AUC of %s",
            best_trial.trial,
            best_trial.mean_auc,
        )
        settings = search.best
    log.info("Fitting with %s", settings)
    ensemble = fit_boosted_trees(balanced, features, settings, seed)

    test_scores = checkpoint(
        ensemble.transform(held_out_rows(split)).select("churn", "churn_probability")
    )
    threshold_counts = checkpoint(evaluation.counts_by_threshold(test_scores))
    model = ChurnModel.with_best_threshold(ensemble, threshold_counts)
    predictions = test_scores.withColumn(
        "churn_predicted", evaluation.churn_prediction(model.threshold)
    )
    auc = (
        write_report(evaluation.roc_auc(threshold_counts), output, "test_auc")
        .first()
        .auc
    )
    log.info(
        "Test AUC %s; churn is predicted from a probability of %.4f",
        auc,
        model.threshold,
    )
    write_report(evaluation.roc_curve(threshold_counts), output, "roc_curve")
    write_report(evaluation.confusion_matrix(predictions), output, "confusion_matrix")
    write_report(
        evaluation.classification_report(predictions), output, "classification_report"
    )
    write_report(feature_importance(spark, ensemble), output, "feature_importance")

    model.save(spark, f"{output}/{CHURN_MODEL}")
    return ChurnRun(
        model,
        write_table(model.score(customers), f"{output}/{SCORED_CUSTOMERS}"),
        split,
    )


def score_with_saved_model(
    customers: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score customers with a saved model, without retraining, then overwrite and return the scored table."""
    model = ChurnModel.load(customers.sparkSession, model_path)
    return write_table(model.score(customers), f"{output}/{SCORED_CUSTOMERS}")


def predict_forward_churn(
    transactions: DataFrame,
    output: str,
    window_days: int = CHURN_WINDOW_DAYS,
    settings: BoostingSettings = FORWARD_SETTINGS,
    seed: int = SEED,
) -> DataFrame:
    """Predict which customers made no purchase in the last ``window_days``, using only earlier behaviour.

    The test AUC is reported alongside a recency-ranking baseline, which a useful model must beat.
    """
    split = with_split(forward_labels(clean_transactions(transactions), window_days))
    ensemble = fit_forward_model(training_rows(split), CHURN_FEATURES, settings, seed)
    return _write_forward_scores(ensemble, split, output)


def forecast_churn(
    transactions: DataFrame,
    output: str,
    window_days: int = CHURN_WINDOW_DAYS,
    settings: BoostingSettings = FORWARD_SETTINGS,
    seed: int = SEED,
) -> ChurnRun:
    """Train and save the :func:`predict_forward_churn` model, then forecast churn for the next window.

    The forecast table holds the current features, scored by the model reloaded from its saved files.
    The job fails if the training set is missing a class, since the forecast would be meaningless.
    """
    spark = transactions.sparkSession
    lines = clean_transactions(transactions)
    split = with_split(forward_labels(lines, window_days))
    ensemble = fit_boosted_trees(training_rows(split), CHURN_FEATURES, settings, seed)
    historical_scores = _write_forward_scores(ensemble, split, output)
    model_path = f"{output}/{FORECAST_MODEL}"
    ChurnModel.with_best_threshold(
        ensemble, evaluation.counts_by_threshold(held_out_rows(historical_scores))
    ).save(spark, model_path)
    model = ChurnModel.load(spark, model_path)
    forecast = write_table(
        model.score(customer_features(lines, window_days)), f"{output}/{CHURN_FORECAST}"
    )
    return ChurnRun(model, forecast, historical_scores)


def backtest(
    transactions: DataFrame,
    output: str,
    num_cutoffs: int = BACKTEST_CUTOFFS,
    window_days: int = CHURN_WINDOW_DAYS,
    settings: BoostingSettings = FORWARD_SETTINGS,
    seed: int = SEED,
) -> DataFrame:
    """Run a walk-forward backtest over the last ``num_cutoffs`` cutoffs, training each model on the previous cutoff.

    The report compares each cutoff's AUC with a recency-ranking baseline. A cutoff whose training
    set is missing a class is marked as ``skipped`` and is not scored.
    """
    labeled = checkpoint(
        rolling_labels(clean_transactions(transactions), num_cutoffs + 1, window_days)
    )
    num_classes_by_age = dict(
        labeled.groupBy("age").agg(F.count_distinct("churn")).collect()
    )
    valid_ages = [
        age for age in range(1, num_cutoffs + 1) if num_classes_by_age.get(age + 1) == 2
    ]
    probability = F.lit(None).cast("double")
    if valid_ages:
        models = fit_many(
            labeled,
            CHURN_FEATURES,
            [F.col("age") == age + 1 for age in valid_ages],
            [settings],
            seed,
        )
        probability = probabilities(
            models, F.array_position(F.lit(valid_ages), F.col("age")) - 1
        )[0]
    output_cols = (
        "cutoff",
        "customer_id",
        "recency",
        "frequency",
        "churn",
        probability.alias("churn_probability"),
        "age",
    )
    scored = write_table(
        labeled.filter(F.col("age").isin(valid_ages)).select(*output_cols),
        f"{output}/{CHURN_BACKTEST}",
    )

    group_cols = ["age", "cutoff", "score"]
    auc_names = {"churn_probability": "auc", "recency": "recency_auc"}
    unpivoted = scored.unpivot(
        ["age", "cutoff", "churn"], list(auc_names), "score", "churn_probability"
    )
    aucs = evaluation.roc_auc(
        evaluation.counts_by_threshold(unpivoted, group_cols), group_cols
    )
    aucs = (
        aucs.groupBy("age", "cutoff")
        .pivot("score", list(auc_names))
        .max("auc")
        .withColumnsRenamed(auc_names)
    )
    skip_flags = [(age, age not in valid_ages) for age in range(1, num_cutoffs + 1)]
    report = create_small_dataframe(
        labeled.sparkSession, skip_flags, {"age": "int", "skipped": "boolean"}
    ).join(aucs, "age", "left")
    for row in sorted(write_report(report, output, "backtest_auc").collect()):
        log.info("Backtest: %s", row.asDict())
    return scored.drop("age")


def report_drift(
    transactions: DataFrame, output: str, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Report drift between the forecast model's training features and the current features."""
    lines = clean_transactions(transactions)
    drift = feature_drift(
        forward_labels(lines, window_days), churn_features(lines, window_days)
    )
    return write_report(drift, output, "feature_drift")


def _write_forward_scores(
    ensemble: BoostedTrees, split: DataFrame, output: str
) -> DataFrame:
    scored = ensemble.transform(split).select(
        "customer_id", "split", "recency", "churn", "churn_probability"
    )
    stored = write_table(scored, f"{output}/{FORWARD_CHURN}")
    aucs = write_report(
        held_out_aucs(stored, ["churn_probability", "recency"]), output, "forward_auc"
    )
    log.info("Test AUC by score: %s", dict(aucs.select("model", "auc").collect()))
    return stored

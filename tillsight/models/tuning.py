"""Cross-validation and random search (Bergstra and Bengio, 2012) for the boosted churn model."""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_FEATURES, SEED
from tillsight.models.boosting import DEFAULT_SETTINGS, BoostingSettings, fit_many
from tillsight.models.sampling import NUM_FOLDS, with_folds
from tillsight.models.trees import probabilities
from tillsight.operators.evaluation import roc_auc, counts_by_threshold
from tillsight.session import create_small_dataframe, get_parallelism

NUM_TRIALS = 20

# Hyperparameters to tune, with their lower and upper bounds.
SEARCH_SPACE = {
    "n_estimators": (100, 500),
    "max_depth": (3, 8),
    "learning_rate": (0.01, 0.3),
    "subsample": (0.6, 1.0),
    "colsample": (0.6, 1.0),
    "scale_pos_weight": (1.0, 10.0),
}
_LOG_SCALE_PARAMS = {"learning_rate"}


@dataclass(frozen=True)
class SearchResult:
    """The results of all ``trials`` and the hyperparameters of the ``best`` trial."""

    trials: DataFrame
    best: BoostingSettings


def cross_validate(
    balanced_df: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate on oversampled rows, returning each stratified fold's size and held-out AUC, plus the mean AUC."""
    (results,) = _evaluate_folds(balanced_df, features, [settings], num_folds, seed)
    mean_auc = _mean_auc(results)
    total_rows = sum(result.n_rows for result in results)
    schema = {"fold": "int", "n_rows": "bigint", "positives": "bigint", "auc": "double"}
    rows = [
        (fold, *result, mean_auc, total_rows) for fold, result in enumerate(results)
    ]
    return create_small_dataframe(
        balanced_df.sparkSession,
        rows,
        {**schema, "mean_auc": "double", "total_rows": "bigint"},
    )


def sample_settings(
    num_trials: int = NUM_TRIALS, seed: int = SEED
) -> list[BoostingSettings]:
    """Draw independent, reproducible hyperparameter samples from :data:`SEARCH_SPACE`."""
    rng = random.Random(seed)

    def sample_param(name: str, low: float, high: float) -> float:
        if name in _LOG_SCALE_PARAMS:
            return math.exp(rng.uniform(math.log(low), math.log(high)))
        return (
            rng.randint(low, high) if isinstance(low, int) else rng.uniform(low, high)
        )

    candidates = [
        {name: sample_param(name, *bounds) for name, bounds in SEARCH_SPACE.items()}
        for _ in range(num_trials)
    ]
    return [BoostingSettings(**params) for params in candidates]


def search_settings(
    balanced_df: DataFrame,
    trials: Sequence[BoostingSettings],
    features: Sequence[str] = CHURN_FEATURES,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> SearchResult:
    """Cross-validate all ``trials`` on the same folds and select the highest mean AUC (first trial on a tie)."""
    aucs = [
        _mean_auc(results)
        for results in _evaluate_folds(balanced_df, features, trials, num_folds, seed)
    ]
    best_trial = max(range(len(trials)), key=lambda trial: aucs[trial] or 0.0)
    rows = [
        (
            trial,
            *[getattr(settings, name) for name in SEARCH_SPACE],
            auc,
            trial == best_trial,
        )
        for trial, (settings, auc) in enumerate(zip(trials, aucs))
    ]
    param_schema = {
        name: "int" if isinstance(low, int) else "double"
        for name, (low, _) in SEARCH_SPACE.items()
    }
    schema = {
        "trial": "int",
        **param_schema,
        "mean_auc": "double",
        "is_best": "boolean",
    }
    return SearchResult(
        create_small_dataframe(balanced_df.sparkSession, rows, schema),
        trials[best_trial],
    )


def _evaluate_folds(
    balanced_df: DataFrame,
    features: Sequence[str],
    trials: Sequence[BoostingSettings],
    num_folds: int,
    seed: int,
) -> list[list[Row]]:
    """Return ``n_rows``, ``positives`` and ``auc`` by trial and fold. All models train in shared passes over the data."""
    folds_df = with_folds(balanced_df, ("customer_id", "copy_no"), num_folds, seed)
    models = fit_many(
        folds_df,
        features,
        [F.col("fold") != fold for fold in range(num_folds)],
        trials,
        seed,
    )
    scored = (
        folds_df.repartitionByRange(
            get_parallelism(folds_df.sparkSession), "fold", "customer_id", "copy_no"
        )
        .withColumn("scores", probabilities(models, F.col("fold")))
        .select(
            "fold",
            "churn",
            F.posexplode_outer("scores").alias("trial", "churn_probability"),
        )
    )
    group_key = ["trial", "fold"]
    metrics = {
        (trial, fold): Row(n_rows=positives + negatives, positives=positives, auc=auc)
        for trial, fold, positives, negatives, auc in roc_auc(
            counts_by_threshold(scored, group_key), group_key
        ).collect()
    }
    empty_result = Row(n_rows=0, positives=0, auc=None)
    return [
        [metrics.get((trial, fold), empty_result) for fold in range(num_folds)]
        for trial in range(len(trials))
    ]


def _mean_auc(results: Sequence[Row]) -> float | None:
    aucs = [result.auc for result in results if result.auc is not None]
    return fmean(aucs) if aucs else None

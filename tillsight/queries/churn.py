"""Queries for training data preparation, churn model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_FEATURES
from tillsight.models import churn, sampling, tuning
from tillsight.models.boosting import fit_boosted_trees
from tillsight.models.trees import BoostedTrees
from tillsight.operators import features
from tillsight.operators.evaluation import counts_by_threshold
from tillsight.operators.history import forward_labels
from tillsight.operators.kpis import net_spend_at_risk
from tillsight.plans import churn as churn_jobs
from tillsight.plans.features import build_features, build_net_value
from tillsight.plans.outputs import CHURN_MODEL, read_report
from tillsight.plans.stages import StagedRun
from tillsight.queries.inputs import customers, raw_lines, valid_lines
from tillsight.session import checkpoint, new_scratch_path
from tillsight.sources.tables import read_input


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine numeric features and the churn label for each customer."""
    return features.churn_features(valid_lines(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 80/20 into training and test sets by row number."""
    return sampling.with_split(_churn_flags(spark, data_dir)).select(
        "customer_id", "row_no", "split", "churn"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 80/20 by first purchase date, so the test set holds the newest customers."""
    labeled_df = features.with_churn(
        customers(spark, data_dir, "recency", "first_purchase")
    ).drop("recency")
    return sampling.with_split(labeled_df, order_by=["first_purchase"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five shuffled folds, stratified by churn label."""
    return sampling.with_folds(_churn_flags(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in the test set, and in the training set before and after oversampling."""
    return sampling.class_balance(train_test_split(spark, data_dir))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class customer in the training set."""
    return sampling.minority_neighbours(
        sampling.training_rows(_split_features(spark, data_dir))
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SMOTE, interpolating synthetic rows between nearest neighbours."""
    return sampling.oversample(sampling.training_rows(_split_features(spark, data_dir)))


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the untuned boosted-tree model and score the test set."""
    split_df = _split_features(spark, data_dir)
    scored_df = _fit_untuned_model(split_df).transform(sampling.held_out_rows(split_df))
    return scored_df.select("customer_id", "churn", "churn_probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the nine features in the untuned model."""
    return churn.feature_importance(
        spark, _fit_untuned_model(_split_features(spark, data_dir))
    )


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the untuned model's AUC on each of five stratified folds of the balanced training set."""
    return tuning.cross_validate(checkpoint(smote_oversample(spark, data_dir)))


def tune_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 20-trial random hyperparameter search, reporting cross-validated AUC and flagging the best trial."""
    return tuning.search_settings(
        checkpoint(smote_oversample(spark, data_dir)), tuning.sample_settings()
    ).trials


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with both the in-memory model and a saved and reloaded copy."""
    output_dir = new_scratch_path(spark, "scoring")
    model_path = f"{output_dir}/{CHURN_MODEL}"
    split_df = _split_features(spark, data_dir)
    model = _fit_untuned_model(split_df)
    threshold_counts_df = counts_by_threshold(
        model.transform(sampling.held_out_rows(split_df))
    )
    churn.ChurnModel.with_best_threshold(model, threshold_counts_df).save(
        spark, model_path
    )

    scored_df = churn_jobs.score_with_saved_model(split_df, model_path, output_dir)
    threshold = F.lit(churn.ChurnModel.load(spark, model_path).threshold).alias(
        "threshold"
    )
    return model.transform(scored_df, "fitted_probability").select(
        "customer_id",
        "churn",
        "fitted_probability",
        "churn_probability",
        threshold,
        "churn_predicted",
    )


def train_and_score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job without tuning and return each customer's split, probability and prediction."""
    output_dir = new_scratch_path(spark, "churn")
    return _get_predictions(
        churn_jobs.train_and_score(
            build_features(raw_lines(spark, data_dir), output_dir), output_dir
        )
    )


def tuned_churn_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with full hyperparameter tuning and return predictions with best-trial metadata."""
    output_dir = new_scratch_path(spark, "churn")
    run = churn_jobs.train_and_score(
        build_features(raw_lines(spark, data_dir), output_dir), output_dir, tune=True
    )
    trials_df = read_report(spark, output_dir, "tuning_trials")
    best_trial = trials_df.filter("is_best").first()
    metadata_cols = {
        "trials": F.lit(trials_df.count()),
        "best_trial": F.lit(best_trial.trial),
        **{name: F.lit(best_trial[name]) for name in tuning.SEARCH_SPACE},
        "mean_auc": F.lit(best_trial.mean_auc).cast("double"),
        "saved_trees": F.lit(
            len(
                churn.ChurnModel.load(
                    spark, f"{output_dir}/{CHURN_MODEL}"
                ).ensemble.trees
            )
        ),
    }
    return _get_predictions(run).withColumns(metadata_cols)


def forward_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features as of 90 days ago, labeling customers with no purchase since then as churned."""
    return forward_labels(valid_lines(spark, data_dir))


def forward_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of no purchase in the next 90 days, using only historical features."""
    return churn_jobs.predict_forward_churn(
        raw_lines(spark, data_dir), new_scratch_path(spark, "forward")
    )


def forecast_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each current customer's 90-day churn probability, alongside their label and score for the last 90."""
    run = churn_jobs.forecast_churn(
        raw_lines(spark, data_dir), new_scratch_path(spark, "forecast")
    )
    column_renames = {"churn": "past_churn", "churn_probability": "past_probability"}
    past_df = run.split.drop("recency").withColumnsRenamed(column_renames)
    return run.scored.join(past_df, "customer_id", "left").select(
        "customer_id",
        F.col("recency").cast("double"),
        "split",
        "past_churn",
        "past_probability",
        "churn_probability",
        F.lit(run.model.threshold).alias("threshold"),
        "churn_predicted",
    )


def forecast_retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by expected loss: spend net of returns times forecast churn probability."""
    lines_df = raw_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "targets")
    forecast_df = churn_jobs.forecast_churn(lines_df, output_dir).scored.select(
        "customer_id", "churn_probability"
    )
    return net_spend_at_risk(
        forecast_df.join(build_net_value(lines_df, output_dir), "customer_id")
    )


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a year of quarterly retraining, scoring each quarter with the previous quarter's model."""
    return churn_jobs.backtest(
        raw_lines(spark, data_dir), new_scratch_path(spark, "backtest")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's distribution drift per bin, relative to the forecast model's training data."""
    return churn_jobs.report_drift(
        raw_lines(spark, data_dir), new_scratch_path(spark, "drift")
    )


def forward_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the forward churn model, where recency does not leak the label."""
    train_df = sampling.training_rows(
        sampling.with_split(forward_churn_labels(spark, data_dir))
    )
    return churn.feature_importance(spark, churn.fit_forward_model(train_df))


def compare_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest, boosted trees and a recency baseline on the same leakage-free test set."""
    return churn.compare_models(
        sampling.with_split(forward_churn_labels(spark, data_dir))
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from raw workbooks to insight documents, and return the final customer table."""
    files_df, replies_df = (
        read_input(spark, data_dir, name)
        for name in ("workbook_files", "insight_replies")
    )
    return StagedRun(
        spark, new_scratch_path(spark, "stages"), files_df, replies_df
    ).run_all()


def _get_predictions(run: churn_jobs.ChurnRun) -> DataFrame:
    threshold = F.lit(run.model.threshold).alias("threshold")
    return run.scored.join(
        run.split.select("customer_id", "split"), "customer_id"
    ).select(
        "customer_id",
        "split",
        "churn",
        "churn_probability",
        threshold,
        "churn_predicted",
    )


def _churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_churn(customers(spark, data_dir, "recency")).drop("recency")


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.with_split(churn_features(spark, data_dir))


def _fit_untuned_model(split_df: DataFrame) -> BoostedTrees:
    return fit_boosted_trees(
        checkpoint(sampling.oversample(sampling.training_rows(split_df))),
        CHURN_FEATURES,
    )

"""Run a customer-analytics job on Spark."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight import schemas
from tillsight.defaults import CHURN_WINDOW_DAYS
from tillsight.models.tuning import NUM_TRIALS
from tillsight.operators.prompts import LanguageModel
from tillsight.operators.segments import with_labels, with_stored_scores
from tillsight.plans import (
    churn,
    features,
    incremental,
    ingest,
    insights,
    segments,
    warehouse,
)
from tillsight.plans.stages import STAGES, StagedRun
from tillsight.session import build_session
from tillsight.sources.batch_store import BatchStore
from tillsight.sources.files import modified_at
from tillsight.sources.folders import read_folder
from tillsight.sources.headers import conform_lines
from tillsight.sources.tables import (
    MissingInputError,
    read_validated_table,
    write_table,
)
from tillsight.streaming import runner
from tillsight.streaming.alerts import risk_alerts
from tillsight.streaming.customers import activity_spells, running_totals
from tillsight.streaming.insights import latest_insights
from tillsight.streaming.lines import clean_lines, daily_revenue, validation_counts

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "clean-lines": (schemas.LANDED_LINE_SCHEMA, clean_lines),
    "validation-counts": (schemas.LANDED_LINE_SCHEMA, validation_counts),
    "daily-revenue": (schemas.LANDED_LINE_SCHEMA, daily_revenue),
    "customer-rfm": (schemas.LANDED_LINE_SCHEMA, running_totals),
    "activity-spells": (schemas.LANDED_LINE_SCHEMA, activity_spells),
    "risk-alerts": (schemas.PREDICTION_SCHEMA, risk_alerts),
    "latest-insights": (schemas.REPLY_SCHEMA, latest_insights),
}
_FILES_HELP = (
    "a folder of files, or a .parquet table of file_name, received_at and content"
)
_OPTIONS = {
    "--all-sheets": {
        "action": "store_true",
        "help": "read every sheet instead of the first",
    },
    "--window-days": {
        "type": int,
        "default": CHURN_WINDOW_DAYS,
        "help": "silent days after which a customer churns",
    },
    "--month": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "replace only this month, by its first day",
    },
    "--tune": {
        "action": "store_true",
        "help": "search for the best tree settings before fitting",
    },
    "--trials": {
        "type": int,
        "default": NUM_TRIALS,
        "help": "settings to try with --tune",
    },
    "--log-scale": {
        "action": "store_true",
        "help": "cluster the logarithms, so that no outlier decides the segments",
    },
    "--cutoffs": {
        "type": int,
        "default": churn.BACKTEST_CUTOFFS,
        "help": "how many past windows to test on",
    },
    "--model": {
        "required": True,
        "help": "a model folder written by the job churn or forecast",
    },
    "--replies": {"help": "a table of raw language-model replies"},
    "--ask": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "a language model to ask instead",
    },
    "--stage": {"choices": STAGES, "help": "run only this stage"},
    "--restart": {"action": "store_true", "help": "run finished stages again"},
    "--scores": {"help": "the CRM's table of segments and churn probabilities"},
    "--batch": {
        "required": True,
        "help": "the batch's name; a name that was applied before is skipped",
    },
    "--name": {
        "required": True,
        "help": "a function of tillsight.queries, such as dashboard.kpi_overview",
    },
    "--job": {
        "choices": _STREAMING_JOBS,
        "required": True,
        "help": "the streaming job to run",
    },
    "--interval": {
        "help": "keep running, with a batch every interval such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch reads"},
    "--state-partitions": {
        "type": int,
        "help": "parts of a new stream's state; by default the shuffle partitions",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInputError, insights.ModelCallError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillsight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        input_help: str,
        *options: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=name != "run", help=input_help)
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder that the job's tables are written in",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)

    add_job(
        "run",
        _run,
        _FILES_HELP,
        "--replies",
        "--ask",
        "--stage",
        "--restart",
        "--window-days",
        "--tune",
        "--trials",
    )
    add_job("ingest", _ingest, _FILES_HELP, "--all-sheets")
    add_job("ingest-new", _ingest_new, _FILES_HELP)
    add_job("ingest-csv", _ingest_csv, _FILES_HELP)
    add_job("ingest-lines", _ingest_lines, "a Parquet table of raw invoice lines")
    add_job("features", _features, "the clean transactions table", "--window-days")
    add_job(
        "history", _history, "the clean transactions table", "--month", "--window-days"
    )
    add_job("net-value", _net_value, "a table of raw invoice lines, returns included")
    add_job("net-scores", _net_scores, "a table of raw invoice lines, returns included")
    add_job("segments", _segments, "the customer feature table", "--log-scale")
    add_job(
        "churn",
        _churn,
        "the customer feature table, segmented or not",
        "--tune",
        "--trials",
    )
    add_job("score", _score, "a table with the model's features", "--model")
    add_job(
        "forward-churn", _forward_churn, "the clean transactions table", "--window-days"
    )
    add_job("forecast", _forecast, "the clean transactions table", "--window-days")
    add_job(
        "backtest",
        _backtest,
        "the clean transactions table",
        "--window-days",
        "--cutoffs",
    )
    add_job("drift", _drift, "the clean transactions table", "--window-days")
    add_job(
        "insights",
        _insights,
        "the scored customers",
        "--scores",
        "--replies",
        "--ask",
        "--window-days",
    )
    add_job("load-transactions", _load_transactions, "a table of invoice lines")
    add_job("load-customers", _load_customers, "the scored customers", "--scores")
    add_job("kpis", _kpis, "the scored customers", "--scores")
    add_job(
        "merge-transactions",
        _merge_transactions,
        "a batch of landed invoice lines",
        "--batch",
    )
    add_job(
        "merge-scores",
        _merge_scores,
        "a batch of served predictions",
        "--batch",
        "--scores",
    )
    add_job("refresh-rfm", _refresh_rfm, "a batch of landed invoice lines", "--batch")
    stream_options = "--interval", "--files-per-batch", "--state-partitions"
    add_job(
        "stream",
        _stream,
        "a folder of landing Parquet files",
        "--job",
        "--scores",
        *stream_options,
    )
    add_job("query", _query, "the folder of input tables", "--name")
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, features, segments, churn and insights, resuming from the first incomplete stage."""
    files = _read_files(spark, args.input) if args.input else None
    pipeline = StagedRun(
        spark,
        args.output,
        files,
        _resolve_reply_source(spark, args),
        args.window_days,
        args.tune,
        args.trials,
    )
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run_all(restart=args.restart)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest standalone and zipped workbooks into the clean transactions table."""
    job = ingest.ingest_all_sheets if args.all_sheets else ingest.ingest_workbooks
    job(_read_files(spark, args.input), args.output)


def _ingest_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest workbook files not yet recorded as processed."""
    ingest.ingest_new_workbooks(
        _read_files(spark, args.input), BatchStore(spark, args.output)
    )


def _ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports into the clean transactions table."""
    ingest.ingest_csv_exports(_read_files(spark, args.input, "*.csv"), args.output)


def _ingest_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw invoice lines into the clean transactions table, resolving supported column aliases."""
    ingest.ingest_lines(
        conform_lines(read_validated_table(spark, args.input, {})).select(
            *schemas.LINE_SCHEMA
        ),
        args.output,
    )


def _features(spark: SparkSession, args: Namespace) -> None:
    """Build the customer feature table."""
    features.build_features(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA),
        args.output,
        args.window_days,
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Write month-end snapshots of each customer's metrics."""
    transactions = read_validated_table(spark, args.input, schemas.LINE_SCHEMA)
    features.build_history(
        transactions, args.output, args.month or (), args.window_days
    )


def _net_value(spark: SparkSession, args: Namespace) -> None:
    """Match returns to their original sales and write each customer's net spend."""
    features.build_net_value(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA).select(
            *schemas.LINE_SCHEMA
        ),
        args.output,
    )


def _net_scores(spark: SparkSession, args: Namespace) -> None:
    """Score each customer from 1 to 5 by recency, frequency and spend net of returns."""
    features.build_net_scores(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA).select(
            *schemas.LINE_SCHEMA
        ),
        args.output,
    )


def _segments(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers and label the segments."""
    customers = read_validated_table(
        spark, args.input, schemas.CUSTOMER_FEATURES_SCHEMA
    )
    segments.segment_customers(customers, args.output, log_scale=args.log_scale)


def _churn(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the churn model, and score every customer."""
    customers = read_validated_table(
        spark, args.input, schemas.CUSTOMER_FEATURES_SCHEMA
    )
    churn.train_and_score(customers, args.output, tune=args.tune, trials=args.trials)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score customers with a saved churn model."""
    churn.score_with_saved_model(
        read_validated_table(spark, args.input, {}), args.model, args.output
    )


def _forward_churn(spark: SparkSession, args: Namespace) -> None:
    """Evaluate how well past behaviour predicts future churn."""
    churn.predict_forward_churn(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA),
        args.output,
        args.window_days,
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Train and save a churn forecast model, and score current customers."""
    churn.forecast_churn(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA),
        args.output,
        args.window_days,
    )


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest the forecast on past windows, each with a model trained on the preceding window."""
    churn.backtest(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA),
        args.output,
        args.cutoffs,
        args.window_days,
    )


def _drift(spark: SparkSession, args: Namespace) -> None:
    """Report drift between current features and the forecast model's training features."""
    churn.report_drift(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA),
        args.output,
        args.window_days,
    )


def _insights(spark: SparkSession, args: Namespace) -> None:
    """Write metrics and prompts, plus insight documents if replies or a model are provided."""
    customers = _read_scored_customers(spark, args)
    replies = _resolve_reply_source(spark, args)
    if replies is None:
        insights.write_prompts(customers, args.output, args.window_days)
    else:
        insights.build_insight_reports(
            customers, replies, args.output, args.window_days
        )


def _load_transactions(spark: SparkSession, args: Namespace) -> None:
    """Load the transactions SQL table."""
    warehouse.load_transactions(
        read_validated_table(spark, args.input, schemas.LINE_SCHEMA), args.output
    )


def _load_customers(spark: SparkSession, args: Namespace) -> None:
    """Load the customers SQL table."""
    warehouse.load_customers(_read_scored_customers(spark, args), args.output)


def _kpis(spark: SparkSession, args: Namespace) -> None:
    """Refresh the five KPI tables."""
    warehouse.publish_kpis(_read_scored_customers(spark, args), args.output)


def _merge_transactions(spark: SparkSession, args: Namespace) -> None:
    """Upsert late, redelivered and corrected lines into the keyed transactions table."""
    lines = read_validated_table(spark, args.input, schemas.LANDED_LINE_SCHEMA)
    incremental.merge_transactions(BatchStore(spark, args.output), args.batch, lines)


def _merge_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge served predictions into the stored customer scores."""
    store = BatchStore(spark, args.output)
    if args.scores:
        incremental.initialize_scores(store, _read_stored_scores(spark, args))
    incremental.merge_scores(
        store,
        args.batch,
        read_validated_table(spark, args.input, schemas.PREDICTION_SCHEMA),
    )


def _refresh_rfm(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the customer RFM table from a batch of invoice lines."""
    store = BatchStore(spark, args.output)
    incremental.merge_customer_totals(
        store, args.batch, read_validated_table(spark, args.input, schemas.LINE_SCHEMA)
    )
    incremental.write_customer_rfm(store)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have landed since it last ran."""
    schema, job = _STREAMING_JOBS[args.job]
    if job is risk_alerts:
        job = partial(risk_alerts, scores=_read_stored_scores(spark, args))
    writers = job(
        runner.read_stream(spark, args.input, schema, args.files_per_batch), args.output
    )
    runner.run(spark, writers, args.interval, args.state_partitions)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result."""
    query = pkgutil.resolve_name(f"tillsight.queries.{args.name}")
    write_table(query(spark, args.input), f"{args.output}/{query.__name__}")


def _read_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    if location.rstrip("/").endswith(".parquet"):
        return read_validated_table(spark, location, schemas.WORKBOOK_FILE_SCHEMA)
    if modified_at(spark, location) is None:
        raise MissingInputError(f"There is no folder at {location}")
    return read_folder(spark, location, pattern)


def _resolve_reply_source(
    spark: SparkSession, args: Namespace
) -> DataFrame | LanguageModel | None:
    return (
        read_validated_table(spark, args.replies, schemas.REPLY_SCHEMA).select(
            *schemas.REPLY_SCHEMA
        )
        if args.replies
        else args.ask
    )


def _read_stored_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.scores:
        raise MissingInputError("This job needs --scores")
    return read_validated_table(spark, args.scores, schemas.CUSTOMER_SCORE_SCHEMA)


def _read_scored_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the churn job's scored table or, with ``--scores``, join a feature table to the CRM scores."""
    if not args.scores:
        return read_validated_table(spark, args.input, schemas.SCORED_CUSTOMER_SCHEMA)
    customers = read_validated_table(
        spark, args.input, schemas.CUSTOMER_FEATURES_SCHEMA
    ).select(*schemas.CUSTOMER_FEATURES_SCHEMA)
    return with_labels(with_stored_scores(customers, _read_stored_scores(spark, args)))

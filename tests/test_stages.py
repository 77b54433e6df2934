"""Tests for the end-to-end pipeline and the CLI."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain_readers
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, collect_dicts, run_sql
from tests.workbook_builder import HEADER, make_sale_row, workbook
from tillsight.cli import main
from tillsight.plans import stages
from tillsight.plans.ingest import INGESTED_LINES
from tillsight.plans.stages import STAGE_TABLES, STAGES, StagedRun
from tillsight.queries.churn import run_all_stages
from tillsight.queries.dashboard_sql import KPI_BY_SEGMENT
from tillsight.queries.inputs_sql import FEATURES
from tillsight.schemas import CUSTOMER_FEATURES_SCHEMA, SCORED_CUSTOMER_SCHEMA
from tillsight.sources.batch_store import BatchStore
from tillsight.sources.tables import MissingInputError
from tillsight.streaming.lines import VALIDATION_COUNTS

JOBS = (
    "ingest_workbooks",
    "build_features",
    "segment_customers",
    "train_and_score",
    "build_insight_reports",
)


def run_cli(job: str, source, output, *options) -> int:
    return main(
        [job, "--input", str(source), "--output", str(output), *map(str, options)]
    )


@pytest.fixture
def drop(tiny_data, tmp_path) -> Path:
    """Write the sample workbook files to a drop folder on disk."""
    folder = tmp_path / "drop"
    folder.mkdir()
    for file in pq.read_table(f"{tiny_data}/workbook_files.parquet").to_pylist():
        (folder / file["file_name"]).write_bytes(file["content"])
    return folder


@pytest.fixture
def stubbed(spark, tmp_path, monkeypatch):
    """Stub each job to write an empty table; return the pipeline, executed stages and stages set to fail."""
    executed_stages, failing_stages = [], set()

    def make_stub(stage: str):
        def job(*_, **__):
            executed_stages.append(stage)
            spark.range(0).write.mode("overwrite").parquet(
                str(tmp_path / STAGE_TABLES[stage][0])
            )
            if stage in failing_stages:
                raise ConnectionError

        return job

    for stage, name in zip(STAGES, JOBS):
        monkeypatch.setattr(stages, name, make_stub(stage))
    return (
        StagedRun(spark, str(tmp_path), spark.range(0), spark.range(0)),
        executed_stages,
        failing_stages,
    )


def test_pipeline_resumes_from_failed_stage(stubbed):
    pipeline, executed_stages, failing_stages = stubbed
    failing_stages.add("segments")
    with pytest.raises(ConnectionError):
        pipeline.run_all()
    failing_stages.clear()
    pipeline.run_all()
    pipeline.run_all()
    assert executed_stages == [
        "ingest",
        "features",
        "segments",
        "segments",
        "churn",
        "insights",
    ]


def test_rerunning_stage_invalidates_downstream_stages(stubbed):
    pipeline, executed_stages, _ = stubbed
    pipeline.run_all()
    pipeline.run_stage("features")
    assert pipeline.finished_stages() == ("ingest", "features")
    pipeline.run_all(restart=True)
    assert executed_stages == [*STAGES, "features", *STAGES]


def test_table_without_success_marker_is_treated_as_missing(stubbed, tmp_path):
    pipeline, _, _ = stubbed
    pipeline.run_all()
    (tmp_path / "customer_features" / "_SUCCESS").unlink()
    assert pipeline.finished_stages() == ("ingest",)
    with pytest.raises(MissingInputError, match="run the stage features first"):
        pipeline.run_stage("segments")


def test_full_pipeline_scores_customers_from_workbooks(spark, data, tmp_path):
    lines = [
        line
        for origin, _, lines in plain_readers.sheets(data)
        if origin["sheet_no"] == 1
        for line in lines
    ]
    scored_df = run_all_stages(spark, data)
    assert scored_df.dtypes == list(SCORED_CUSTOMER_SCHEMA.items())
    expected = run_sql(write_tables(tmp_path, {"invoice_lines": lines}), FEATURES)
    assert_same_rows(
        collect_dicts(scored_df.select(*CUSTOMER_FEATURES_SCHEMA)), expected
    )
    assert scored_df.drop("country").dropna().count() == len(expected)
    predictions = [
        row.churn_predicted for row in scored_df.orderBy("churn_probability").collect()
    ]
    assert predictions == sorted(predictions) and set(predictions) == {0, 1}


def test_cli_builds_reports_from_drop_folder(spark, tiny_data, drop, tmp_path):
    output = tmp_path / "output"
    assert run_cli("run", drop, output, "--stage", "segments") == 1
    assert (
        run_cli(
            "run", drop, output, "--replies", f"{tiny_data}/insight_replies.parquet"
        )
        == 0
    )
    assert (
        run_cli(
            "score",
            output / "customer_features",
            tmp_path / "later",
            "--model",
            output / "churn_model",
        )
        == 0
    )
    assert run_cli("load-customers", output / "scored_customers", output) == 0
    assert (
        spark.table("customers").count()
        == spark.read.parquet(str(tmp_path / "later" / "scored_customers")).count()
    )
    assert (
        spark.read.json(str(output / "insight_documents"))
        .filter("scope = 'all'")
        .count()
        == 1
    )


def test_cli_builds_kpis_from_landed_lines(spark, tiny_data, tmp_path):
    scores_path = Path(tiny_data, "customer_scores.parquet")
    assert (
        run_cli("ingest-lines", Path(tiny_data, "invoice_lines.parquet"), tmp_path) == 0
    )
    assert run_cli("features", tmp_path / "clean_transactions", tmp_path) == 0
    assert (
        run_cli(
            "kpis", tmp_path / "customer_features", tmp_path, "--scores", scores_path
        )
        == 0
    )
    assert_same_rows(
        collect_dicts(spark.read.parquet(str(tmp_path / "kpi_by_segment"))),
        run_sql(tiny_data, KPI_BY_SEGMENT),
    )
    assert (
        run_cli(
            "insights",
            tmp_path / "customer_features",
            tmp_path,
            "--scores",
            scores_path,
        )
        == 0
    )
    assert (tmp_path / "insight_prompts" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("merge-transactions", "invoice_lines"),
        ("merge-scores", "prediction_log"),
        ("refresh-rfm", "invoice_lines"),
    ],
)
def test_cli_applies_named_batch_only_once(spark, tiny_data, tmp_path, job, table):
    for _ in range(2):
        assert (
            run_cli(job, f"{tiny_data}/{table}.parquet", tmp_path, "--batch", "monday")
            == 0
        )
    assert BatchStore(spark, str(tmp_path)).applied() == ["monday"]


def test_cli_ingests_new_file_with_old_mtime(spark, drop, tmp_path):
    store = BatchStore(spark, str(tmp_path / "store"))
    assert run_cli("ingest-new", drop, store.root) == 0
    initial_count = store.read(INGESTED_LINES).count()
    (drop / "late.xlsx").write_bytes(workbook({"Lines": [HEADER, make_sale_row()]}))
    os.utime(drop / "late.xlsx", (1e9, 1e9))
    assert run_cli("ingest-new", drop, store.root) == 0
    assert store.read(INGESTED_LINES).count() == initial_count + 1 > 1


@pytest.mark.parametrize(
    ("job", "source", "options", "written"),
    [
        ("ingest", "workbook_files", ["--all-sheets"], "reports/sheets"),
        ("ingest-csv", "csv_exports", [], "clean_transactions"),
        (
            "history",
            "invoice_lines",
            ["--month", "2024-02-01"],
            "rfm_history/month_start=2024-02-01",
        ),
        ("load-transactions", "invoice_lines", [], "transactions"),
        ("net-value", "invoice_lines", [], "traced_returns"),
        ("forecast", "invoice_lines", [], "forecast_model"),
        ("backtest", "invoice_lines", ["--cutoffs", "1"], "churn_backtest"),
        ("drift", "invoice_lines", [], "reports/feature_drift"),
    ],
)
def test_cli_job_writes_output_table(
    spark, tiny_data, tmp_path, job, source, options, written
):
    assert run_cli(job, f"{tiny_data}/{source}.parquet", tmp_path, *options) == 0
    assert spark.read.parquet(str(tmp_path / written)).count() > 0


def test_cli_streaming_counts_match_batch_query(spark, tiny_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{tiny_data}/invoice_lines.parquet", tmp_path / "inbox" / "lines.parquet"
    )
    assert (
        run_cli(
            "stream",
            tmp_path / "inbox",
            tmp_path / "store",
            "--job",
            "validation-counts",
        )
        == 0
    )
    assert (
        run_cli("query", tiny_data, tmp_path, "--name", "ingest.validation_report") == 0
    )
    daily_counts = (
        BatchStore(spark, str(tmp_path / "store")).read(VALIDATION_COUNTS).collect()
    )
    report = spark.read.parquet(str(tmp_path / "validation_report")).first()
    assert sum(row.valid_lines for row in daily_counts) == report.valid_lines


def test_cli_logs_error_for_missing_or_invalid_input(
    spark, tiny_data, tmp_path, caplog
):
    assert run_cli("ingest", tmp_path / "nowhere", tmp_path) == 1
    assert run_cli("segments", f"{tiny_data}/invoice_lines.parquet", tmp_path) == 1
    assert (
        "There is no folder" in caplog.text
        and "lacks the columns recency" in caplog.text
    )

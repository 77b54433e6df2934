"""Check the physical plan properties that queries need to scale to large, skewed input."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import get_executed_plan
from tillsight.queries import churn, customers, dashboard, evaluation, ingest

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plans_of(spark, tiny_data, monkeypatch):
    """Yield a function that concatenates the physical plans of a query's result and all its checkpoints."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    yield lambda query: get_executed_plan(query(spark, tiny_data)) + "".join(plans)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_validation_uses_predicate_pushdown_and_no_shuffle(plans_of):
    plan = plans_of(ingest.clean_transactions)
    pushed_filters = [
        "IsNotNull(customer_id)",
        "GreaterThan(quantity,0)",
        "GreaterThan(price,0.00)",
        "StartsWith(invoice",
    ]
    assert all(
        condition in plan.partition("PushedFilters")[2] for condition in pushed_filters
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [dashboard.kpi_overview, customers.rfm_scores, customers.churn_rate]
)
def test_rfm_metrics_use_single_scan_with_column_pruning(plans_of, query):
    (read_schema,) = re.findall(
        r"invoice_lines.*ReadSchema: struct<(.*)>", plans_of(query)
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "invoice",
        "quantity",
        "invoice_date",
        "price",
        "customer_id",
    ]


@pytest.mark.parametrize(
    "query",
    [
        churn.churn_features,
        customers.invoice_level_features,
        customers.cohort_retention,
        ingest.key_violations,
    ],
)
def test_lines_are_partially_aggregated_before_shuffle(plans_of, query):
    *plans_above_scans, _ = plans_of(query).split("FileScan")
    assert plans_above_scans and all(
        "HashAggregate" in fragment.rpartition("Exchange")[2]
        for fragment in plans_above_scans
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.rfm_scores,
        churn.stratified_folds,
        churn.smote_oversample,
        evaluation.roc_curve,
        evaluation.churn_gains_by_decile,
        dashboard.retention_targets_by_country,
    ],
)
def test_ranking_avoids_single_partition_cross_join_and_row_wise_udfs(plans_of, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plans_of(query)
    )


def test_feature_build_scans_raw_lines_once_and_clean_lines_twice(
    plans_of, monkeypatch
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        write_plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans = plans_of(customers.build_customer_features) + "".join(write_plans)
    scan_counts = [
        len(re.findall(f"FileScan.*/{table}", plans))
        for table in ("invoice_lines", "clean_transactions")
    ]
    assert scan_counts == [1, 2]


def test_top_n_applies_partial_window_group_limit_before_shuffle(plans_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plans_of(dashboard.retention_targets_by_country)
    )

"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.schemas import INPUT_SCHEMAS, LANDED_LINE_SCHEMA, Schema
from tillsight.session import create_small_dataframe


def at(timestamp: str | None) -> datetime | None:
    return datetime.fromisoformat(timestamp) if timestamp else None


def make_line(
    customer_id="1",
    when="2024-01-01 10:00",
    quantity=1,
    price="1.00",
    loaded="2024-06-01",
    **overrides,
) -> dict:
    """Build a landed invoice line, using valid defaults for unspecified fields."""
    return {
        "invoice": "100",
        "stock_code": "A",
        "description": None,
        "quantity": quantity,
        "invoice_date": at(when),
        "price": Decimal(price) if price else None,
        "customer_id": customer_id,
        "country": "UK",
        "loaded_at": at(loaded),
        **overrides,
    }


def frame(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return create_small_dataframe(
        spark,
        [[*map(row.get, schema)] if isinstance(row, dict) else row for row in rows],
        schema,
    )


def create_lines_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return frame(spark, LANDED_LINE_SCHEMA, lines)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance and other values exactly."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert actual[0].keys() == expected[0].keys()
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_cols)

    def sort_key(row: dict) -> list:
        return [(row[name] is None, row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_cols
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(actual_row[name], expected_row[name], abs_tol=1e-9)
        }
        assert actual_row | within_tolerance == expected_row


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute AUC by brute force over all positive-negative pairs."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())

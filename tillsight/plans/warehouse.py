"""Jobs that load the SQL tables behind the dashboard."""

import logging
import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators import kpis
from tillsight.operators.cleaning import (
    TRANSACTION_KEY,
    find_invalid_keys,
    clean_transactions,
)
from tillsight.plans.outputs import write_quarantine, write_report
from tillsight.schemas import (
    LINE_SCHEMA,
    WAREHOUSE_CUSTOMER_SCHEMA,
    WAREHOUSE_TRANSACTION_SCHEMA,
    Schema,
)
from tillsight.session import (
    SHUFFLE_PARTITIONS_KEY,
    checkpoint,
    get_parallelism,
    with_settings,
)
from tillsight.sources.catalog import PublishSpec, publish_table, publish_tables

log = logging.getLogger(__name__)

KPI_REPORTS = {
    "kpi_overview": kpis.overview,
    "kpi_by_segment": kpis.by_segment,
    "kpi_retention_targets": kpis.retention_targets,
    "kpi_risk_by_country": kpis.risk_by_country,
    "kpi_rfm_distribution": kpis.rfm_distribution,
}
_KPI_INPUT_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "rfm_score",
    "label",
    "country",
    "churn_probability",
    "churn_predicted",
)
# Keys are nearly unique, so a task that counts by key holds almost all of its input in memory.
_KEYS_PER_TASK = 500_000
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def load_transactions(
    lines: DataFrame, output: str, table: str = "transactions"
) -> DataFrame:
    """Replace the warehouse transactions table with the valid lines that conform to its schema, and return it.

    Other valid lines are quarantined with their ``unfit_columns``, never truncated or rounded. Lines
    with duplicate or null keys are still loaded, and the keys are listed in a report.
    """
    valid_lines = clean_transactions(lines.select(*LINE_SCHEMA))
    violation_exprs = _schema_violations(WAREHOUSE_TRANSACTION_SCHEMA)
    quarantined = write_quarantine(
        _filter_invalid_rows(valid_lines, violation_exprs), output, "unfit_transactions"
    )
    spark = lines.sparkSession
    conforming_lines = valid_lines.filter(F.coalesce(*violation_exprs).isNull())
    with with_settings(spark, {"spark.sql.files.maxRecordsPerFile": _KEYS_PER_TASK}):
        loaded = publish_table(
            conforming_lines, table, f"{output}/{table}", WAREHOUSE_TRANSACTION_SCHEMA
        )
    num_partitions = max(
        get_parallelism(spark), math.ceil(loaded.count() / _KEYS_PER_TASK)
    )
    with with_settings(
        spark, {**_SMALL_PARTITION_CONF, SHUFFLE_PARTITIONS_KEY: num_partitions}
    ):
        key_violations = write_report(
            find_invalid_keys(loaded, TRANSACTION_KEY),
            output,
            "transaction_key_violations",
        )
    log.info(
        "Loaded %s; %d lines set aside, %d keys null or repeated",
        table,
        quarantined.count(),
        key_violations.count(),
    )
    return loaded


def load_customers(
    customers: DataFrame, output: str, table: str = "customers"
) -> DataFrame:
    """Replace the warehouse customers table with the scored ``customers``, and return it.

    Every customer is loaded: numbers that overflow their type become null, and oversized strings are
    not truncated. Both cases are listed in a report. A null or duplicate ``customer_id`` fails the job.
    """
    if invalid_key := find_invalid_keys(customers, ["customer_id"]).first():
        raise ValueError(
            f"customer_id must be unique and never null, but found {invalid_key.customer_id!r}"
        )
    oversized = _filter_invalid_rows(
        customers, _schema_violations(WAREHOUSE_CUSTOMER_SCHEMA)
    ).select("customer_id", "unfit_columns")
    if num_oversized := write_report(oversized, output, "oversized_customers").count():
        log.warning(
            "%d customers have values beyond their declared types", num_oversized
        )
    schema = {
        name: "string" if _parse_max_length(sql_type) else sql_type
        for name, sql_type in WAREHOUSE_CUSTOMER_SCHEMA.items()
    }
    typed_customers = customers.withColumns(
        {name: F.col(name).try_cast(sql_type) for name, sql_type in schema.items()}
    )
    return publish_table(typed_customers, table, f"{output}/{table}", schema)


def publish_kpis(customers: DataFrame, output: str) -> dict[str, DataFrame]:
    """Replace all five KPI tables or none, computing them from a single snapshot of the scored ``customers``."""
    snapshot = checkpoint(customers.select(*_KPI_INPUT_COLUMNS))
    specs = [
        PublishSpec(build_report(snapshot), name, f"{output}/{name}")
        for name, build_report in KPI_REPORTS.items()
    ]
    return publish_tables(customers.sparkSession, specs)


def summarize_kpis(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the :func:`publish_kpis` tables as ``kpi``, ``place``, ``item``, ``customers`` and ``amount``."""
    score_rank = F.row_number().over(Window.orderBy("rfm_score"))
    columns_by_table = {
        "kpi_overview": (F.lit(1), F.lit(None), "total_customers", "revenue_at_risk"),
        "kpi_by_segment": ("place", "segment", "customers", "total_segment_revenue"),
        "kpi_retention_targets": ("place", "customer_id", F.lit(1), "monetary"),
        "kpi_risk_by_country": ("place", "country", "churners", "revenue_at_risk"),
        "kpi_rfm_distribution": (
            score_rank,
            F.col("rfm_score").cast("string"),
            "customers",
            "avg_monetary",
        ),
    }
    combined = reduce(
        DataFrame.union,
        [
            tables[name].select(F.lit(name), *columns)
            for name, columns in columns_by_table.items()
        ],
    )
    return combined.toDF("kpi", "place", "item", "customers", "amount")


def _parse_max_length(sql_type: str) -> int | None:
    match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    return int(match[1]) if match else None


def _schema_violations(schema: Schema) -> list[Column]:
    """Return one expression per column that yields its name if the value violates its type, otherwise null."""

    def violates_type(name: str, sql_type: str) -> Column:
        if max_length := _parse_max_length(sql_type):
            return F.length(name) > max_length
        return F.col(name).isNotNull() & F.col(name).try_cast(sql_type).isNull()

    return [
        F.when(violates_type(name, sql_type), name) for name, sql_type in schema.items()
    ]


def _filter_invalid_rows(rows: DataFrame, violation_exprs: list[Column]) -> DataFrame:
    return rows.filter(F.coalesce(*violation_exprs).isNotNull()).withColumn(
        "unfit_columns", F.array_compact(F.array(*violation_exprs))
    )

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tests.helpers import frame, collect_by_key, make_line, create_lines_df, run_sql
from tillsight.plans import warehouse
from tillsight.queries.dashboard import approx_active_customers
from tillsight.queries.inputs_sql import DATED_LINES
from tillsight.schemas import SCORED_CUSTOMER_SCHEMA
from tillsight.sources.catalog import publish_table


def customer(customer_id, **fields) -> dict:
    return {
        "customer_id": customer_id,
        "recency": 1,
        "frequency": 1,
        "monetary": Decimal(10),
        "rfm_score": 3,
        **fields,
    }


def test_approx_distinct_counts_are_close_to_exact_at_every_grain(spark, data):
    exact_counts = run_sql(
        data,
        f"""SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month) + 1] AS grain, country,
                   month, count(*) AS n_lines, count(DISTINCT customer_id) AS customers,
                   count(DISTINCT invoice) AS invoices, count(DISTINCT stock_code) AS products
            FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM ({DATED_LINES}))
            GROUP BY CUBE (country, month)""",
    )
    estimates = collect_by_key(
        approx_active_customers(spark, data), "grain", "country", "month_start"
    )
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["grain"], expected["country"], expected["month"]]
        assert estimate.n_lines == expected["n_lines"]
        for column in ("customers", "invoices", "products"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.03, abs=1)


def test_load_quarantines_oversized_lines_and_is_idempotent(spark, tmp_path):
    valid_lines = [
        make_line("😀" * 20),
        make_line("2", price="99999999.99"),
        make_line("3", invoice=None, country=None),
    ]
    oversized_lines = [
        make_line("4", stock_code="A" + " " * 20),
        make_line("5", quantity=2, price="50000000.00", country="x" * 51),
    ]
    output_dir = tmp_path / "the team's tables"
    for _ in range(2):
        warehouse.load_transactions(
            create_lines_df(spark, [*valid_lines, *oversized_lines, make_line(None)]),
            str(output_dir),
            "sales",
        )
        assert set(collect_by_key(spark.sql("SELECT * FROM sales"), "customer_id")) == {
            "😀" * 20,
            "2",
            "3",
        }
    assert spark.read.parquet(str(output_dir / "sales")).count() == 3
    quarantine_df = spark.read.parquet(
        str(output_dir / "quarantine" / "unfit_transactions")
    )
    assert dict(quarantine_df.select("customer_id", "unfit_columns").collect()) == {
        "4": ["stock_code"],
        "5": ["country", "revenue"],
    }
    violations_df = spark.read.parquet(
        str(output_dir / "reports" / "transaction_key_violations")
    )
    assert dict(violations_df.select("problem", "n_lines").collect()) == {
        "duplicate": 2,
        "null_key": 1,
    }


def test_oversized_customers_are_loaded_and_reported(spark, tmp_path):
    rows = [
        customer("x" * 21, avg_days_between_purchases=201 / 200),
        customer("rich", monetary=Decimal(10**10)),
    ]
    loaded = collect_by_key(
        warehouse.load_customers(
            frame(spark, SCORED_CUSTOMER_SCHEMA, rows), str(tmp_path)
        ),
        "customer_id",
    )
    assert loaded["x" * 21].avg_days_between_purchases == Decimal("1.01")
    assert loaded["rich"].monetary is None
    report_df = spark.read.parquet(str(tmp_path / "reports" / "oversized_customers"))
    assert dict(report_df.collect()) == {
        "x" * 21: ["customer_id"],
        "rich": ["monetary"],
    }


@pytest.mark.parametrize("ids", [["1", "1"], [None]])
def test_load_fails_on_duplicate_or_null_customer_key(spark, tmp_path, ids):
    with pytest.raises(ValueError, match="unique and never null"):
        warehouse.load_customers(
            frame(spark, SCORED_CUSTOMER_SCHEMA, map(customer, ids)), str(tmp_path)
        )


def test_empty_report_overwrites_previous_rows(spark, tmp_path):
    for probability, expected_count in [(0.9, 1), (0.1, 0)]:
        customers_df = frame(
            spark,
            SCORED_CUSTOMER_SCHEMA,
            [customer("1", churn_probability=probability)],
        )
        warehouse.publish_kpis(customers_df, str(tmp_path))
        assert (
            spark.sql("SELECT count(place) FROM kpi_retention_targets").first()[0]
            == expected_count
        )
    assert spark.sql("SELECT total_customers FROM kpi_overview").first()[0] == 1


def test_publish_does_not_overwrite_table_with_different_schema(spark, tmp_path):
    publish_table(spark.range(3), "taken", str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(1).toDF("other"), "taken", str(tmp_path / "ours"))
    assert spark.table("taken").count() == 3


@pytest.mark.parametrize("folder", ["same", "other"])
def test_failed_reload_leaves_table_unchanged(spark, tmp_path, folder):
    publish_table(spark.range(3), "reloaded", str(tmp_path / "same"))
    with pytest.raises(ArithmeticException):
        publish_table(
            spark.range(9).selectExpr("id DIV (id - 5) AS id"),
            "reloaded",
            str(tmp_path / folder),
        )
    assert (
        spark.table("reloaded").count()
        == spark.read.parquet(str(tmp_path / "same")).count()
        == 3
    )


def test_key_audit_shuffle_partitions_scale_with_table_size(
    spark, tmp_path, monkeypatch
):
    original_write_report = warehouse.write_report
    partition_counts = []

    def write_report_spy(*args):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_write_report(*args)

    monkeypatch.setattr(warehouse, "_KEYS_PER_TASK", 2)
    monkeypatch.setattr(warehouse, "write_report", write_report_spy)
    lines_df = create_lines_df(
        spark, [make_line(invoice=str(i % 23)) for i in range(24)]
    )
    loaded_df = warehouse.load_transactions(lines_df, str(tmp_path), "audited_in_parts")
    assert len(loaded_df.inputFiles()) == 12 and partition_counts[0] >= 12
    (violation,) = spark.read.parquet(
        f"{tmp_path}/reports/transaction_key_violations"
    ).collect()
    assert (violation.invoice, violation.n_lines) == ("0", 2)

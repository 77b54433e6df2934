"""Validation of raw invoice lines, and data quality reports on the valid and rejected rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.schemas import LINE_SCHEMA, LINE_REVENUE_TYPE

# An invoice number that starts with this letter is a cancellation.
CANCELLATION_PREFIX = "C"

TRANSACTION_KEY = ("invoice", "stock_code")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid line must satisfy, in evaluation order, keyed by rejection reason."""
    return {
        "no_customer": F.col("customer_id").isNotNull(),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": F.col("price") > 0,
        "cancelled": F.col("invoice").isNull()
        | ~F.col("invoice").startswith(CANCELLATION_PREFIX),
    }


def is_valid() -> Column:
    """Return true for a sale to a known customer, otherwise false or null. Fully supports Parquet predicate pushdown."""
    return reduce(and_, _validation_rules().values())


def first_failed_rule() -> Column:
    """Return the name of the first rule that a line fails, or null for a valid line."""
    return F.coalesce(
        *[
            F.when(condition, None).otherwise(reason)
            for reason, condition in _validation_rules().items()
        ]
    )


def line_revenue() -> Column:
    """Compute revenue as the exact product of quantity and price."""
    return (F.col("quantity") * F.col("price")).cast(LINE_REVENUE_TYPE)


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Drop anonymous, returned, free and cancelled lines and add ``revenue``. Duplicates are kept."""
    return lines.filter(is_valid()).withColumn("revenue", line_revenue())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`clean_transactions` drops, with the first failed rule as ``fault``."""
    return lines.withColumn("fault", first_failed_rule()).filter(
        F.col("fault").isNotNull()
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``invoice_date``."""
    return lines.filter(F.col("invoice_date").isNotNull())


def validation_counts() -> list[Column]:
    """Build aggregates over ``fault`` that count raw lines, rejected lines per rule and in total, and valid lines."""
    raw_count = F.count(F.lit(1))
    removed_count = F.count("fault")
    return [
        raw_count.alias("raw_lines"),
        *[
            F.count_if(F.col("fault") == reason).alias(reason)
            for reason in _validation_rules()
        ],
        removed_count.alias("removed_lines"),
        (raw_count - removed_count).alias("valid_lines"),
        F.try_divide(removed_count, raw_count).alias("removed_share"),
    ]


def validation_report(lines: DataFrame) -> DataFrame:
    """Return a single-row report of :func:`validation_counts`."""
    return lines.select(first_failed_rule().alias("fault")).agg(*validation_counts())


def has_null_key(key: Sequence[str] = TRANSACTION_KEY) -> Column:
    """Check whether any column of ``key`` is null."""
    return reduce(or_, [F.col(column).isNull() for column in key])


def find_invalid_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their ``problem`` and ``n_lines``.

    For pre-aggregated input, pass the ``n_lines`` expression and any others as ``aggregates``.
    """
    problem = (
        F.when(has_null_key(key), "null_key").otherwise("duplicate").alias("problem")
    )
    key_counts = df.groupBy(*key).agg(
        problem, *(aggregates or [F.count("*").alias("n_lines")])
    )
    return key_counts.filter(has_null_key(key) | (F.col("n_lines") > 1))


def key_violations(df: DataFrame, key: Sequence[str] = TRANSACTION_KEY) -> DataFrame:
    """Run :func:`find_invalid_keys` and add ``n_versions``, the distinct row count (1 for exact duplicates).

    Rows are compared by a 128-bit fingerprint, which keeps long descriptions out of the shuffle.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = [
        part
        for name in df.columns
        if name not in key
        for part in (F.isnull(name), name)
    ]
    fingerprint = [
        F.xxhash64(F.lit(salt), *hash_inputs).alias(f"_hash_{salt}")
        for salt in range(2)
    ]
    versions = (
        df.select(*key, *fingerprint)
        .groupBy(*key, "_hash_0", "_hash_1")
        .agg(F.count("*").alias("_copies"))
    )
    return find_invalid_keys(
        versions,
        key,
        F.sum("_copies").alias("n_lines"),
        F.count("*").alias("n_versions"),
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches of lines by column name, tagging each with its ``source``. Missing columns are null."""
    tagged = [
        batch.select(F.lit(source).alias("source"), "*")
        for source, batch in batches.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    missing_columns = {
        field: F.lit(None).cast(sql_type)
        for field, sql_type in LINE_SCHEMA.items()
        if field not in combined.columns
    }
    return combined.withColumns(missing_columns)

"""Jobs that incrementally merge batches into stored tables.

Each job skips batch names that have already been applied, never rereads lines from earlier batches,
and leaves the last committed table readable if it is interrupted.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_WINDOW_DAYS, DECISION_THRESHOLD
from tillsight.functions.dates import period_start
from tillsight.operators.cleaning import (
    TRANSACTION_KEY,
    clean_transactions,
    has_null_key,
)
from tillsight.operators.evaluation import churn_prediction
from tillsight.operators.features import (
    COUNTED_FIELDS,
    country_totals,
    aggregate_country_totals,
    with_churn,
    with_recency,
)
from tillsight.operators.joins import split_by_bloom_filter
from tillsight.operators.ranking import deduplicate_by_precedence
from tillsight.plans.outputs import CURRENT_RFM
from tillsight.schemas import (
    CUSTOMER_RFM_SCHEMA,
    CUSTOMER_SCORE_SCHEMA,
    LANDED_LINE_SCHEMA,
    LINE_REVENUE_TYPE,
    MONEY_TYPE,
)
from tillsight.session import checkpoint
from tillsight.sources.batch_store import Batch, BatchStore, StoredTable
from tillsight.sources.deliveries import written_apart
from tillsight.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

TRANSACTIONS = StoredTable(
    "transactions",
    {**LANDED_LINE_SCHEMA, "revenue": LINE_REVENUE_TYPE},
    key=TRANSACTION_KEY,
    precedence=(
        "loaded_at",
        "quantity",
        "price",
        "invoice_date",
        "customer_id",
        "country",
        "description",
    ),
)
KEYLESS_LINES = StoredTable("keyless_lines", LANDED_LINE_SCHEMA)
SCORES = StoredTable(
    "customer_scores",
    {**CUSTOMER_SCORE_SCHEMA, "prediction_id": "bigint", "churn_predicted": "int"},
    key=("customer_id",),
    clustered_by="customer_id",
)
COUNTED_VALUES = StoredTable(
    "counted_values",
    {"customer_id": "string", "field": "string", "value": "string"},
    clustered_by="customer_id",
)
APPLIED_LOADS = StoredTable(
    "applied_loads", {"loaded_at": "timestamp_ntz", "checksum": "decimal(38,0)"}
)
CUSTOMER_TOTALS = StoredTable(
    "customer_totals",
    {
        "customer_id": "string",
        "country": "string",
        "n_lines": "bigint",
        "monetary": MONEY_TYPE,
        "frequency": "bigint",
        "n_products": "bigint",
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
        "last_batch": "struct<number:int, name:string>",
    },
    key=("customer_id",),
    clustered_by="customer_id",
)

_MEASURED_FIELDS = {
    field: sql_type
    for field, sql_type in LANDED_LINE_SCHEMA.items()
    if field != "description"
}


def merge_transactions(store: BatchStore, batch_name: str, lines: DataFrame) -> None:
    """Upsert the most recently loaded valid line per invoice and product; quarantine lines with a null key column."""
    if _is_replay(store, batch_name):
        return
    valid_lines = clean_transactions(lines)
    with store.batch(batch_name) as batch:
        batch.write(TRANSACTIONS, valid_lines.filter(~has_null_key()))
        batch.write(KEYLESS_LINES, valid_lines.filter(has_null_key()))


def initialize_scores(
    store: BatchStore, scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> None:
    """Seed the scores table with the CRM scores if no batch has been applied yet."""
    if not store.applied():
        extra_cols = {
            "prediction_id": F.lit(None),
            "churn_predicted": churn_prediction(threshold),
        }
        with store.batch("seed") as batch:
            batch.write(SCORES, scores.withColumns(extra_cols))


def merge_scores(
    store: BatchStore,
    batch_name: str,
    predictions: DataFrame,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Upsert each customer's latest non-null churn probability, preserving their segment and any newer score.

    Stored scores are looked up only for customers in the batch.
    """
    if _is_replay(store, batch_name):
        return
    valid_predictions = predictions.filter(F.col("churn_probability").isNotNull())
    order_cols = ("scored_at", "prediction_id")
    incoming = deduplicate_by_precedence(
        valid_predictions.select("customer_id", *order_cols, "churn_probability"),
        ["customer_id"],
        order_cols,
    )
    incoming = checkpoint(incoming)
    stored = store.lookup(SCORES, incoming.select("customer_id"))
    stored = stored.select(
        "customer_id", "segment", F.struct(*order_cols).alias("stored")
    )
    is_newer = F.col("scored_at") > F.col("stored.scored_at")
    # A seeded score has a null prediction_id, so a prediction with the same timestamp does not replace it.
    wins_tiebreak = (F.col("scored_at") == F.col("stored.scored_at")) & (
        F.col("prediction_id") > F.col("stored.prediction_id")
    )
    upserts = incoming.join(stored, "customer_id", "left").filter(
        F.col("stored").isNull() | is_newer | wins_tiebreak
    )
    with store.batch(batch_name) as batch:
        batch.write(
            SCORES, upserts.withColumn("churn_predicted", churn_prediction(threshold))
        )


def merge_customer_totals(store: BatchStore, batch_name: str, lines: DataFrame) -> None:
    """Add a batch of lines to the stored totals per customer and country.

    Distinct counts stay exact because the store tracks each customer's invoices and products.
    State is read and totals are written only for customers in the batch.
    """
    if not _is_replay(store, batch_name):
        with store.batch(batch_name) as batch:
            _add_to_totals(store, batch, lines)


def write_customer_rfm(
    store: BatchStore, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Overwrite and return the RFM snapshot, with ``churn`` and the ``last_batch`` that updated each customer.

    Recency is relative to the latest sale overall, so it also changes for customers with no new lines.
    """
    totals = with_recency(store.read(CUSTOMER_TOTALS))
    count_aggs = [
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
        for count_col in ("frequency", "n_products")
    ]
    latest_aggs = [
        F.min("recency").alias("recency"),
        F.max("last_batch")["name"].alias("last_batch"),
    ]
    customers = with_churn(
        aggregate_country_totals(totals, *count_aggs, *latest_aggs), window_days
    )
    return write_table(
        customers.select(*CUSTOMER_RFM_SCHEMA, "churn", "last_batch"),
        f"{store.root}/{CURRENT_RFM}",
    )


def refresh_customer_rfm(
    store: BatchStore, lines: DataFrame, period: str = "quarter"
) -> DataFrame:
    """Apply new loads in one batch per calendar ``period`` and return the RFM table.

    A load is the set of lines sharing a ``loaded_at``. Loads may arrive late, even for a period that
    has already been applied, and replayed loads are skipped. If a replayed load's lines have changed,
    nothing is applied and ``ValueError`` is raised, because its new lines cannot be identified.
    """
    lines = lines.select(*_MEASURED_FIELDS)
    applied_loads = store.read(APPLIED_LOADS)
    replayed_loads = _compute_load_checksums(
        lines.join(applied_loads, "loaded_at", "left_semi")
    )
    if mismatch := replayed_loads.join(
        applied_loads, list(APPLIED_LOADS.schema), "left_anti"
    ).first():
        raise ValueError(
            f"The load of {mismatch.loaded_at} was applied with other lines; new ones need a new loaded_at"
        )
    new_lines = lines.join(applied_loads, "loaded_at", "left_anti")
    new_lines = new_lines.withColumn(
        "period", period_start("loaded_at", period).cast("string")
    )
    with written_apart(new_lines, "period") as partition_paths:
        for start, path in sorted(partition_paths.items()):
            num_applied = sum(
                batch_name.startswith(start) for batch_name in store.applied()
            )
            period_lines = read_table(store.spark, path, _MEASURED_FIELDS)
            with store.batch(
                f"{start} part {num_applied + 1}" if num_applied else start
            ) as batch:
                _add_to_totals(store, batch, period_lines)
                batch.write(APPLIED_LOADS, _compute_load_checksums(period_lines))
    return write_customer_rfm(store).withColumn(
        "last_batch", F.to_date(F.substring_index("last_batch", " ", 1))
    )


def _compute_load_checksums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("loaded_at").agg(
        F.sum(F.xxhash64(*_MEASURED_FIELDS).cast("decimal(28,0)")).alias("checksum")
    )


def _add_to_totals(store: BatchStore, batch: Batch, lines: DataFrame) -> None:
    valid_lines = clean_transactions(lines)
    batch_totals = checkpoint(country_totals(valid_lines))
    customer_ids = batch_totals.select("customer_id")
    values = valid_lines.unpivot(
        "customer_id", list(COUNTED_FIELDS), "field", "value"
    ).dropna()
    possible_duplicates, _ = split_by_bloom_filter(
        store.candidates(COUNTED_VALUES, customer_ids), values
    )
    new_values = values.distinct().join(
        possible_duplicates, values.columns, "left_anti"
    )
    indicators = [
        (F.col("field") == field).cast("bigint").alias(count_col)
        for field, count_col in COUNTED_FIELDS.items()
    ]
    count_increments = batch.write(COUNTED_VALUES, new_values).select(
        "customer_id", *indicators
    )
    current_batch = F.struct(
        F.lit(batch.number).alias("number"), F.lit(batch.name).alias("name")
    )
    totals = (
        store.lookup(CUSTOMER_TOTALS, customer_ids)
        .unionByName(
            batch_totals.withColumn("last_batch", current_batch),
            allowMissingColumns=True,
        )
        .unionByName(count_increments, allowMissingColumns=True)
        .groupBy("customer_id", "country")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("n_lines", "monetary", *COUNTED_FIELDS.values())
            ],
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.max("last_batch").alias("last_batch"),
        )
    )
    batch.write(CUSTOMER_TOTALS, totals)


def _is_replay(store: BatchStore, batch_name: str) -> bool:
    already_applied = batch_name in store.applied()
    log.info(
        "%s batch %s",
        "Skipping the applied" if already_applied else "Applying",
        batch_name,
    )
    return already_applied

"""Customer-level features computed from cleaned transactions.

A single customer can account for a large share of all lines, so lines are never shuffled by customer
alone. To avoid skew, they are pre-aggregated by customer and country, invoice, product or day.
Only partial aggregates and one row per calendar day end up in the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_FEATURES, CHURN_WINDOW_DAYS
from tillsight.functions.dates import days, get_max_timestamp, full_days_between
from tillsight.functions.rounding import money_sum
from tillsight.operators.cleaning import filter_dated_lines
from tillsight.operators.quintiles import with_rfm_scores
from tillsight.schemas import CUSTOMER_FEATURES_SCHEMA, CUSTOMER_RFM_SCHEMA
from tillsight.session import checkpoint

ALL_MEASURES = tuple(name for name in CUSTOMER_RFM_SCHEMA if name != "customer_id")
# Maps each source column to the name of its distinct count column.
COUNTED_FIELDS = {"invoice": "frequency", "stock_code": "n_products"}


def country_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, spend and first and last purchase time by customer and country."""
    return lines.groupBy("customer_id", "country").agg(*_line_aggregates())


def aggregate_country_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up :func:`country_totals` to one row per customer with a dated line, adding ``extra_aggs``."""
    return _filter_dated_customers(
        totals.groupBy("customer_id").agg(
            *_rollup_aggregates(), _main_country("n_lines"), *extra_aggs
        )
    )


def purchase_totals(
    lines: DataFrame, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Compute ``last_purchase`` and ``measures`` per customer, except recency, which depends on all customers.

    The main country needs a separate aggregation, so requesting it with distinct counts costs a second scan.
    """
    if "country" in measures:
        counts = lines.groupBy("customer_id").agg(*_distinct_counts())
        totals = aggregate_country_totals(country_totals(lines)).join(
            counts, "customer_id", "left"
        )
    else:
        totals = _filter_dated_customers(
            lines.groupBy("customer_id").agg(*_line_aggregates(), *_distinct_counts())
        )
    return totals.select(
        *[
            name
            for name in totals.columns
            if name in ("customer_id", "last_purchase", *measures)
        ]
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``: full days from ``last_purchase`` to the snapshot, one day after the latest purchase overall.

    Scans ``customers`` once to find the snapshot time, so pass a stored or checkpointed table.
    """
    snapshot = get_max_timestamp(customers, "last_purchase") + days(1)
    return customers.withColumn(
        "recency", full_days_between(F.col("last_purchase"), snapshot)
    )


def with_churn(customers: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Add ``churn``: 1 if recency is strictly greater than ``window_days``, otherwise 0."""
    return customers.withColumn("churn", (F.col("recency") > window_days).cast("int"))


def customer_rfm(lines: DataFrame, measures: Sequence[str] = ALL_MEASURES) -> DataFrame:
    """Compute each customer's RFM measures, first and last purchase, product count, mean line value and main country.

    Frequency counts distinct invoices. The main country has the most lines, with ties broken in ascending
    order. Undated lines count toward all but the time-based measures. Only ``measures`` are computed.
    """
    totals = purchase_totals(lines, measures)
    if "recency" in measures:
        totals = with_recency(checkpoint(totals))
    return totals.select("customer_id", *measures)


def purchase_cadence(lines: DataFrame, *, with_country: bool = False) -> DataFrame:
    """Compute each customer's ``mean_gap`` (in full days between consecutive dated lines) and ``favorite_month``.

    The gap is null for a single line. The favorite month has the most lines, with ties going to the earliest.
    The same scan also yields spend, mean line value, first and last purchase and, optionally, the main country.
    """
    group_cols = ["country"] if with_country else []
    monthly_totals = _aggregate_lines_by_day(lines, group_cols).groupBy(
        "customer_id", F.month("day").alias("month"), *group_cols
    )
    monthly_totals = monthly_totals.agg(
        *_rollup_aggregates(), F.sum("gap").alias("gap")
    )

    def count_lines_by(key: str) -> Column:
        return (
            F.sum("n_lines").over(Window.partitionBy("customer_id", key))
            if with_country
            else F.col("n_lines")
        )

    monthly_totals = monthly_totals.withColumns(
        {f"{key}_lines": count_lines_by(key) for key in ("month", *group_cols)}
    )
    cadence = monthly_totals.groupBy("customer_id").agg(
        *_rollup_aggregates(),
        _mean_gap(F.when(F.col("month").isNotNull(), F.col("n_lines"))),
        F.max_by("month", F.col("month_lines") * 12 - F.col("month")).alias(
            "favorite_month"
        ),
        *([_main_country("country_lines")] if with_country else []),
    )
    return _filter_dated_customers(cadence)


def behavioral_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, mean days between purchases and favorite calendar month."""
    cadence = purchase_cadence(lines).select(
        "customer_id", "last_purchase", "mean_gap", "favorite_month"
    )
    customers = _with_imputed_gap(with_recency(checkpoint(cadence)))
    return customers.select(
        "customer_id", "recency", "avg_days_between_purchases", "favorite_month"
    )


def customer_features(
    lines: DataFrame, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Build the full feature table: RFM measures, churn flag, purchase cadence and quintile scores."""
    measures = _with_distinct_counts(purchase_cadence(lines, with_country=True), lines)
    return _scored_features(measures, window_days).select(*CUSTOMER_FEATURES_SCHEMA)


def churn_features(lines: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Build the churn model inputs, equivalent to applying :func:`model_inputs` to :func:`customer_features`."""
    return model_inputs(
        _scored_features(
            _with_distinct_counts(purchase_cadence(lines), lines), window_days
        )
    )


def totals_by_age(lines: DataFrame) -> DataFrame:
    """Aggregate dated lines by customer and ``age``, a period index counted back from the present.

    Each invoice or product is counted in the oldest period in which it appears, so summing the rows
    of a given age and older gives the point-in-time measures for that period.
    """
    period_totals = (
        _aggregate_lines_by_day(lines, ["age"])
        .groupBy("customer_id", "age")
        .agg(*_rollup_aggregates(), F.sum("gap").alias("gap"))
    )
    unpivoted = lines.unpivot(
        ["customer_id", "age"], list(COUNTED_FIELDS), "field", "value"
    ).dropna()
    first_seen = unpivoted.groupBy("customer_id", "field", "value").agg(
        F.max("age").alias("age")
    )
    count_aggs = [
        F.count_if(F.col("field") == field).alias(count_col)
        for field, count_col in COUNTED_FIELDS.items()
    ]
    return period_totals.join(
        first_seen.groupBy("customer_id", "age").agg(*count_aggs),
        ["customer_id", "age"],
        "left",
    )


def churn_features_at(
    totals: DataFrame, age: int, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Compute point-in-time :func:`churn_features` from :func:`totals_by_age`, excluding periods newer than ``age``."""
    count_aggs = [
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
        for count_col in COUNTED_FIELDS.values()
    ]
    history = totals.filter(F.col("age") >= age).groupBy("customer_id")
    measures = _filter_dated_customers(
        history.agg(*_rollup_aggregates(), _mean_gap(F.col("n_lines")), *count_aggs)
    )
    return model_inputs(_scored_features(measures, window_days))


def model_inputs(
    customers: DataFrame, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Select ``customer_id``, the features as doubles with missing values set to 0, and the target ``churn``."""
    return customers.select(
        "customer_id", *[model_input(name).alias(name) for name in features], "churn"
    )


def model_input(feature: str) -> Column:
    """Cast a feature to double, replacing null and NaN with 0."""
    return F.expr(f"coalesce(nanvl(CAST(`{feature}` AS double), 0D), 0D)")


def churn_rate(customers: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Return one row with the snapshot time and the share of customers with no purchase in the churn window."""
    return with_churn(customers, window_days).agg(
        (F.max("last_purchase") + days(1)).alias("snapshot"),
        F.count("*").alias("customers"),
        F.count_if(F.col("churn") == 1).alias("churned"),
        F.avg("churn").alias("churn_rate"),
    )


def invoice_level_features(lines: DataFrame) -> DataFrame:
    """Compute order value and cadence per customer. An order is the dated lines of one customer and invoice."""
    orders = (
        filter_dated_lines(lines)
        .filter(F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            money_sum("revenue").alias("value"),
            F.count("*").alias("size"),
        )
    )
    daily_orders = _aggregate_daily_activity(
        orders,
        "ordered_at",
        F.sum("value").alias("value"),
        F.max("value").alias("max_value"),
        F.sum("size").alias("size"),
    )
    # A day with n orders contributes the gap since the previous order day, plus n - 1 zero-day gaps.
    n_orders = F.sum("events")
    n_same_day_gaps = n_orders - F.count("*")
    cross_day_gaps = F.sort_array(F.collect_list("gap"))

    def get_gap_at(index: Column) -> Column:
        return F.when(index < n_same_day_gaps, 0).otherwise(
            F.get(cross_day_gaps, (index - n_same_day_gaps).cast("int"))
        )

    median_index = (n_orders - 2) / 2
    return daily_orders.groupBy("customer_id").agg(
        n_orders.alias("n_orders"),
        (F.sum("value").cast("double") / n_orders).alias("avg_order_value"),
        F.max("max_value").alias("max_order_value"),
        (F.sum("size") / n_orders).alias("avg_order_lines"),
        F.try_divide(F.coalesce(F.sum("gap"), F.lit(0)), n_orders - 1).alias(
            "avg_gap_days"
        ),
        F.when(
            n_orders > 1,
            (get_gap_at(F.floor(median_index)) + get_gap_at(F.ceil(median_index))) / 2,
        ).alias("median_gap_days"),
    )


def _line_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_lines"),
        money_sum("revenue").alias("monetary"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        money_sum("monetary").alias("monetary"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]


def _distinct_counts() -> list[Column]:
    return [
        F.count_distinct(field).alias(count_col)
        for field, count_col in COUNTED_FIELDS.items()
    ]


def _main_country(line_count_col: str) -> Column:
    sort_key = F.when(
        F.col("country").isNotNull(), F.struct(-F.col(line_count_col), "country")
    )
    return F.min(sort_key)["country"].alias("country")


def _mean_gap(dated_line_count: Column) -> Column:
    return F.try_divide(
        F.coalesce(F.sum("gap"), F.lit(0)), F.sum(dated_line_count) - 1
    ).alias("mean_gap")


def _with_distinct_counts(customers: DataFrame, lines: DataFrame) -> DataFrame:
    return customers.join(
        lines.groupBy("customer_id").agg(*_distinct_counts()), "customer_id", "left"
    )


def _scored_features(measures: DataFrame, window_days: int) -> DataFrame:
    return with_rfm_scores(
        _with_imputed_gap(with_churn(with_recency(checkpoint(measures)), window_days))
    )


def _filter_dated_customers(totals: DataFrame) -> DataFrame:
    avg_basket = F.col("monetary").cast("double") / F.col("n_lines")
    return totals.filter(F.col("last_purchase").isNotNull()).withColumn(
        "avg_basket", avg_basket
    )


def _aggregate_lines_by_day(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    daily_activity = _aggregate_daily_activity(
        lines, "invoice_date", money_sum("revenue").alias("monetary"), by=by
    )
    return daily_activity.withColumnsRenamed(
        {"events": "n_lines", "first": "first_purchase", "last": "last_purchase"}
    )


def _aggregate_daily_activity(
    events: DataFrame, timestamp_col: str, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events by customer, calendar day and ``by``, adding the full days since the previous event.

    Events on the same day are less than 24 hours apart, so only the first can have a nonzero gap.
    This lets the window sort daily rows instead of individual events.
    """
    daily_activity = events.groupBy(
        "customer_id", F.to_date(timestamp_col).alias("day"), *by
    ).agg(
        F.count("*").alias("events"),
        F.min(timestamp_col).alias("first"),
        F.max(timestamp_col).alias("last"),
        *extra_aggs,
    )
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_activity.withColumn(
        "gap", full_days_between(F.max("last").over(preceding_window), F.col("first"))
    )


def _with_imputed_gap(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "avg_days_between_purchases",
        F.coalesce("mean_gap", F.col("recency").cast("double")),
    )

"""Global and per-country metrics for narrative reports.

Customers are aggregated once into additive totals. Rates and means are exact ratios of those
totals, rounded half to even.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import HIGH_RISK_THRESHOLD
from tillsight.functions.rounding import money_sum, rounded_ratio
from tillsight.schemas import MONEY_TYPE

# A report's scope is either global or the country prefix followed by a country name.
GLOBAL_SCOPE = "all"
COUNTRY_PREFIX = "country:"


def country_scope() -> Column:
    """Build the scope key from ``country``, or null if the country is null."""
    return F.concat(F.lit(COUNTRY_PREFIX), "country")


def overall_metrics(
    customers: DataFrame, high_risk_threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return one row: customer count, churn rate, mean and total revenue, and count strictly above the risk threshold."""
    aggs = _metric_aggregates(high_risk_threshold)
    return customers.agg(
        *[aggs[name] for name in ("n", "churned", "spend", "high_risk")]
    ).select(*_overall_fields())


def segment_metrics(customers: DataFrame) -> DataFrame:
    """Compute customer count, mean RFM measures, churn rate and mean churn probability per label."""
    totals = (
        customers.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(*_metric_aggregates(HIGH_RISK_THRESHOLD).values())
    )
    return totals.select(*_segment_fields())


def metrics_payload(
    customers: DataFrame, high_risk_threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Build one payload per ``scope``: ``overall``, ``by_segment`` sorted by label, and both as ``payload_json``."""
    aggs = _metric_aggregates(high_risk_threshold)
    rollup_aggs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggs]
    partial_totals = customers.groupBy("country", "label").agg(*aggs.values())
    scoped = partial_totals.withColumn(
        "scope",
        F.explode(F.array_compact(F.array(F.lit(GLOBAL_SCOPE), country_scope()))),
    )
    # Add a placeholder row so that the global scope has a payload even with no customers.
    placeholder = customers.sparkSession.range(1, numPartitions=1).select(
        F.lit(GLOBAL_SCOPE).alias("scope")
    )
    label_totals = (
        scoped.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("scope", "label")
        .agg(*rollup_aggs)
    )
    segment_struct = F.when(F.col("label").isNotNull(), F.struct(*_segment_fields()))
    scope_totals = label_totals.groupBy("scope").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("by_segment"), *rollup_aggs
    )
    payloads = scope_totals.select(
        "scope", F.struct(*_overall_fields()).alias("overall"), "by_segment"
    )
    return payloads.withColumn(
        "payload_json", as_json(F.struct("overall", "by_segment"))
    )


def as_json(value: Column | str, *, pretty: bool = False) -> Column:
    """Serialize a column to JSON, preserving null fields."""
    return F.to_json(
        value, {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    )


def _metric_aggregates(high_risk_threshold: float) -> dict[str, Column]:
    probability = F.col("churn_probability")
    aggs = {
        "n": F.count("*"),
        "churned": F.sum("churn"),
        "days": F.sum("recency"),
        "orders": F.sum("frequency"),
        "spend": money_sum("monetary"),
        "scored": F.count(probability),
        "risk": F.sum(probability.cast("decimal(19,18)")),
        "high_risk": F.count_if(probability > high_risk_threshold),
    }
    return {name: agg.alias(name) for name, agg in aggs.items()}


def _rounded_mean(total: str, places: int = 2, count: str = "n") -> Column:
    return rounded_ratio(total, count, places, half_even=True)


def _overall_fields() -> list[Column]:
    return [
        F.col("n").alias("total_customers"),
        _rounded_mean("churned", places=3).cast("double").alias("churn_rate"),
        _rounded_mean("spend").cast(MONEY_TYPE).alias("avg_revenue_per_customer"),
        F.col("spend").cast(MONEY_TYPE).alias("total_revenue"),
        F.col("high_risk").alias("high_churn_risk_customers"),
    ]


def _segment_fields() -> list[Column]:
    return [
        F.col("label"),
        F.col("n").alias("customers"),
        _rounded_mean("days").cast("double").alias("avg_recency"),
        _rounded_mean("orders").cast("double").alias("avg_frequency"),
        _rounded_mean("spend").cast(MONEY_TYPE).alias("avg_monetary"),
        _rounded_mean("churned").cast("double").alias("churn_rate"),
        _rounded_mean("risk", count="scored")
        .cast("double")
        .alias("avg_churn_probability"),
    ]

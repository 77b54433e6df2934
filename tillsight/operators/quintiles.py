"""Quintile scores (1 to 5) for recency, frequency and spend.

Customers are scored against four bin edges per measure. The edges are literals in the query
plan, so scoring needs neither a join nor a window over the customers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillsight.defaults import RFM_MEASURES
from tillsight.operators.ranking import with_position
from tillsight.schemas import MONEY_TYPE

NUM_QUANTILES = 5


def with_rfm_scores(
    customers: DataFrame, num_quantiles: int = NUM_QUANTILES
) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` and their sum ``rfm_score`` using exact quantiles.

    The customer at position r of n falls in bin ``ceil(num_quantiles * (r - 1) / (n - 1))``, at least 1,
    which differs from ``ntile`` for most n. Equal recencies share a score; ties in frequency and
    spend are broken by ``customer_id``. Pass a stored or checkpointed table, as it is read twice.
    """

    def is_above(edge: Row) -> Column:
        if edge.measure == "recency":
            return _exceeds_edge(edge)
        is_tied = F.expr(f"{edge.measure} = {edge.value}")
        return F.when(is_tied, F.col("customer_id") > edge.customer_id).otherwise(
            _exceeds_edge(edge)
        )

    return _with_scores(
        customers, _exact_edges(customers, num_quantiles).collect(), is_above
    )


def approximate_edges(
    customers: DataFrame, num_quantiles: int = NUM_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate bin edges (``measure``, ``edge_no``, ``value``) in one pass, with rank error up to n / ``accuracy``."""
    percentiles = [edge_no / num_quantiles for edge_no in range(1, num_quantiles)]
    edges = (
        _unpivot_measures(customers)
        .groupBy("measure")
        .agg(F.percentile_approx("value", percentiles, accuracy).alias("edges"))
    )
    exploded = edges.select("measure", F.posexplode("edges").alias("index", "value"))
    return exploded.select("measure", (F.col("index") + 1).alias("edge_no"), "value")


def with_scores_from_edges(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Score against stored :func:`approximate_edges`, possibly from other customers. Equal values share a score."""
    return _with_scores(customers, edges.collect(), _exceeds_edge)


def _exceeds_edge(edge: Row) -> Column:
    return F.expr(f"{edge.measure} > {edge.value}")


def _unpivot_measures(customers: DataFrame) -> DataFrame:
    measures = customers.select(
        "customer_id", *[F.col(measure).cast(MONEY_TYPE) for measure in RFM_MEASURES]
    )
    return measures.unpivot("customer_id", list(RFM_MEASURES), "measure", "value")


def _exact_edges(customers: DataFrame, num_quantiles: int) -> DataFrame:
    """Return the last customer in each bin except the highest, using one range sort for all three measures."""
    ranked = with_position(
        _unpivot_measures(customers), ["measure", "value", "customer_id"]
    )
    customer_count_sql = f"(total DIV {len(RFM_MEASURES)})"
    edge_offsets = F.array(
        *[
            F.expr(f"{edge_no} * ({customer_count_sql} - 1) DIV {num_quantiles}")
            for edge_no in range(1, num_quantiles)
        ]
    )
    offset = F.try_mod(F.col("position") - 1, F.expr(customer_count_sql))
    # With fewer customers than bins, one customer can define several edges.
    matching_edges = F.filter(edge_offsets, lambda edge: edge == offset)
    edge_rows = ranked.filter(F.array_contains(edge_offsets, offset))
    return edge_rows.select(
        "measure", "value", "customer_id", F.explode(matching_edges)
    )


def _with_scores(
    customers: DataFrame, edges: list[Row], is_above: Callable[[Row], Column]
) -> DataFrame:
    def assign_bin(measure: str) -> Column:
        sorted_edges = sorted(edge for edge in edges if edge.measure == measure)
        bin_cases = [
            F.when(is_above(edge), bin_no)
            for bin_no, edge in enumerate(sorted_edges, start=2)
        ]
        return F.coalesce(*reversed(bin_cases), F.lit(1))

    num_quantiles = len(edges) // len(RFM_MEASURES) + 1
    scores = {
        "r_score": num_quantiles + 1 - assign_bin("recency"),
        "f_score": assign_bin("frequency"),
        "m_score": assign_bin("monetary"),
    }
    return customers.withColumns(scores).withColumn(
        "rfm_score", F.expr("r_score + f_score + m_score")
    )

"""Exact monetary sums and rounded means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.schemas import MONEY_TYPE

# Churn probability as reported in dashboards: rounded half up to four decimal places.
REPORTED_PROBABILITY = "CAST(churn_probability AS decimal(5,4))"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a decimal column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def rounded_ratio(
    numerator: str, denominator: str, scale: int, *, half_even: bool = False
) -> Column:
    """Divide two SQL expressions and round to ``scale`` decimal places; return null if ``denominator`` is 0.

    ``numerator`` must be a non-negative integer or decimal. Rounding is based on the remainder,
    which detects exact ties and avoids double rounding. Ties round up, or to the nearest even
    digit with ``half_even``.
    """
    dividend = f"(({numerator}) * {10**scale})"
    divisor = f"({denominator})"
    remainder = f"try_mod({dividend}, {divisor})"
    quotient = f"CAST(try_divide(CAST({dividend} - {remainder} AS decimal(32,0)), {divisor}) AS decimal(30,0))"
    round_up_on_tie = f"{quotient} % 2 = 1" if half_even else "true"
    round_up = f"2 * {remainder} > {divisor} OR 2 * {remainder} = {divisor} AND {round_up_on_tie}"
    return F.expr(f"({quotient} + CAST({round_up} AS int)) * 1E-{scale}BD")


def rounded_mean(expr: str, scale: int, *, half_even: bool = False) -> Column:
    """Aggregate a SQL expression's non-null values to their mean, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(f"sum({expr})", f"count({expr})", scale, half_even=half_even)

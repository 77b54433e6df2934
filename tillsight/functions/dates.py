"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``; ``datediff`` would count date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def period_start(timestamp: Column | str, period: str = "month") -> Column:
    """Truncate ``timestamp`` to the first day of its calendar month, quarter or year."""
    return F.trunc(F.to_date(timestamp), period)


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Eagerly compute the maximum timestamp in ``column`` so downstream plans can use it as a literal."""
    latest = df.agg(F.max(column).cast("string")).first()[0]
    return F.lit(latest).cast("timestamp_ntz")

"""Arithmetic helpers that return null instead of raising when a result is undefined.

Arguments are column names or Spark SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null_sql(value: str) -> str:
    """Return the SQL expression for `finite_or_null`."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinities with null. Spark treats NaN as greater than any threshold."""
    return F.expr(finite_or_null_sql(value))


def percent_of(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return F.expr(f"try_divide(100 * ({part}), {total})")


def percent_below(baseline: str, actual: str) -> Column:
    """Return the percentage decrease from ``baseline`` to ``actual``, negative for an increase."""
    return F.expr(f"try_divide(({baseline}) - ({actual}), {baseline}) * 100")


def truncate_double(value: str) -> Column:
    """Truncate a double toward zero. Unlike an integer cast, this cannot overflow."""
    return F.expr(f"({value}) - ({value}) % 1")

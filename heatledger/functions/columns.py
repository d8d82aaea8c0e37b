"""Helpers for building multiple columns at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Alias each Spark SQL expression by its keyword, e.g. ``agg(*named_exprs(n="count(*)"))``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def stack_rows(
    output_cols: Sequence[str], rows: Mapping[str, str | Sequence[str]]
) -> Column:
    """Unpivot into one row per entry of ``rows``: the key as a label, then its expressions.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning and avoids a later shuffle.
    """
    stack_args = ", ".join(
        f"'{label}', {values if isinstance(values, str) else ', '.join(values)}"
        for label, values in rows.items()
    )
    return F.expr(f"stack({len(rows)}, {stack_args}) AS ({', '.join(output_cols)})")

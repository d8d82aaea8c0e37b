"""Compute exact ranks and medians for groups too large for a single task.

Rows are first counted per value. Each group's distinct values are then bucketed into narrow ranges
(bands) that are sorted independently, so the per-group window sees only one total per band. Rows
with a null value or group key are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatledger.functions.columns import named_exprs

# Bands are evenly spaced on a log scale, about 0.4% wide, so they suit values of any magnitude.
_BANDS_PER_LOG_UNIT = 256

# Matches the one or two rows whose rank range includes the group's median position.
_CONTAINS_MEDIAN = "2 * n_below <= n_total AND 2 * (n_below + n) >= n_total"


def _rank_by_bands(
    df: DataFrame, group_cols: Sequence[str], value_col: str, wanted: str
) -> DataFrame:
    partition_keys = ", ".join(group_cols)
    band = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT})"
    )
    # With non-null join keys, Catalyst adds no filter to either branch that reads the counts. Their
    # plans stay identical, so the input is scanned and shuffled once.
    counts = (
        df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*group_cols, value_col))
        )
        .groupBy(*group_cols, value_col)
        .agg(*named_exprs(n="count(*)"))
        .selectExpr("*", f"coalesce({band}, 0) AS band")
    )
    bands = (
        counts.groupBy(*group_cols, "band")
        .agg(*named_exprs(n="sum(n)"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {partition_keys} ORDER BY band) - n AS n_below",
            f"sum(n) OVER (PARTITION BY {partition_keys}) AS n_total",
        )
        .filter(wanted)
        .drop("n")
    )
    return (
        counts.join(bands, [*group_cols, "band"])
        .selectExpr(
            *group_cols,
            value_col,
            "n",
            f"n_below + sum(n) OVER (PARTITION BY {partition_keys}, band ORDER BY {value_col}) - n AS n_below",
            "n_total",
        )
        .filter(wanted)
    )


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count rows equal to (``n``) and less than (``n_below``) each distinct finite value per group.

    ``n_total`` is the number of non-null values in the group.
    """
    return _rank_by_bands(df, group_cols, value_col, wanted="true")


def median_of_ranks(
    ranks: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` and ``n_total`` from the output of `value_ranks`."""
    return (
        ranks.filter(_CONTAINS_MEDIAN)
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                median=f"(min({value_col}) + max({value_col})) / 2",
                n_total="max(n_total)",
            )
        )
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's ``n_total`` finite values.

    For an even count, the two middle values are averaged. Only the bands containing the median are
    sorted. Groups with no values are omitted.
    """
    return median_of_ranks(
        _rank_by_bands(df, group_cols, value_col, wanted=_CONTAINS_MEDIAN),
        group_cols,
        value_col,
    )

"""Estimate each month's share of the portfolio's annual heat use.

Averaging by month would be biased, as histories are incomplete: a large building that only reported
in winter would inflate winter. So use is modelled as a building's level times a month's weight, and
fitted until modelled and actual totals agree for every building and every month of the year.

Given the weights, each level has a closed-form solution. That leaves twelve unknowns for Newton's
method, where each iteration is one distributed aggregation with a fixed-size result.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.operators.counters import total_use
from heatledger.operators.lookups import attach_building_params, attach_month_weight
from heatledger.session import checkpointed

_MONTHS = 12
_TOLERANCE = 1e-6
_MAX_STEPS = 100


def _aggregate_by_coverage(building_months: DataFrame) -> DataFrame:
    """Sum use by coverage pattern: a building's number of observations for each month of the year.

    Buildings with the same pattern are equivalent in the fit, so they can be pre-aggregated.
    """
    count_exprs = ", ".join(
        f"count_if(month_of_year = {month + 1})" for month in range(_MONTHS)
    )
    return (
        building_months.groupBy("edificio_id")
        .agg(*named_exprs(coverage=f"array({count_exprs})", total="sum(use_kwh)"))
        .groupBy("coverage")
        .agg(*named_exprs(total="sum(total)"))
    )


def _compute_share_product_matrix(
    coverage_totals: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Return the 12 x 12 sum of outer products of modelled monthly shares, weighted by total use.

    The row sums are the modelled use of each month.
    """
    entries = (
        coverage_totals.withColumn("weights", F.lit(weights))
        .selectExpr(
            "total", "zip_with(coverage, weights, (n, weight) -> n * weight) AS parts"
        )
        .selectExpr("*", "aggregate(parts, 0D, (sum, part) -> sum + part) AS whole")
        .selectExpr("""posexplode(flatten(transform(
                   parts, a -> transform(parts, b -> total * (a / whole) * (b / whole))
               ))) AS (place, use)""")
        .groupBy("place")
        .sum("use")
        .collect()
    )
    return np.array([use for _, use in sorted(entries)]).reshape(_MONTHS, _MONTHS)


def _fit_weights(
    coverage_totals: DataFrame, actual: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    weights = initial_weights / initial_weights.sum()
    scale = np.sqrt(np.where(actual > 0, actual, 1))
    for _ in range(_MAX_STEPS):
        share_products = _compute_share_product_matrix(coverage_totals, weights)
        modelled = share_products.sum(axis=1)
        hessian = (np.diag(modelled) - share_products) / np.outer(scale, scale)
        # Skip the Hessian's null space, so months that no building connects keep their ratio.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        basis = eigenvectors[:, eigenvalues > 1e-12]
        step = basis @ (
            basis.T @ ((actual - modelled) / scale) / eigenvalues[eigenvalues > 1e-12]
        )
        step /= scale
        # Damp large steps logarithmically to avoid overshooting.
        step_size = np.ptp(step)
        weights = weights * np.exp(
            step * (np.log1p(step_size) / step_size if step_size else 1)
        )
        weights /= weights.sum()
        if step_size < _TOLERANCE or np.allclose(modelled, actual, rtol=1e-13, atol=0):
            return weights
    raise ArithmeticError(f"The month profile did not settle in {_MAX_STEPS} steps.")


def fit_month_profile(
    monthly_use: DataFrame,
    params: DataFrame,
    profiles: DataFrame,
    min_days: int = 25,
    max_annual_share: float = 0.5,
) -> DataFrame:
    """Fit a weight for each month of the year and return it with the configured 'energy' weight.

    ``monthly_use`` is the result of `monthly_counter_use`. A building-month is excluded as an outage
    if it has fewer than ``min_days`` metered days, and as a counter reset if its use exceeds
    ``max_annual_share`` of the annual baseline.
    """
    valid_months = checkpointed(
        attach_building_params(
            total_use(monthly_use), params, "area_m2", "baseline_kwh_m2"
        )
        .filter(f"n_days >= {min_days:d} AND use_kwh > 0")
        .filter(
            F.col("use_kwh") <= F.expr("area_m2 * baseline_kwh_m2") * max_annual_share
        )
        .selectExpr(
            "edificio_id",
            "month_start",
            "month(month_start) AS month_of_year",
            "use_kwh",
        )
    )
    totals = valid_months.groupBy("month_of_year").agg(
        *named_exprs(
            n_building_months="count(*)",
            use_kwh="sum(use_kwh)",
            month_start="min(month_start)",
        )
    )
    actual = np.zeros(_MONTHS)
    weights = np.zeros(_MONTHS)
    for month, count, use, _ in totals.collect():
        actual[month - 1], weights[month - 1] = use, use / count
    if actual.any():
        weights = _fit_weights(
            checkpointed(_aggregate_by_coverage(valid_months)), actual, weights
        )
    return attach_month_weight(totals, profiles, ["energy"]).select(
        "month_of_year",
        "n_building_months",
        F.element_at(F.lit(weights), F.col("month_of_year")).alias("fitted_weight"),
        F.col("energy_weight").alias("configured_weight"),
    )

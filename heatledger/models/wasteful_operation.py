"""Detect episodes in which a building used substantially more heat than its own history predicts.

Each building gets its own regression of daily use on season, weather and indoor temperature. Spark
aggregates to one row per building and day, so each task only has to fit short daily series.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.numbers import percent_of
from heatledger.functions.periods import utc_day
from heatledger.operators.counter_steps import metered_days
from heatledger.operators.filters import filter_sensors
from heatledger.operators.lookups import attach_building_params, attach_month_weight
from heatledger.operators.series import spread_buildings, spread_for_joins
from heatledger.operators.validation import PLAUSIBLE_RANGES
from heatledger.schemas import DOUBLE, GAUGES, extend_schema
from heatledger.session import checkpointed

# The daily peer mean is shrunk towards a seasonal prior, weighted as this many buildings.
# Small portfolios therefore rely more on the prior, and large ones on the peer data.
_CALENDAR_WEIGHT = 0.5
_MAX_PEER_DEVIATION = 0.2

# The piecewise linear weather term gains one segment per this many days of data.
_DAYS_PER_SLOPE = 30
_SPLIT_FRACTIONS = (0.5, 0.3, 0.7, 0.4)


def _with_daily_aggregates(days: DataFrame, **figures: str) -> DataFrame:
    # The aggregate has one row per calendar day, so it is small enough to broadcast.
    return days.join(
        F.broadcast(days.groupBy("day").agg(*named_exprs(**figures))), "day"
    )


def _with_peer_mean(
    days: DataFrame, output_column: str, value_expr: str, prior: str
) -> DataFrame:
    """Add the other buildings' mean of ``value_expr`` on each row's day, shrunk towards ``prior``.

    Values are clipped to within `_MAX_PEER_DEVIATION` of the daily median to limit outlier influence.
    """
    clipped_expr = f"least(greatest({value_expr}, middle - {_MAX_PEER_DEVIATION}D), middle + {_MAX_PEER_DEVIATION}D)"
    mean_expr = f"(total - own + {_CALENDAR_WEIGHT}D * {prior}) / (n_all - 1 + {_CALENDAR_WEIGHT}D)"
    return (
        _with_daily_aggregates(days, middle=f"percentile_approx({value_expr}, 0.5)")
        .withColumn("own", F.expr(clipped_expr))
        .transform(_with_daily_aggregates, n_all="count(*)", total="sum(own)")
        .selectExpr(*days.columns, f"{mean_expr} AS {output_column}")
    )


def build_daily_features(
    readings: DataFrame, params: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build regression features for each building's `metered_days` with positive use.

    ``season`` is the month's baseline relative to an average month. ``weather`` is a proxy: the other
    buildings' load that day relative to their own means. ``indoor_temp`` is null without sensors.
    """
    relative_load = "use_kwh / avg(use_kwh) OVER (PARTITION BY edificio_id)"
    days = checkpointed(
        metered_days(readings, params)
        .where("use_kwh > 0")
        .selectExpr(
            "*",
            f"ln({relative_load}) AS log_load",
            "trunc(day, 'month') AS month_start",
        )
        .transform(attach_month_weight, profiles, ["energy"])
        .selectExpr("*", "coalesce(12 * energy_weight, 1) AS season")
    )
    temp_column = GAUGES["temp"]
    indoor_temps = (
        readings.where(F.col(temp_column).between(*PLAUSIBLE_RANGES[temp_column]))
        .transform(filter_sensors, params)
        .groupBy("edificio_id", utc_day("time_index").alias("day"))
        .agg(*named_exprs(indoor_temp=f"avg({temp_column})"))
        .transform(spread_for_joins, "edificio_id", "day", sized_like=readings)
    )
    return (
        _with_peer_mean(days, "weather", "log_load", prior="zeroifnull(ln(season))")
        .transform(spread_for_joins, "edificio_id", "day", sized_like=readings)
        .join(indoor_temps, ["edificio_id", "day"], "left")
        .withColumn("weather", F.exp("weather"))
        .select("edificio_id", "day", "use_kwh", "season", "weather", "indoor_temp")
    )


def _make_expected_use_fitter() -> Callable[[pd.DataFrame], pd.DataFrame]:
    def build_design_matrix(days: pd.DataFrame) -> np.ndarray:
        season, weather, indoor_temp = (
            days[["season", "weather", "indoor_temp"]].to_numpy(float).T
        )
        has_temp = ~np.isnan(indoor_temp)
        indoor_temp = np.where(
            has_temp, indoor_temp, indoor_temp[has_temp].mean() if has_temp.any() else 0
        )
        # Buildings start heating in different weather, so the weather term is piecewise linear.
        knots = np.quantile(
            weather, sorted([0, *_SPLIT_FRACTIONS[: len(days) // _DAYS_PER_SLOPE], 1])
        )
        features = np.column_stack(
            [season, indoor_temp, weather[:, None].clip(knots[:-1], knots[1:])]
        )
        z_scores = (features - features.mean(axis=0)) / (features.std(axis=0) + 1e-6)
        return np.column_stack([np.ones(len(days)), z_scores])

    def fit_predict_monotonic(
        design: np.ndarray, use: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        # No feature should lower heat use. A negative slope would mask waste, so drop it and refit.
        while True:
            weighted_design = design.T * weights
            gram = weighted_design @ design + 1e-3 * np.eye(len(weighted_design))
            coefficients = np.linalg.solve(gram, weighted_design @ use)
            if (coefficients[1:] >= 0).all():
                return design @ coefficients
            design = np.delete(design, 1 + coefficients[1:].argmin(), axis=1)

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        median_kwh = days["use_kwh"].median()
        design = build_design_matrix(days)
        use = days["use_kwh"].to_numpy() / median_kwh
        weights = 1 / np.maximum(use, 1) ** 2
        # Reweight by Tukey's biweight of the relative residuals to exclude wasteful days from the fit.
        for _ in range(10):
            expected = np.maximum(
                fit_predict_monotonic(design, use, weights), np.quantile(use, 0.1) / 2
            )
            residuals = use / expected - 1
            robust_std = max(1.4826 * np.median(np.abs(residuals)), 0.01)
            weights = (
                np.maximum(1 - (residuals / (4.685 * robust_std)) ** 2, 0) / expected
            ) ** 2
        return days.assign(expected_kwh=expected * median_kwh, scatter=robust_std)

    return fit


def with_expected_use(days: DataFrame) -> DataFrame:
    """Add ``expected_kwh`` and ``scatter``, the robust scale of the building's relative residuals."""
    schema = extend_schema(days.schema, expected_kwh=DOUBLE, scatter=DOUBLE)
    buildings = spread_buildings(days).groupBy("edificio_id")
    return buildings.applyInPandas(_make_expected_use_fitter(), schema)


def detect_waste_episodes(
    readings: DataFrame,
    params: DataFrame,
    profiles: DataFrame,
    min_excess: float = 0.2,
    min_days: int = 7,
    max_pause_days: int = 2,
) -> DataFrame:
    """Return one row per sustained episode of wasteful days, with its excess heat use and cost.

    A day is wasteful if its relative excess over expected use is above ``min_excess``, twice the
    building's scatter, and twice the mean error of the other buildings that day. An episode has at
    least ``min_days`` such days, with gaps of at most ``max_pause_days`` between them.

    Detection requires a majority of normal days, so a building that used heat on no more than
    twice ``min_days`` days gets a single row with ``assessed`` set to false.
    """
    fitted = with_expected_use(build_daily_features(readings, params, profiles))
    fitted = checkpointed(
        fitted.selectExpr("*", "use_kwh / expected_kwh - 1 AS excess")
    )
    assessed = (
        fitted.groupBy("edificio_id").count().where(F.col("count") > 2 * min_days)
    )
    unassessed = params.select("edificio_id").join(assessed, "edificio_id", "left_anti")
    building_window = "OVER (PARTITION BY edificio_id ORDER BY day)"
    episodes = (
        _with_peer_mean(fitted, "usual_error", "least(abs(excess), 1)", prior="0")
        .transform(spread_for_joins, "edificio_id", sized_like=readings)
        .join(assessed, "edificio_id", "left_semi")
        .where(f"excess > greatest({float(min_excess)}D, 2 * scatter, 2 * usual_error)")
        .selectExpr("*", f"datediff(day, lag(day) {building_window}) - 1 AS pause_days")
        .selectExpr(
            "*", f"count_if(pause_days > {max_pause_days:d}) {building_window} AS spell"
        )
        .groupBy("edificio_id", "spell")
        .agg(
            *named_exprs(
                first_day="min(day)",
                last_day="max(day)",
                wasteful_days="int(count(*))",
                use_kwh="sum(use_kwh)",
                expected_kwh="sum(expected_kwh)",
                excess_kwh="sum(use_kwh - expected_kwh)",
                indoor_temp="avg(indoor_temp)",
            )
        )
        .where(f"wasteful_days >= {min_days:d}")
        .transform(attach_building_params, params, "price_eur_kwh")
        .withColumn("excess_pct", percent_of("excess_kwh", "expected_kwh"))
        .selectExpr("*", "excess_kwh * price_eur_kwh AS excess_eur", "true AS assessed")
        .drop("spell", "price_eur_kwh")
    )
    return episodes.unionByName(
        unassessed.selectExpr("*", "false AS assessed"), allowMissingColumns=True
    )

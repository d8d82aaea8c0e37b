"""Model each building's heat use as a constant base load plus a temperature-dependent heating load.

A large base load points to hot water and standing losses, a steep slope to poor insulation. Spark
aggregates to one row per building and day, so each task only has to fit short daily series.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.operators.series import spread_buildings, spread_for_joins
from heatledger.schemas import DOUBLE, INT, STRING, build_schema

# Daily means outside this range, in degrees Celsius, are fault codes.
OUTDOOR_TEMP_RANGE = (-60, 60)

_METRIC_COLUMNS = ("balance_c", "base_kwh", "kwh_per_degree", "rmse_kwh", "heating_pct")
_SIGNATURE_SCHEMA = build_schema(
    edificio_id=STRING, n_days=INT, **dict.fromkeys(_METRIC_COLUMNS, DOUBLE)
)


def with_outdoor_temperature(days: DataFrame, outdoor_temps: DataFrame) -> DataFrame:
    """Add ``outdoor_c``, the mean of the distinct valid temperatures; drop building-days with none."""
    join_keys = ["edificio_id", "day"]
    valid_temps = outdoor_temps.where(F.col("temp_c").between(*OUTDOOR_TEMP_RANGE))
    joined = days.join(valid_temps, join_keys)
    days, valid_temps = (
        spread_for_joins(df, *join_keys, sized_like=joined)
        for df in (days, valid_temps)
    )
    daily_means = valid_temps.groupBy(*join_keys).agg(
        F.expr("avg(DISTINCT temp_c) AS outdoor_c")
    )
    return days.join(daily_means, join_keys)


def _make_signature_fitter(
    min_balance: float, max_balance: float, min_days: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def get_balance_candidates(temps: np.ndarray, use: np.ndarray) -> np.ndarray:
        """Return the balance points that could minimise the error, given days sorted by temperature.

        The candidates are the bounds, the observed temperatures, and the points where a line fitted
        to the coldest days intersects the base load (either the mean of the other days or zero).
        """
        n = np.arange(1, len(use))
        x, y, xx, xy = (
            np.cumsum(values)[:-1] / n for values in (temps, use, temps**2, temps * use)
        )
        base_loads = np.outer([0, 1], (use.sum() - y * n) / n[::-1])
        with np.errstate(divide="ignore", invalid="ignore"):
            intersections = x + (base_loads - y) * (xx - x * x) / (xy - x * y)
        candidates = np.concatenate(
            [
                [min_balance, max_balance],
                temps,
                intersections[np.isfinite(intersections)],
            ]
        )
        return np.unique(candidates.clip(min_balance, max_balance))

    def fit_nonnegative_line(
        degree_days: np.ndarray, use: np.ndarray
    ) -> tuple[float, float, float]:
        """Return the RMSE, base load and slope of the non-negative least-squares fit."""
        centred = degree_days - degree_days.mean()
        slope = (
            max(centred @ use / (centred @ centred), 0) if np.ptp(degree_days) else 0.0
        )
        base_load = use.mean() - slope * degree_days.mean()
        if base_load < 0:
            base_load = 0.0
            slope = degree_days @ use / (degree_days @ degree_days)
        return (
            np.sqrt(np.mean((base_load + slope * degree_days - use) ** 2)),
            base_load,
            slope,
        )

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        metrics = [None] * len(_METRIC_COLUMNS)
        if len(days) >= min_days:
            sort_columns = ["outdoor_c", "use_kwh"]
            temps, use = days[sort_columns].sort_values(sort_columns).to_numpy().T
            (rmse, base_load, slope), balance_point = min(
                (
                    fit_nonnegative_line(np.maximum(balance_point - temps, 0), use),
                    balance_point,
                )
                for balance_point in get_balance_candidates(temps, use)
            )
            heating_load = slope * np.maximum(balance_point - temps, 0).mean()
            heating_pct = (
                100 * heating_load / (base_load + heating_load)
                if base_load + heating_load
                else None
            )
            metrics = [balance_point, base_load, slope, rmse, heating_pct]
        return pd.DataFrame([[days["edificio_id"].iloc[0], len(days), *metrics]])

    return fit


def fit_heating_signature(
    days: DataFrame,
    lowest_balance: float = 10,
    highest_balance: float = 20,
    min_days: int = 30,
) -> DataFrame:
    """Fit each building's heating signature by least squares of ``use_kwh`` on ``outdoor_c``.

    Daily use is modelled as ``base_kwh`` plus ``kwh_per_degree`` for each degree below ``balance_c``,
    with both coefficients non-negative. ``heating_pct`` is the heating load's share of the modelled
    use. Buildings with fewer than ``min_days`` days get ``n_days`` and null metrics.
    """
    buildings = spread_buildings(days.select("edificio_id", "outdoor_c", "use_kwh"))
    fit = _make_signature_fitter(lowest_balance, highest_balance, min_days)
    return buildings.groupBy("edificio_id").applyInPandas(fit, _SIGNATURE_SCHEMA)

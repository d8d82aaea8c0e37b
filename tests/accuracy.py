"""Accuracy checks for approximate and ML results, using exact DuckDB results as ground truth."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from heatledger.plans.shared_sql import WITH_SHARED
from tests.support import assert_same_table, run_sql


def _query_exact_results(query: str, data_dir: Path) -> pa.Table:
    return run_sql(f"{WITH_SHARED} {query}", data_dir)


def _join_with_exact(
    result: pa.Table, exact: pa.Table, keys: list[str]
) -> pd.DataFrame:
    """Assert that the tables match on all shared columns, then join them on ``keys``."""
    shared_cols = [name for name in result.column_names if name in exact.column_names]
    assert_same_table(result.select(shared_cols), exact.select(shared_cols))
    reference = exact.drop_columns([name for name in shared_cols if name not in keys])
    return result.to_pandas().merge(reference.to_pandas(), on=keys, validate="1:1")


def _check_percentiles(rows: pd.DataFrame, percentiles: tuple[int, ...]) -> None:
    for _, row in rows.iterrows():
        values, n = row["sample"], len(row["sample"])
        estimates = [row[f"p{percentile:02}"] for percentile in percentiles]
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (percentile + 1) / 100 * n + 1
            assert (values <= estimate).sum() >= (percentile - 1) / 100 * n - 1


def approx_gauge_quantiles(result: pa.Table, data_dir: Path) -> None:
    query = """
        SELECT edificio_id, date_trunc('month', time_index)::DATE AS month_start, gauge,
               count(*) AS n_values, list(value) AS sample
        FROM sensor_rows
        UNPIVOT (value FOR gauge IN (temperatura_ambiente, humedad_relativa, nivel_co2))
        GROUP BY ALL"""
    rows = _join_with_exact(
        result,
        _query_exact_results(query, data_dir),
        ["edificio_id", "month_start", "gauge"],
    )
    _check_percentiles(rows, (5, 50, 95))


def approx_daily_intensity_bands(result: pa.Table, data_dir: Path) -> None:
    query = """
        SELECT day, count(*) AS n_buildings, list((biomass_kwh + gas_kwh) / area_m2) AS sample
        FROM meter_days JOIN params USING (edificio_id)
        WHERE biomass_kwh + gas_kwh IS NOT NULL AND area_m2 > 0 GROUP BY ALL"""
    _check_percentiles(
        _join_with_exact(result, _query_exact_results(query, data_dir), ["day"]),
        (10, 50, 90),
    )


def approx_reporting_dwellings(result: pa.Table, data_dir: Path) -> None:
    query = """
        SELECT period, count(*) AS n_readings, count(DISTINCT (edificio_id, v)) AS true_dwellings,
               count(DISTINCT (edificio_id, entity_id, hour_start)) AS true_sensor_hours
        FROM (SELECT *, unnest([strftime(time_index, '%Y-%m-%d'), strftime(time_index, '%Y-%m'),
                                'all']) AS period FROM sensor_rows)
        GROUP BY ALL"""
    rows = _join_with_exact(result, _query_exact_results(query, data_dir), ["period"])
    for name in ("dwellings", "sensor_hours"):
        exact_counts = rows[f"true_{name}"]
        assert ((rows[name] - exact_counts).abs() <= 0.05 * exact_counts).all()


def fit_month_profile(result: pa.Table, data_dir: Path) -> None:
    eligible_sql = """FROM ledger WHERE n_days >= 25 AND use_kwh > 0
                    AND use_kwh <= area_m2 * baseline_kwh_m2 / 2"""
    counts_query = f"""SELECT month(month_start)::INT AS month_of_year, count(*) AS n_building_months,
                        energy_weight AS configured_weight {eligible_sql} GROUP BY ALL"""
    fitted = _join_with_exact(
        result, _query_exact_results(counts_query, data_dir), ["month_of_year"]
    )
    usage = f"SELECT edificio_id AS building, month(month_start) AS month, use_kwh {eligible_sql}"
    usage = _query_exact_results(usage, data_dir).to_pandas().assign(weight=1.0)
    for _ in range(200):
        by_building = usage.groupby("building")[["use_kwh", "weight"]].transform("sum")
        usage["level"] = by_building.use_kwh / by_building.weight
        by_month = usage.groupby("month")[["use_kwh", "level"]].transform("sum")
        usage["weight"] = by_month.use_kwh / by_month.level
    weights = usage.groupby("month").weight.first()[fitted.month_of_year]
    np.testing.assert_allclose(fitted.fitted_weight, weights / weights.sum(), rtol=1e-6)


def cluster_dwelling_climates(result: pa.Table, data_dir: Path) -> dict[str, float]:
    query = """
        SELECT edificio_id, v, median(temperatura_ambiente) AS median_temp,
               median(humedad_relativa) AS median_rh, median(nivel_co2) AS median_co2
        FROM sensor_rows GROUP BY ALL HAVING median_temp + median_rh + median_co2 IS NOT NULL"""
    rows = _join_with_exact(
        result, _query_exact_results(query, data_dir), ["edificio_id", "v"]
    )
    medians = rows.filter(like="median")
    z_scores = ((medians - medians.mean()) / medians.std(ddof=0)).fillna(0)
    centroids = z_scores.groupby(rows.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(rows)), rows.cluster]
    unexplained_variance_ratio = assigned_sq_distances.sum() / (z_scores**2).sum().sum()
    assert unexplained_variance_ratio <= 0.65
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    return {"variance left": unexplained_variance_ratio}


def forecast_daily_heat_use(result: pa.Table, data_dir: Path) -> dict[str, float]:
    query = """
        SELECT d.edificio_id, d.day, d.biomass_kwh + d.gas_kwh AS actual_kwh,
               max(h.biomass_kwh + h.gas_kwh) FILTER (h.day = d.day - 1) AS day_before,
               avg(h.biomass_kwh + h.gas_kwh) AS fortnight
        FROM meter_days d JOIN meter_days h
          ON h.edificio_id = d.edificio_id AND h.day BETWEEN d.day - 14 AND d.day - 1
        WHERE d.day >= DATE '2022-03-01'
        GROUP BY ALL HAVING actual_kwh + day_before IS NOT NULL"""
    rows = _join_with_exact(
        result, _query_exact_results(query, data_dir), ["edificio_id", "day"]
    )
    assert (np.isfinite(rows.predicted_kwh) & (rows.predicted_kwh >= 0)).all()
    errors = {
        name: (rows[name] - rows.actual_kwh).abs().median()
        for name in ("predicted_kwh", "day_before", "fortnight")
    }
    assert errors["predicted_kwh"] < min(errors["day_before"], errors["fortnight"])
    return errors


def expected_heat_use(result: pa.Table, data_dir: Path) -> None:
    query = """
        SELECT y.edificio_id, y.day + 1 AS day, d.biomass_kwh + d.gas_kwh AS actual_kwh
        FROM meter_days y LEFT JOIN meter_days d
          ON d.edificio_id = y.edificio_id AND d.day = y.day + 1
        WHERE y.day = DATE '2022-09-14' AND y.biomass_kwh + y.gas_kwh IS NOT NULL"""
    rows = _join_with_exact(
        result, _query_exact_results(query, data_dir), ["edificio_id", "day"]
    )
    assert (rows.predicted_kwh / rows.actual_kwh - 1).abs().median() < 0.2


def dwellings_at_risk(result: pa.Table, data_dir: Path) -> None:
    query = """
        SELECT y.edificio_id, y.v, y.day + 1 AS day,
               (4 * d.breach_hours > d.observed_hours)::INT AS outcome
        FROM dwelling_days y LEFT JOIN dwelling_days d
          ON d.edificio_id = y.edificio_id AND d.v = y.v AND d.day = y.day + 1
        WHERE y.day = DATE '2022-08-19'"""
    rows = _join_with_exact(
        result, _query_exact_results(query, data_dir), ["edificio_id", "v", "day"]
    )
    assert ((rows.probability - rows.outcome) ** 2).mean() <= 0.8 * rows.outcome.var(
        ddof=0
    )


def predict_next_day_discomfort(result: pa.Table, data_dir: Path) -> dict[str, float]:
    query = """
        SELECT edificio_id, v, day, 4 * breach_hours > observed_hours AS uncomfortable,
               (SELECT avg((4 * breach_hours > observed_hours)::INT) FROM dwelling_days
                WHERE day < DATE '2022-08-15') AS base_rate
        FROM dwelling_days d
        WHERE day >= DATE '2022-08-15' AND EXISTS (
            FROM dwelling_days y
            WHERE y.edificio_id = d.edificio_id AND y.v = d.v AND y.day = d.day - 1)"""
    rows = _join_with_exact(
        result, _query_exact_results(query, data_dir), ["edificio_id", "v", "day"]
    )
    assert rows.probability.between(0, 1).all()
    brier_scores = {
        name: ((rows[name] - rows.uncomfortable) ** 2).mean()
        for name in ("probability", "base_rate")
    }
    assert brier_scores["probability"] <= 0.8 * brier_scores["base_rate"]
    return brier_scores


def detect_wasteful_operation(result: pa.Table, data_dir: Path) -> dict[str, float]:
    periods = (
        result.to_pandas().query("assessed").sort_values(["edificio_id", "first_day"])
    )
    assert (periods.wasteful_days >= 7).all()
    assert (periods.excess_pct > 20).all()
    for _, group in periods.groupby("edificio_id"):
        assert (group.first_day.to_numpy()[1:] > group.last_day.to_numpy()[:-1]).all()
    flagged_ratio = (
        periods.wasteful_days.sum()
        / _query_exact_results("FROM meter_days", data_dir).num_rows
    )
    assert flagged_ratio < 0.1
    return {"spells": len(periods), "share of days": flagged_ratio}


def fit_heating_signature(result: pa.Table, data_dir: Path) -> dict[str, float]:
    fits = result.to_pandas().query("n_days >= 30")
    assert fits.balance_c.between(10, 20).all()
    assert (fits[["base_kwh", "kwh_per_degree"]] >= 0).all(axis=None)
    mean_kwh = fits.base_kwh / (1 - fits.heating_pct / 100)
    relative_error = (fits.rmse_kwh / mean_kwh).median()
    assert relative_error < 0.4
    return {"median error against the mean use": relative_error}

"""Tests for sketches and models: accuracy on sample data and behaviour on synthetic cases."""

import math
import random
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from heatledger.models.climate_types import cluster_climates
from heatledger.models.discomfort_risk import predict_discomfort
from heatledger.models.heat_forecast import forecast_heat_use
from heatledger.models.heating_signature import fit_heating_signature
from heatledger.models.month_profile import fit_month_profile
from heatledger.models.wasteful_operation import detect_waste_episodes
from heatledger.operators.comfort import sensor_hours
from heatledger.operators.sketches import reporting_coverage
from heatledger.plans import estimates
from heatledger.plans.catalogue import QUERIES
from heatledger.schemas import DATE, DOUBLE, INT, STRING, build_schema
from heatledger.sources.inputs import read_month_profiles
from tests import accuracy
from tests.support import (
    METER,
    assert_rows,
    building,
    frame,
    make_reading,
    collect_rows,
    running_ahead,
    get_selected_param_values,
    make_params_df,
    telemetry,
    utc,
)

ESTIMATE_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
]
APPROX_QUERIES = [name for name in ESTIMATE_QUERIES if name.startswith("approx_")]

MONTHLY_USAGE_SCHEMA = build_schema(
    edificio_id=STRING, month_start=DATE, n_days=INT, biomass_kwh=DOUBLE, gas_kwh=DOUBLE
)
DAILY_USAGE_SCHEMA = build_schema(
    edificio_id=STRING, day=DATE, biomass_kwh=DOUBLE, gas_kwh=DOUBLE
)
DAILY_WEATHER_SCHEMA = build_schema(
    edificio_id=STRING, outdoor_c=DOUBLE, use_kwh=DOUBLE
)
CLIMATE_SCHEMA = build_schema(
    v=STRING, median_temp=DOUBLE, median_rh=DOUBLE, median_co2=DOUBLE
)


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_case(name, dataset):
        return QUERIES[name](spark, str(folders[dataset])).toArrow()

    cases = get_selected_param_values(request, "name", "data")
    with running_ahead({case: partial(run_case, *case) for case in cases}) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, "sample") for name in ESTIMATE_QUERIES]
    + [(name, "awkward") for name in APPROX_QUERIES],
)
def test_estimate_meets_accuracy_threshold(results, folders, name, data):
    getattr(accuracy, name)(results[name, data].result(), folders[data])


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    readings = spark.range(60_000).selectExpr(
        "string(id) AS edificio_id",
        "'urn:ngsd-ld:viv01:vent' AS entity_id",
        "timestamp_seconds(id * 2) AS time_index",
    )
    baseline = reporting_coverage(readings).drop("n_readings")
    with_duplicates = reporting_coverage(readings.union(readings).repartition(3)).drop(
        "n_readings"
    )
    assert_rows(with_duplicates, collect_rows(baseline))
    assert baseline.filter("period = 'all'").first().dwellings == pytest.approx(
        60_000, rel=0.05
    )


def get_fitted_weights(spark, monthly_usage):
    rows = [
        (name, date(2022, month, 1), 28, usage, 0)
        for name, month, usage in monthly_usage
    ]
    params = make_params_df(
        spark, *(building(name) for name in {row[0] for row in rows})
    )
    fit = fit_month_profile(
        frame(spark, rows, MONTHLY_USAGE_SCHEMA), params, read_month_profiles(spark)
    )
    return dict(collect_rows(fit.select("month_of_year", "fitted_weight")))


def test_month_profile_is_recovered_from_overlapping_months_across_building_scales(
    spark,
):
    true_weights = {month: month / 78 for month in range(1, 13)}
    monthly_usage = [
        (f"b{start_month}", month, true_weights[month] * 10 ** (start_month % 6))
        for start_month in range(1, 12)
        for month in (start_month, start_month + 1)
    ]
    assert get_fitted_weights(spark, monthly_usage) == pytest.approx(
        true_weights, rel=1e-6
    )


def test_month_profile_preserves_ratios_within_disconnected_month_groups(spark):
    monthly_usage = [
        ("a", 1, 300),
        ("a", 2, 100),
        ("b", 7, 10),
        ("b", 8, 20),
        ("c", 12, 5),
    ]
    weights = get_fitted_weights(spark, monthly_usage)
    assert weights[1] / weights[2] == pytest.approx(3)
    assert weights[8] / weights[7] == pytest.approx(2)
    assert weights[12] > 0
    assert sum(weights.values()) == pytest.approx(1)


def test_month_profile_excludes_resets_and_idle_months(spark):
    assert get_fitted_weights(spark, [("a", 1, 1e9), ("a", 2, 0), ("a", 3, None)]) == {}


@pytest.mark.parametrize(
    "temperatures", [[], [20], [18, 24], [20, 20.125, 20.25, -127]]
)
def test_few_distinct_climates_get_one_cluster_each(spark, temperatures):
    rows = [
        (str(n), temp, 50, 700)
        for n, temp in enumerate(temperatures + temperatures[:1] * 30)
    ]
    clustered = cluster_climates(frame(spark, rows, CLIMATE_SCHEMA))
    pairs = collect_rows(clustered.select("median_temp", "cluster").distinct())
    assert sorted(cluster for _, cluster in pairs) == list(range(len(temperatures)))


def test_heat_forecast_has_no_lookahead_leakage(spark):
    start_date = date(2022, 1, 1)
    change_date = date(2022, 3, 10)
    rng = random.Random(1)
    daily_usage = [
        (name, start_date + timedelta(n), rng.uniform(80, 120), 0)
        for name, start_offset in (("a", 0), ("b", 0), ("newcomer", 65))
        for n in range(start_offset, 80)
    ]
    perturbed = [
        (name, day, usage * (9 if day >= change_date else 1), 0)
        for name, day, usage, _ in daily_usage
    ]

    def get_forecasts(rows):
        result = forecast_heat_use(
            frame(spark, rows, DAILY_USAGE_SCHEMA), learn_before=date(2022, 3, 1)
        )
        return result.filter(result.day <= change_date).drop("actual_kwh")

    expected = collect_rows(get_forecasts(daily_usage))
    assert {name for name, *_ in expected} == {"a", "b", "newcomer"}
    assert_rows(get_forecasts(perturbed), expected)
    assert_rows(
        get_forecasts(row for row in daily_usage if row[1] < change_date), expected
    )


def test_heat_forecast_falls_back_to_recent_level_without_training_data(spark):
    daily_usage = [
        ("a", date(2022, 5, day), usage, 0)
        for day, usage in ((1, 10), (2, 30), (3, 5), (5, 5))
    ]
    result = forecast_heat_use(
        frame(spark, daily_usage, DAILY_USAGE_SCHEMA), learn_before=date(2022, 3, 1)
    )
    assert_rows(
        result.selectExpr("dayofmonth(day)", "actual_kwh", "predicted_kwh"),
        [(2, 30, 10), (3, 5, 20), (4, None, 10), (6, None, 7.5)],
    )


def get_discomfort_probabilities(spark, temp_fn, learn_before):
    rows = [
        make_reading(
            f"urn:ngsd-ld:viv0{dwelling}:vent",
            f"2022-08-{day:02}",
            temp=temp_fn(dwelling, day),
        )
        for dwelling in range(4)
        for day in range(1, 21)
    ]
    hours = sensor_hours(telemetry(spark, rows), make_params_df(spark))
    return predict_discomfort(hours, learn_before).select("v", "day", "probability")


def test_discomfort_risk_has_no_same_day_leakage(spark):
    def get_baseline_temp(dwelling, day):
        return 24 + (dwelling * 7 + day // 3) % 5

    def get_perturbed_temp(dwelling, day):
        return 35 if day == 20 else get_baseline_temp(dwelling, day)

    baseline = get_discomfort_probabilities(spark, get_baseline_temp, date(2022, 8, 15))
    perturbed = get_discomfort_probabilities(
        spark, get_perturbed_temp, date(2022, 8, 15)
    )
    assert_rows(
        perturbed.filter("day <= '2022-08-20'"),
        collect_rows(baseline.filter("day <= '2022-08-20'")),
    )
    assert perturbed.filter("day = '2022-08-21' AND probability > 0.5").count() == 4


@pytest.mark.parametrize("learn_before", [date(2022, 1, 1), date(2022, 8, 15)])
def test_discomfort_risk_handles_empty_or_all_negative_training_data(
    spark, learn_before
):
    predictions = get_discomfort_probabilities(
        spark, lambda dwelling, day: 21, learn_before
    )
    assert {probability for *_, probability in collect_rows(predictions)} == {0}


def detect_usage_periods(
    spark, days_by_building, scale_fn, is_reset=lambda name, n: False
):
    """Detect waste episodes in synthetic readings, scaling day n usage by ``scale_fn(name, n)``."""
    rng, rows = random.Random(3), []
    for name, n_days in days_by_building.items():
        counter = 1e6
        for n in range(n_days):
            midnight = utc("2022-01-01") + timedelta(n)
            rows.append(make_reading(METER, midnight, name, biomass=counter, gas=0))
            usage = (
                (300 + 150 * math.cos(n / 58))
                * rng.uniform(0.93, 1.07)
                * scale_fn(name, n)
            )
            counter = usage + (0 if is_reset(name, n) else counter)
            evening = midnight + timedelta(hours=23)
            rows.append(make_reading(METER, evening, name, biomass=counter, gas=0))
    params = make_params_df(spark, *map(building, days_by_building))
    episodes = detect_waste_episodes(
        telemetry(spark, rows), params, read_month_profiles(spark)
    )
    return sorted(episodes.collect())


def test_detects_injected_waste_episode_and_ignores_cold_snap_reset_and_short_spike(
    spark,
):
    def get_scale(name, n):
        building_scales = {
            "a": 1.5 if 150 <= n < 180 else 1,
            "b": 1.8 if 100 <= n < 104 else 1,
        }
        return building_scales.get(name, 1) * (1.6 if 40 <= n < 55 else 1)

    days_by_building = dict.fromkeys("abcdefg", 300) | {"h": 20}
    (episode,) = detect_usage_periods(
        spark, days_by_building, get_scale, lambda name, n: (name, n) == ("c", 200)
    )
    assert episode[:4] == ("a", date(2022, 5, 31), date(2022, 6, 29), 30)
    assert episode.excess_pct == pytest.approx(50, abs=5)
    assert episode.excess_eur == pytest.approx(episode.excess_kwh * 0.08)


@pytest.mark.parametrize(
    ("names", "history", "length", "times"),
    [
        ("abcdefgh", 300, 20, 8),
        ("abcdefgh", 59, 8, 2),
        ("abcd", 300, 20, 8),
        ("a", 120, 10, 2),
    ],
)
def test_detects_waste_with_large_excess_short_history_or_few_buildings(
    spark, names, history, length, times
):
    def get_scale(name, n):
        return times if name == "a" and 35 <= n < 35 + length else 1

    (episode,) = detect_usage_periods(spark, dict.fromkeys(names, history), get_scale)
    assert episode[:4] == ("a", date(2022, 2, 5), date(2022, 2, 4 + length), length)
    assert episode.excess_pct == pytest.approx(100 * (times - 1), rel=0.2)


def test_buildings_with_insufficient_history_are_marked_not_assessed(spark):
    rows = detect_usage_periods(
        spark, {"a": 15, "b": 14, "c": 1, "d": 0}, lambda name, n: 1
    )
    assert [(row.edificio_id, row.assessed) for row in rows] == [
        (name, False) for name in "bcd"
    ]


def test_heating_signature_recovers_exact_parameters_and_respects_bounds(spark):
    usage_fns = {
        "exact": lambda temp: 40 + 12 * max(15.37 - temp, 0),
        "no base load": lambda temp: 5 * max(11.1 - temp, 0),
        "cooling": lambda temp: 100 + temp,
        "idle": lambda temp: 0,
    }
    rows = [
        (name, temp, usage_fn(temp))
        for name, usage_fn in usage_fns.items()
        for temp in range(30)
    ]
    daily_weather = frame(
        spark, [*rows, *(("short", 5, 1),) * 29], DAILY_WEATHER_SCHEMA
    )
    mean_heating = 12 * sum(15.37 - temp for temp in range(16)) / 30
    assert_rows(
        fit_heating_signature(daily_weather),
        [
            ("exact", 30, 15.37, 40, 12, 0, 100 * mean_heating / (40 + mean_heating)),
            ("no base load", 30, 11.1, 0, 5, 0, 100),
            ("cooling", 30, 10, 114.5, 0, math.sqrt(899 / 12), 0),
            ("idle", 30, 10, 0, 0, 0, None),
            ("short", 29, *[None] * 5),
        ],
    )


def test_heating_signature_matches_or_beats_grid_search_on_noisy_data(spark):
    rng = np.random.default_rng(4)
    temps = rng.uniform(-5, 28, (12, 40)).round()
    usage = 9 * np.maximum(rng.uniform(5, 25, (12, 1)) - temps, 0) + rng.gamma(
        1, 20, temps.shape
    )
    rows = [(f"{n:02}", *day) for n in range(12) for day in zip(temps[n], usage[n])]
    fits = (
        fit_heating_signature(frame(spark, rows, DAILY_WEATHER_SCHEMA))
        .orderBy("edificio_id")
        .collect()
    )
    for fit, outdoor_temps, actual_usage in zip(fits, temps, usage, strict=True):
        degree_days = np.maximum(np.linspace(10, 20, 101)[:, None] - outdoor_temps, 0)
        residuals = actual_usage - np.linspace(0, 25, 251)[:, None, None] * degree_days
        errors = residuals - np.maximum(residuals.mean(axis=2, keepdims=True), 0)
        best_rmse = np.sqrt((errors**2).mean(axis=2).min())
        assert 0.99 * best_rmse < fit.rmse_kwh <= best_rmse + 1e-9

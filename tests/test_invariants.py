"""Invariants that must hold for any telemetry, tested on the edge-case dataset."""

import pytest

from heatledger.operators import comfort, comfort_insights, counter_steps, silo
from heatledger.operators.scorecard import building_scorecard
from heatledger.plans import comfort as comfort_plans
from heatledger.plans import heat_use, steps
from heatledger.plans.folder import ALARM_THRESHOLD_PCT, AS_OF, DataFolder
from tests.support import assert_same_table, collect_rows


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return DataFolder(spark, str(awkward_data))


def test_building_results_are_independent_of_other_buildings_and_row_order(data):
    def build_scorecard(readings, params):
        return building_scorecard(
            readings, params, data.profiles, AS_OF, ALARM_THRESHOLD_PCT
        )

    building_filter = "edificio_id = '7'"
    reordered_df = (
        data.readings.where(building_filter)
        .repartition(3)
        .sortWithinPartitions("nivel_co2")
    )
    assert_same_table(
        build_scorecard(reordered_df, data.params.where(building_filter)),
        build_scorecard(data.readings, data.params).where(building_filter),
    )


def test_silo_stock_never_increases_between_refills_and_ignores_duplicates(data):
    baseline = silo.stock_between_refills(
        data.readings, data.params, data.refills
    ).toArrow()
    result_df = silo.stock_between_refills(
        data.readings.union(data.readings),
        data.params,
        data.refills.union(data.refills),
    )
    assert_same_table(result_df, baseline)
    cycles = (
        baseline.to_pandas()
        .dropna()
        .sort_values("day")
        .groupby(["edificio_id", "refill_date"])
    )
    assert cycles.remaining_kwh.is_monotonic_decreasing.all()


def test_daily_interpolation_preserves_total_heat_use(data):
    def sum_use_by_counter(daily_use_fn):
        daily_df = daily_use_fn(
            counter_steps.counter_points(data.readings, data.params)
        )
        return daily_df.groupBy(*counter_steps.COUNTER_KEY).sum("use_kwh")

    assert_same_table(
        sum_use_by_counter(counter_steps.interpolated_daily_use),
        sum_use_by_counter(counter_steps.reset_safe_daily_use),
    )


def test_wider_comfort_bands_never_increase_breach_hours(data):
    hourly_df = comfort.sensor_hours(data.readings, data.params)
    scenarios = (
        comfort_insights.limit_sensitivity(hourly_df, range(-6, 7))
        .toArrow()
        .to_pandas()
    )
    by_season = scenarios.sort_values("widening").groupby(["edificio_id", "season"])
    assert by_season.breach_hours.is_monotonic_decreasing.all()
    baseline_hours = scenarios[scenarios.widening == 0].breach_hours.sum()
    assert baseline_hours == hourly_df.where("discomfort = 1").count()


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (heat_use.daily_counter_use, ["day"]),
        (comfort_plans.hourly_gauge_means, ["v", "hour_start"]),
        (steps.order_kpi_series, ["kpi_id", "time"]),
    ],
)
def test_series_are_sorted_within_each_building(spark, awkward_data, query, order):
    result = query(spark, str(awkward_data)).toArrow()
    rows = collect_rows(result.select(["edificio_id", *order]))
    assert sorted(rows, key=lambda row: row[0]) == sorted(rows)

"""Unit tests for the four indicators, using small inputs with hand-calculated results."""

from datetime import date, datetime

import pytest

from heatledger.functions.periods import month_start, trailing_year_bounds
from heatledger.operators import comfort, counter_steps, savings, silo
from heatledger.operators.filters import filter_entity, filter_entity_pattern
from heatledger.operators.results import tag_kpi
from heatledger.sources.inputs import read_month_profiles
from tests.support import (
    METER,
    SENSOR,
    assert_rows,
    building,
    make_reading,
    collect_rows,
    make_params_df,
    telemetry,
)

AS_OF = date(2022, 9, 15)

YEAR_OF_READINGS = [
    make_reading(METER, "2021-08-30 12:00", biomass=0, gas=0),  # before the period
    make_reading(
        METER, "2021-08-31 00:00", biomass=100, gas=50
    ),  # one day of a thirteenth month
    make_reading(METER, "2021-08-31 23:00", biomass=300, gas=100),
    make_reading(METER, "2022-01-01 00:00", biomass=10000, gas=5000),
    make_reading(METER, "2022-01-31 23:00", biomass=30000, gas=15000),
    make_reading(
        METER, "2022-02-01 00:00", biomass=30100, gas=15100
    ),  # above the baseline
    make_reading(METER, "2022-02-28 23:00", biomass=55100, gas=25100),
    make_reading(METER, "2022-03-01 00:00", biomass=56000),  # no gas values
    make_reading(METER, "2022-03-31 23:00", biomass=60000),
    make_reading(METER, "2022-04-01 00:00", gas=27000),  # no biomass values
    make_reading(METER, "2022-04-30 23:00", gas=28000),
    make_reading(METER, "2022-08-01 00:00", biomass=70000, gas=30000),
    make_reading(
        METER, "2022-08-31 00:00", biomass=73000, gas=30000
    ),  # at the upper bound
    make_reading(
        METER, "2022-08-31 12:00", biomass=74000, gas=31000
    ),  # after the upper bound
    make_reading("urn:ngsd-ld:prod:agua", "2022-01-15 00:00", biomass=0, gas=0),
]


@pytest.fixture(scope="module")
def year(spark):
    return (
        telemetry(spark, YEAR_OF_READINGS),
        make_params_df(spark),
        read_month_profiles(spark),
    )


def test_silo_stock_decreases_by_daily_counter_range(spark):
    readings = [
        make_reading(METER, "2022-04-05 23:00", biomass=900),  # before the refill
        make_reading(METER, "2022-04-06 00:00", biomass=1000),
        make_reading(METER, "2022-04-06 23:00", biomass=1300),
        make_reading(
            METER, "2022-04-07 01:00", biomass=1350
        ),  # overnight use of 50 is not counted
        make_reading(METER, "2022-04-07 22:00", biomass=1600),
        make_reading(
            METER, "2022-04-08 12:00", biomass=1700
        ),  # only reading of the day
        make_reading(
            METER, "2022-04-09 12:00"
        ),  # an all-null day, followed by a day with no rows
        make_reading(METER, "2022-04-11 00:00", biomass=2000),
        make_reading(METER, "2022-04-11 12:00", biomass=2100),
        make_reading(METER, "2022-04-12 00:00", biomass=45000),
        make_reading(METER, "2022-04-12 12:00", biomass=0),  # counter reset
    ]
    result_df = silo.kpi_silo_autonomy(
        telemetry(spark, readings), make_params_df(spark)
    )
    assert_rows(
        result_df.select("fecha", "v_01"),
        [
            ("04-06", 40652),
            ("04-07", 40402),
            ("04-08", 40402),
            ("04-09", None),
            ("04-11", 40302),
            ("04-12", -4698),
        ],
    )


def test_delivery_is_due_only_when_stock_is_strictly_below_reserve(spark):
    readings = [
        make_reading(METER, f"2022-01-0{day} {hour}:00", biomass=value)
        for day, use_kwh in enumerate([80, 1, 250, 79, 1], start=1)
        for hour, value in ((10, 0), (20, use_kwh))
    ]
    params = make_params_df(spark, building(silo_capacity_kg=25.2, fuel_kwh_per_kg=4))
    assert_rows(
        silo.delivery_schedule(telemetry(spark, readings), params),
        [
            ("b0", 1, date(2022, 1, 2), 19, 20.25),
            ("b0", 2, date(2022, 1, 3), -150, 62.5),
        ],
    )


def test_discomfort_counts_hourly_means_outside_seasonal_limits(spark):
    def make_room_reading(time, temp, rh, co2, entity=SENSOR):
        return make_reading(entity, time, temp=temp, rh=rh, co2=co2)

    readings = [
        make_room_reading("2022-03-20 10:00", 21, 60, 800),  # the last day of winter
        make_room_reading("2022-03-21 10:00", 21, 60, 800),
        make_room_reading(
            "2022-08-13 10:00", 25, 45, 800
        ),  # hourly mean equals the limit
        make_room_reading("2022-08-13 10:30", 27, 45, 800),
        make_room_reading("2022-08-13 11:00", 17, 30, 1200),
        make_room_reading(
            "2022-08-13 12:00", 30, 70, 1500
        ),  # three breaches count once
        make_room_reading("2022-08-13 13:00", None, None, None),
        make_room_reading("2022-08-13 14:00", None, 45, 1201),
        make_room_reading("2022-08-13 15:00", 21, 29.5, 800),
        make_room_reading("2022-08-13 23:30", 16.5, 45, 800),
        make_room_reading("2022-09-21 10:00", 21, 60, 800),  # the last day of summer
        make_room_reading("2022-09-22 00:00", 21, 60, 800),  # at the upper bound
        make_room_reading("2022-09-22 01:00", 30, 45, 800),  # after the upper bound
        make_room_reading(
            "2022-08-13 12:00", 30, 45, 800, "urn:ngsd-ld:viv021:vent"
        ),  # shared dwelling code
        make_room_reading("2022-08-13 12:00", 30, 45, 800, "urn:ngsd-ld:viv022:vent"),
        make_room_reading("2022-08-13 12:00", 30, 45, 800, "urn:ngsd-ld:viv03:vent2"),
    ]
    result_df = comfort.kpi_discomfort_hours(
        telemetry(spark, readings),
        make_params_df(spark),
        date(2022, 3, 20),
        date(2022, 9, 22),
    )
    assert_rows(
        result_df.select("v", "fecha", "v_01"),
        [
            ("viv01", "2022-03-20", 1),
            ("viv01", "2022-03-21", 0),
            ("viv01", "2022-08-13", 4),
            ("viv01", "2022-09-21", 0),
            ("viv01", "2022-09-22", 1),
            ("viv02", "2022-08-13", 2),
        ],
    )


@pytest.mark.parametrize(
    ("day", "length"), [(date(2021, 10, 31), 25), (date(2022, 3, 27), 23)]
)
def test_local_day_length_reflects_dst_transitions(spark, day, length):
    readings = [
        make_reading(SENSOR, f"{day:%Y-%m}-{day_of_month} {hour:02}:10", temp=30)
        for day_of_month in (day.day - 1, day.day)
        for hour in range(24)
    ]
    hourly_df = comfort.sensor_hours(
        telemetry(spark, readings), make_params_df(spark), zone="Europe/Madrid"
    )
    assert ("b0", "viv01", day, length, length) in collect_rows(
        comfort.daily_discomfort_hours(hourly_df)
    )


def test_alarm_uses_seven_calendar_day_window_and_exclusive_threshold(spark):
    temperatures = {"01 10": 30, "07 10": 21, "07 11": 21, "07 12": 21, "08 10": 21}
    readings = [
        make_reading(SENSOR, f"2022-08-{day_hour}:00", temp=temp)
        for day_hour, temp in temperatures.items()
    ]
    alarms_df = comfort.discomfort_alarm_7d(
        telemetry(spark, readings), make_params_df(spark), 25
    )
    assert_rows(
        alarms_df.select("discomfort_pct", "alarm"),
        [(100, True), (25, False), (0, False)],
    )


def test_energy_savings_for_trailing_year(year):
    assert_rows(
        savings.kpi_energy_savings(*year, AS_OF).select("fecha", "v_01", "v_02"),
        [
            ("2021-08", 97.452241, 765.003520),
            ("2022-01", 23.567222, 740.014080),
            ("2022-02", -18.895433, -444.989440),
            ("2022-03", None, None),
            ("2022-04", None, None),
            ("2022-08", 69.426889, 545.003520),
        ],
        tolerance=1e-6,
    )


def test_co2_reduction_for_trailing_year(year):
    assert_rows(
        savings.kpi_co2_reduction(*year, AS_OF).select("time", "v_01", "v_02"),
        [
            (datetime(2021, 8, 1), 99.692402, 1.976037),
            (datetime(2022, 1, 1), 86.698474, 7.947969),
            (datetime(2022, 2, 1), 82.422984, 5.718069),
            (datetime(2022, 3, 1), None, None),
            (datetime(2022, 4, 1), 96.030996, 2.950368),
            (datetime(2022, 8, 1), 100.0, 1.982134),
        ],
        tolerance=1e-6,
    )


def test_annual_savings_sum_full_months_with_both_counters(year):
    use_kwh = 30000 + 35000 + 5000
    baseline_kwh = 2920.4 * 84 * (0.16 + 0.12 + 0.04)
    assert_rows(
        savings.annual_energy_reduction(*year, AS_OF),
        [
            (
                "b0",
                3,
                use_kwh,
                baseline_kwh,
                100 * (1 - use_kwh / baseline_kwh),
                0.08 * (baseline_kwh - use_kwh),
            )
        ],
    )


def test_daily_interpolation_preserves_total_use_and_fills_gaps(year):
    daily_df = counter_steps.interpolated_daily_use(
        counter_steps.counter_points(*year[:2])
    )
    totals_df = daily_df.groupBy("counter").agg({"use_kwh": "sum", "day": "count"})
    assert_rows(
        totals_df.select("counter", "sum(use_kwh)", "count(day)"),
        [("biomass", 74000, 367), ("gas", 31000, 367)],
    )


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        (date(2022, 9, 15), date(2021, 8, 31), date(2022, 8, 31)),
        (date(2023, 1, 1), date(2021, 12, 31), date(2022, 12, 31)),
        (date(2024, 3, 10), date(2023, 3, 1), date(2024, 2, 29)),
        (date(2025, 3, 10), date(2024, 2, 29), date(2025, 2, 28)),
    ],
)
def test_trailing_year_bounds(as_of, first, last):
    assert trailing_year_bounds(as_of) == (first, last)


def test_month_start_offset_crosses_year_boundary():
    assert month_start(date(2022, 1, 31), -1) == date(2021, 12, 1)
    assert month_start(date(2022, 12, 31), 1) == date(2023, 1, 1)


@pytest.mark.parametrize(
    ("pattern", "kept"),
    [
        (".*:vent", ["a:vent", "\n:vent"]),
        (".+:vent", ["a:vent", "\n:vent"]),
        ("a:v|b", ["b"]),
    ],
)
def test_sensor_pattern_must_match_full_entity_id(spark, pattern, kept):
    entity_ids = [
        "a:vent",
        "\n:vent",
        "a:vent2",
        "a:VENT",
        "a:vent ",
        "a:vent\n",
        "b",
        "ab",
    ]
    readings = telemetry(
        spark, [make_reading(entity, "2022-01-01") for entity in entity_ids]
    )
    assert_rows(filter_entity_pattern(readings, pattern).select("entity_id"), zip(kept))


def test_filters_single_meter_and_tags_building_and_kpi(year):
    water_df = tag_kpi(
        filter_entity(year[0], "urn:ngsd-ld:prod:agua"), "KPI_11", building="001"
    )
    assert_rows(water_df.select("edificio_id", "kpi_id"), [("001", "KPI_11")])

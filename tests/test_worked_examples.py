"""Test reports and jobs against expected rows calculated by hand from their definitions.

Each example is named after its query and returns the input tables, the columns to select and the
expected rows. The inputs cover ties or duplicates, nulls, and boundary values.
"""

import math
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from heatledger import schemas
from heatledger.plans.catalogue import QUERIES
from tests.support import (
    METER,
    assert_rows,
    building,
    make_reading,
    running_ahead,
    get_selected_param_values,
    utc,
    write_table,
)

day = date.fromisoformat
at = datetime.fromisoformat

SCHEMAS = {
    "etbuilding": schemas.TELEMETRY,
    "building_params": schemas.BUILDING_PARAMS,
    "month_profiles": schemas.MONTH_PROFILES,
    "silo_refills": schemas.SILO_REFILLS,
    "run_requests": schemas.RUN_REQUESTS,
    "kpi_edi": schemas.KPI_EDI,
    "kpi_viv": schemas.KPI_VIV,
}
EXAMPLES = {}


def example(function):
    EXAMPLES[function.__name__] = function
    return function


def plain(name="a", **overrides):
    """Create building parameters with round-number defaults.

    The monthly baseline is 1000 kWh and 200 kg of CO2; a kWh of gas emits 0.1 kg and costs 0.5.
    """
    defaults = dict(area_m2=100, baseline_kwh_m2=100, price_eur_kwh=0.5)
    defaults |= dict(gas_scale=0.5, gas_kg_per_kwh=0.2, baseline_kg_per_kwh=0.2)
    return building(
        name, **defaults | dict(silo_capacity_kg=250, fuel_kwh_per_kg=4) | overrides
    )


DEFAULT_INPUTS = {
    "building_params": [plain("a"), plain("b"), plain("c")],
    "month_profiles": [
        (name, month, 0.1) for name in ("energy", "co2") for month in range(1, 13)
    ],
}


def make_usage_readings(name, dt, biomass=0, gas=0):
    """Create two same-day meter readings that differ by the given usage; None omits a counter."""
    usage = {
        k: kwh for k, kwh in dict(biomass=biomass, gas=gas).items() if kwh is not None
    }
    return [
        make_reading(METER, f"{dt} 00:00", name, **dict.fromkeys(usage, 5000)),
        make_reading(
            METER, f"{dt} 23:59", name, **{k: 5000 + kwh for k, kwh in usage.items()}
        ),
    ]


def make_counter_readings(name, start, *values, hours=1):
    """Create evenly spaced readings with the given biomass values and a constant gas counter."""
    timestamps = (utc(start) + timedelta(hours=hours * i) for i in range(len(values)))
    return [
        make_reading(METER, ts, name, biomass=value, gas=7)
        for ts, value in zip(timestamps, values)
    ]


def room(dwelling, ts, temp=21, name="a", **measurements):
    return make_reading(
        f"urn:ngsd-ld:viv0{dwelling}:vent", ts, name, temp=temp, **measurements
    )


def make_stored_kpi_row(name, kpi_id, ts, value=1):
    return (name, kpi_id, "old", value, None, None, utc(ts))


@example
def annual_co2_reduction():
    readings = make_usage_readings("a", "2021-08-31", gas=999) + make_usage_readings(
        "a", "2022-09-01", gas=999
    )
    readings += make_usage_readings(
        "a", "2021-09-01", gas=500
    ) * 2 + make_usage_readings("a", "2022-08-31", None, 1500)
    readings += make_usage_readings("a", "2022-01-05", gas=None) + make_usage_readings(
        "b", "2022-01-05", gas=None
    )
    return (
        {"etbuilding": readings},
        "*",
        [("a", 2, 200, 400, 50, 0.2), ("b", 0, *[None] * 4)],
    )


@example
def portfolio_savings_rollup():
    readings = make_usage_readings("a", "2021-12-31", 300, 100) + make_usage_readings(
        "a", "2022-01-01", 1200
    )
    readings += make_usage_readings("b", "2022-01-01", 600) * 2 + make_usage_readings(
        "c", "2022-01-01", 5, None
    )
    params = [plain("a"), plain("b", price_eur_kwh=None), plain("c")]
    expected = [(period, 1, 400, 1000, 60, 300) for period in ("2021-12", "2021")]
    expected += [(period, 2, 1800, 2000, 10, -100) for period in ("2022-01", "2022")]
    expected += [("all", 2, 2200, 3000, 80 / 3, 200)]
    return {"etbuilding": readings, "building_params": params}, "*", expected


@example
def rolling_annual_savings():
    usage = {
        "2021-07-09": 100,
        "2021-08-09": None,
        "2022-06-09": 500,
        "2022-07-09": 500,
    }
    readings = [
        row for dt, kwh in usage.items() for row in make_usage_readings("a", dt, kwh)
    ]
    expected = [
        (100, None, 1, 90),
        (None, None, 1, 90),
        (500, None, 2, 70),
        (500, 100, 2, 50),
    ]
    return (
        {"etbuilding": readings},
        "use_kwh year_ago_kwh months_counted saving_pct_12m",
        expected,
    )


@example
def corrected_savings_ledger():
    cases = {
        "one zero": ([500000, 0, 500020], 20),
        "two zeros": ([500000, 0, 0, 500020], 20),
        "three zeros": ([500000, 500005, 0, None, 0, 0, 500020], 20),
        "days of zeros": ([500000, *[0] * 100, 500020], 20),
        "mixed lows": ([500000, 9, 0, 4, 500000, 500020], 20),
        "leading zeros": ([0, 0, 500000, 500010, 500020], 20),
        "spike": ([500000, 9e6, 500020], 20),
        "spikes and a zero": ([*range(500, 510), 0, 9e6, 8e6, *range(511, 521)], 20),
        "new meter": ([0, 10, 20, 30], 30),
        "reset": ([500000, 500010, 0, 10, 20], 30),
        "reset and past the old level": ([50, 0, 20, 40, 60], 60),
        "reset, then a zero": ([500000, 5, 900, 0, 0, 905], 900),
    }
    readings = [
        row
        for name in cases
        for row in make_counter_readings(name, "2022-01-09T22", *cases[name][0])
    ]
    readings += make_counter_readings(
        "month's end", "2022-01-31T22", 500000, 0, 0, 500030
    )
    expected = [(name, 1, kwh) for name, (_, kwh) in cases.items()]
    expected += [("month's end", 1, 20), ("month's end", 2, 10)]
    params = [plain(name) for name in (*cases, "month's end")]
    tables = {"etbuilding": readings * 2, "building_params": params}
    return tables, "edificio_id month(month_start) use_kwh", expected


@example
def silo_autonomy_percent():
    usage = {
        "2022-04-05": 77,
        "2022-04-06": 250,
        "2022-04-07": None,
        "2022-04-09": 1000,
    }
    readings = [
        row
        for dt, kwh in usage.items()
        for row in make_usage_readings("a", dt, kwh) * 2
    ]
    readings += make_usage_readings("b", "2022-04-06", 10) + make_usage_readings(
        "c", "2022-04-06", 10
    )
    params = [plain(silo_capacity_kg=250.2), plain("b", silo_capacity_kg=0)]
    params += [plain("c", refill_date=None)]
    expected = [
        ("a", day("2022-04-06"), 250, 250, 1000, 750, 75),
        ("a", day("2022-04-07"), None, None, 1000, None, None),
        ("a", day("2022-04-09"), 1000, 1250, 1000, -250, -25),
        ("b", day("2022-04-06"), 10, 10, 0, -10, None),
    ]
    return {"etbuilding": readings, "building_params": params}, "*", expected


def refills(*entries):
    entered_at = utc("2022-10-01")
    return [
        (i, name, dt and day(dt), entered_at) for i, (name, dt) in enumerate(entries)
    ]


@example
def silo_days_left():
    usage = {
        "08-31": 900,
        "09-01": 20,
        "09-05": None,
        "09-10": 60,
        "09-14": 40,
        "09-15": 900,
    }
    readings = [
        row
        for dt, kwh in usage.items()
        for row in make_usage_readings("a", f"2022-{dt}", kwh)
    ]
    readings += make_usage_readings("b", "2022-09-11", 1500)
    refill_log = [
        ("a", "2022-09-10"),
        ("a", "2022-09-10"),
        ("a", "2022-09-16"),
        ("a", None),
    ]
    refill_log += [("b", "2022-09-11"), ("c", "2022-09-15")]
    expected = [
        ("a", day("2022-09-10"), 900, 40, 22.5),
        ("b", day("2022-09-11"), -500, 1500, 0),
        ("c", day("2022-09-15"), 1000, None, None),
    ]
    return {"etbuilding": readings, "silo_refills": refills(*refill_log)}, "*", expected


@example
def silo_refill_cycles():
    usage = {"05": 77, "06": 100, "07": None, "15": 300, "16": 40}
    tables = {
        "etbuilding": [
            row
            for dt in usage
            for row in make_usage_readings("a", f"2022-04-{dt}", usage[dt])
        ],
        "silo_refills": refills(
            ("a", "2022-04-06"), ("a", "2022-04-16"), ("z", "2022-04-16")
        ),
        "building_params": [plain(), plain("b", fuel_kwh_per_kg=0)],
    }
    expected = [
        ("a", day("2022-04-06"), day("2022-04-16"), 10, 2, 400, 100, 40),
        ("a", day("2022-04-16"), None, None, 1, 40, 10, 4),
        ("b", day("2022-04-06"), None, None, 0, 0, None, None),
    ]
    return tables, "*", expected


def requests(*entries):
    return [
        (i, name, kpi_id, day(as_of)) for i, (name, kpi_id, as_of) in enumerate(entries)
    ]


@example
def replace_requested_building_kpi():
    # For a March request, the one-year lookback window ends at 00:00 on 28 February.
    readings = make_counter_readings(
        "a", "2022-02-27", 0, 100, 250, 900, hours=12
    ) + make_usage_readings("a", "2022-04-06", 30)
    run_requests = [("a", "KPI_19", "2022-02-01"), *[("a", "KPI_19", "2022-03-31")] * 2]
    run_requests += [("a", "KPI_03", "2020-01-01"), ("a", "kpi_20", "2022-03-31")]
    run_requests += [("b", "KPI_19", "2022-03-31"), ("z", "KPI_19", "2022-03-31")]
    stored_keys = [
        ("a", "KPI_19"),
        ("a", "KPI_20"),
        ("a", "KPI_20"),
        ("b", "KPI_19"),
        ("z", "KPI_19"),
    ]
    tables = {"etbuilding": readings, "run_requests": requests(*run_requests)}
    tables["kpi_edi"] = [make_stored_kpi_row(*key, "2020-01-01") for key in stored_keys]
    expected = [
        ("a", "KPI_19", "2022-02", 75, 375),
        ("a", "KPI_03", "04-06", 970, None),
    ]
    expected += [("a", "KPI_20", "old", 1, None)] * 2 + [
        ("z", "KPI_19", "old", 1, None)
    ]
    return tables, "edificio_id kpi_id fecha v_01 v_02", expected


@example
def replace_requested_dwelling_kpi():
    breach_times = [
        "03 23:59",
        "04 00:00",
        "04 00:30",
        "04 01:00",
        "11 00:00",
        "11 01:00",
    ]
    readings = [
        room(1, f"2022-08-{ts}", 30, name) for ts in breach_times for name in "ac"
    ]
    run_requests = [("a", "KPI_06", "2022-08-05"), *[("a", "KPI_06", "2022-08-11")] * 2]
    run_requests += [("b", "KPI_06", "2022-08-11"), ("c", "KPI_06 ", "2022-08-11")]
    tables = {
        "etbuilding": [*readings, room(2, "2022-08-05", None)],
        "run_requests": requests(*run_requests),
        "kpi_viv": [
            (name, "KPI_06", "gone", "old", 9, utc("2020-01-01")) for name in "abc"
        ],
    }
    expected = [("a", "viv01", "2022-08-04", 2), ("a", "viv01", "2022-08-11", 1)]
    expected += [("a", "viv02", "2022-08-05", 0), ("c", "gone", "old", 9)]
    return tables, "edificio_id v fecha v_01", expected


@example
def kpi_freshness_audit():
    latest_ts_by_kpi = {
        "KPI_03": "2022-03-09",
        "KPI_19": "2022-02-01",
        "KPI_20": "2022-01-31 23:59",
    }
    tables = {
        "etbuilding": [
            *make_usage_readings("a", "2022-03-10", None, None),
            *make_usage_readings("b", "2022-03-10"),
        ],
        "kpi_edi": [
            make_stored_kpi_row("a", *entry, None) for entry in latest_ts_by_kpi.items()
        ]
        * 2,
        "kpi_viv": [("a", "KPI_06", "viv01", "old", 9, utc("2022-03-08"))],
        "building_params": [plain("a"), plain("b")],
    }
    tables["etbuilding"].append(room(1, "2022-03-10"))
    statuses = {
        "a": "current stale current stale",
        "b": "missing no_input missing missing",
    }
    expected = [
        (b, *row)
        for b in statuses
        for row in zip(schemas.INDICATORS, statuses[b].split())
    ]
    return tables, "edificio_id kpi_id status", expected


@example
def kpi_restatement_diff():
    readings = [
        row
        for month in "123"
        for row in make_usage_readings("a", f"2022-0{month}-05", 500)
    ]
    values = [
        (1, 50.0078125),
        (1, 20),
        (1, math.inf),
        (2, 50.015625),
        (4, None),
        (5, 1),
    ]
    tables = {
        "etbuilding": readings + make_usage_readings("a", "2022-04-05", None),
        "kpi_edi": [
            make_stored_kpi_row("a", "KPI_19", f"2022-0{month}-01", value)
            for month, value in values
        ],
    }
    energy_diffs = [(1, 3, 50.0078125, 50, "same"), (2, 1, 50.015625, 50, "changed")]
    energy_diffs += [
        (3, 0, None, 50, "added"),
        (4, 1, None, None, "same"),
        (5, 1, 1, None, "removed"),
    ]
    expected = [("KPI_19", *row) for row in energy_diffs]
    expected += [("KPI_20", month, 0, None, 100, "added") for month in (1, 2, 3, 4)]
    return (
        tables,
        "*",
        [("a", kpi, datetime(2022, month, 1), *row) for kpi, month, *row in expected],
    )


@example
def validate_building_params():
    params = [
        plain(
            "sound",
            gas_col=None,
            temp_min_winter=26,
            **dict.fromkeys(schemas.SILO_SETTINGS),
        ),
        plain("a", co2_max=math.nan, refill_date=None, area_m2=0),
        plain("b", rh_min_winter=55.5, summer_after_doy=265),
    ]
    readings = [
        row
        for name in ("sound", "a", "a", "z")
        for row in make_usage_readings(name, "2022-01-01")
    ]
    expected = [
        ("a", "missing_value", 4),
        ("a", "incomplete_silo", 4),
        ("a", "not_positive", 4),
    ]
    expected += [
        ("b", "band_inverted", 0),
        ("b", "season_inverted", 0),
        ("b", "meter_silent", 0),
    ]
    tables = {"etbuilding": readings, "building_params": params}
    return tables, "*", [*expected, ("z", "unregistered", 2)]


@example
def counter_use_reconciliation():
    readings = make_counter_readings(
        "a", "2022-01-30", 100, 110, 130, 20, 25, None, hours=12
    )
    readings.append(make_reading(METER, "2022-01-30", "a", biomass=95))
    expected = [("biomass", 1, 2, 110, 125, 30), ("biomass", 2, 1, 0, 0, 5)]
    expected += [("gas", 1, 2, 0, 0, 0), ("gas", 2, 1, 0, 0, 0)]
    rows = [
        ("a", counter, date(2022, month, 1), *rest)
        for counter, month, *rest in expected
    ]
    return {"etbuilding": readings}, "*", rows


@example
def meter_resets():
    readings = make_counter_readings(
        "a", "2022-01-01T22", 100, None, 0, 100, 100, 5, 99, 98
    )
    readings.append(make_reading(METER, "2022-01-02T02", "a", biomass=1))
    expected = [
        (at("2022-01-02T00"), at("2022-01-01T22"), 100, 0, "glitch"),
        (at("2022-01-02T03"), at("2022-01-02T02"), 100, 5, "reset"),
        (at("2022-01-02T05"), at("2022-01-02T04"), 99, 98, "open"),
    ]
    return {"etbuilding": readings}, "*", [("a", "biomass", *row) for row in expected]


@example
def reporting_gaps():
    # The intervals are 1, 1, 1, 1, 3, 6, 7 and 48 hours, so the median is 2 hours.
    timestamps = [
        "01T00",
        "01T01",
        "01T02",
        "01T03",
        "01T04",
        "01T07",
        "01T13",
        "01T20",
        "03T20",
    ]
    readings = [make_reading("x", f"2022-01-{ts}", "a") for ts in timestamps * 2]
    expected = [
        ("a", "x", at("2022-01-01T13"), at("2022-01-01T20"), 7 * 3600, 7200),
        ("a", "x", at("2022-01-01T20"), at("2022-01-03T20"), 48 * 3600, 7200),
    ]
    return (
        {"etbuilding": [*readings, make_reading("x", "2022-01-02", "b")]},
        "*",
        expected,
    )


@example
def dwelling_code_collisions():
    times_by_sensor = {
        "1": ["00:00", "00:59", "01:00"],
        "1b": ["00:30", "02:00"],
        "1B": ["00:10", "02:59"],
    }
    readings = [
        room(sensor, f"2022-01-01 {t}", None)
        for sensor, times in times_by_sensor.items()
        for t in times
    ]
    sensor_ids = ",".join(
        f"urn:ngsd-ld:viv0{sensor}:vent" for sensor in ("1", "1B", "1b")
    )
    tables = {"etbuilding": [*readings * 2, room(2, "2022-01-01")]}
    return tables, "*", [("a", "viv01", 3, sensor_ids, 6, 3, 2)]


@example
def discomfort_causes():
    readings = [room(1, "2022-03-20T01", temp) for temp in (14, 14, 17, None)]
    readings += [
        room(1, "2022-03-20T02", 16.5, co2=1300),
        room(1, "2022-03-20T03", 17, co2=1200),
    ]
    # The higher summer humidity threshold applies from 21 March.
    readings += [room(1, "2022-03-20T23", rh=60), room(1, "2022-03-21T00", rh=60)]
    expected = [("cold", 2, 2.5, 2), ("co2", 1, 100, 100), ("humid", 1, 5, 5)]
    return {"etbuilding": readings}, "cause n_hours total_excess worst_excess", expected


@example
def discomfort_episodes():
    temps = {
        "01T23": 30,
        "02T00": 21,
        "02T01": 26,
        "02T02": 30,
        "02T04": 10,
        "02T05": None,
    }
    readings = [room(1, f"2022-01-{ts}", temp) for ts, temp in temps.items()]
    readings += [room("1b", f"2022-01-{ts}", 30) for ts in ("01T23", "02T00")]
    episodes = [("01T23", "02T01", 2), ("02T02", "02T03", 1), ("02T04", "02T05", 1)]
    expected = [
        (at(f"2022-01-{start}"), at(f"2022-01-{end}"), n) for start, end, n in episodes
    ]
    return {"etbuilding": readings}, "start_time end_time n_hours", expected


def hourly(**temps_by_dwelling):
    """Create hourly temperature readings from midnight for each dwelling (keyed v1, v2, ...)."""
    return [
        room(dwelling[1:], f"2022-01-31T0{hour}", temp)
        for dwelling, temps in temps_by_dwelling.items()
        for hour, temp in enumerate(temps)
    ]


@example
def worst_dwellings():
    readings = hourly(v1=[30, None], v2=[30, 26], v3=[30, 30, 21, 21], v4=[30], v5=[21])
    expected = [(1, "viv04", 1, 1, 100), (2, "viv03", 4, 2, 50), (3, "viv01", 2, 1, 50)]
    tables = {"etbuilding": [*readings, room(4, "2022-02-01")]}
    return tables, "place v observed_hours breach_hours discomfort_pct", expected


@example
def building_wide_discomfort():
    readings = hourly(
        v1=[30, 30, 30, 30], v1b=[30, 30, 30, 30], v2=[30, 26, None], v3=[21, 21]
    )
    return {"etbuilding": readings}, "*", [("a", day("2022-01-31"), 3, 1, 2)]


@example
def savings_versus_cold_hours():
    readings = hourly(v1=[16, 16, None], v2=[17, 30]) * 2 + [
        room(1, "2022-02-01", None)
    ]
    readings += [
        row
        for month in "123"
        for row in make_usage_readings("a", f"2022-0{month}-05", 400)
    ]
    expected = [
        (day("2022-01-01"), 60, 4, 2, 1, 50),
        (day("2022-02-01"), 60, 0, 0, 0, None),
    ]
    return {"etbuilding": readings}, "*", [("a", *row) for row in expected]


@example
def dwelling_peer_deviation():
    readings = hourly(
        v1=[18, 18, 30], v2=[20, None, 22], v3=[22], v3b=[26], v4=[24], v5=[None]
    )
    expected = [("viv01", 18, 22.5, 4, -4.5), ("viv02", 21, 22.5, 4, -1.5)]
    expected += [
        ("viv03", 24, 22.5, 4, 1.5),
        ("viv04", 24, 22.5, 4, 1.5),
        ("viv01", 9, 9, 1, 0),
    ]
    tables = {"etbuilding": [*readings, room(1, "2022-02-01", 9)]}
    return tables, "v dwelling_temp building_temp n_dwellings deviation", expected


@example
def energy_intensity_ranking():
    usage = dict(a=900, b=450, c=300, d=0, e=None, f=100)
    areas = dict(b=50, f=0)
    tables = {
        "etbuilding": [
            row
            for name, kwh in usage.items()
            for row in make_usage_readings(name, "2022-01-31", kwh)
        ],
        "building_params": [
            plain(name, area_m2=areas.get(name, 100)) for name in usage
        ],
    }
    expected = [("a", 9, 1), ("b", 9, 1), ("c", 3, 3), ("d", 0, 4)]
    return tables, "*", [(day("2022-01-01"), *row, 4, 6) for row in expected]


@example
def abnormal_daily_use():
    # Not flagged: the 14th has insufficient history, and the 15th is exactly twice the median (15).
    usage = dict(enumerate([10] * 7 + [20] * 6 + [99, 30, None, 50], start=1))
    readings = [
        row
        for n, kwh in usage.items()
        for row in make_usage_readings("a", f"2022-01-{n:02}", kwh)
    ]
    # The 28-day lookback window for the 31st starts on the 3rd and contains 14 non-null values.
    readings += make_usage_readings("a", "2022-01-31", 30, 30)
    expected = [
        (day("2022-01-17"), 50, 20, 15, 2.5),
        (day("2022-01-31"), 60, 20, 14, 3),
    ]
    return {"etbuilding": readings}, "*", [("a", *row) for row in expected]


@example
def gas_fallback_episodes():
    usage = {"01-31": (0, 10), "02-01": (0, 10), "02-02": (None, 5), "02-03": (0, 40)}
    usage |= {"02-05": (0, 1), "02-06": (0, 0), "02-07": (0.5, 9)}
    readings = [
        row
        for dt, kwh in usage.items()
        for row in make_usage_readings("a", f"2022-{dt}", *kwh)
    ]
    readings += make_usage_readings("b", "2022-01-31", 0, 10) + make_usage_readings(
        "c", "2022-01-31", 0, 10
    )
    params = [plain(), plain("b", gas_scale=None), plain("c", silo_capacity_kg=0)]
    expected = [
        ("a", day("2022-01-31"), day("2022-02-01"), 2, 20, 2),
        ("a", day("2022-02-03"), day("2022-02-03"), 1, 40, 4),
        ("a", day("2022-02-05"), day("2022-02-05"), 1, 1, 0.1),
        ("b", day("2022-01-31"), day("2022-01-31"), 1, 10, None),
    ]
    return {"etbuilding": readings, "building_params": params}, "*", expected


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]()
        for table, schema in SCHEMAS.items():
            write_table(
                data_dir / f"{table}.parquet",
                (DEFAULT_INPUTS | tables).get(table, []),
                schema,
            )
        return (
            QUERIES[name](spark, str(data_dir)).selectExpr(*columns.split()).toArrow()
        )

    names = (name for (name,) in get_selected_param_values(request, "name"))
    tasks = {
        name: partial(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    with running_ahead(tasks) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    *_, expected = EXAMPLES[name]()
    assert_rows(results[name].result(), expected)

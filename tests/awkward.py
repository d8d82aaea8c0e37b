"""Generate a small edge-case dataset. All ids, payloads and files are synthetic test data."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

from heatledger import schemas
from heatledger.defaults import MONTH_WEIGHTS
from tests.support import METER, SENSOR, building, make_reading, utc, write_table

BUILDINGS = [
    building("007"),
    building("7", refill_date=date(2021, 8, 1), silo_capacity_kg=150.0, area_m2=50.0),
    building(
        "7 ",
        biomass_col=schemas.GAS,
        gas_col="otro",
        price_eur_kwh=None,
        co2_max=math.nan,
    ),
    building(
        'O\'Neil "N"/../*', meter_entity="caldera", area_m2=0.0, silo_capacity_kg=0.0
    ),
    building(
        "", refill_date=None, fuel_kwh_per_kg=None, summer_after_doy=None, gas_col=None
    ),
    building("_ático", temp_min_winter=30.0, winter_from_doy=10, gas_scale=math.inf),
    building(
        "x" * 300,
        refill_date=date(2030, 1, 1),
        baseline_kwh_m2=None,
        rh_max_summer=None,
    ),
    building("no meter", meter_entity=None),
    building("silent"),
]
REPORTING_BUILDING_IDS = [row["edificio_id"] for row in BUILDINGS[:-1]] + [
    "unregistered"
]

_ROOM_DEVICES = [
    SENSOR,
    "urn:ngsd-ld:viv011:vent",
    "urn:ngsd-ld:viv02:vent",
    "urn:ngsd-ld:🏠ñ003:vent",
    "x:vent",
    "urn:ngsd-ld:viv04:vent2",
    "urn:ngsd-ld:viv04:VENT",
    "urn:ngsd-ld:viv04:vent ",
]

# Period boundaries, season changes, DST transitions and the Unix epoch.
_BOUNDARY_TIMESTAMPS = [
    utc(day)
    for day in (
        "1970-01-01 2021-08-31 2021-09-01 2021-10-31 2022-01-01 2022-03-21 2022-03-27 2022-04-06"
        " 2022-08-13 2022-08-15 2022-08-20 2022-08-31 2022-09-01 2022-09-15 2022-09-22"
    ).split()
]


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    corrupt_values = [None, None, None, math.nan, math.inf, -math.inf, 0.0, -127.0]
    return rng.choice(corrupt_values) if rng.random() < 0.12 else value


def _generate_timestamps(rng: random.Random, samples_per_boundary: int) -> list:
    offsets = [timedelta(minutes=30 * step) for step in range(-60, 60)]
    edge_offsets = [timedelta(0), timedelta(microseconds=1), timedelta(microseconds=-1)]
    return sorted(
        boundary + offset
        for boundary in _BOUNDARY_TIMESTAMPS
        if rng.random() < (0.8 if boundary.year > 1970 else 0.3)
        for offset in rng.sample(offsets, samples_per_boundary)
        + rng.sample(edge_offsets, 2)
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for building_id in REPORTING_BUILDING_IDS:
        for meter in (METER, "caldera"):
            counters = {"biomass": 2.0**24, "gas": 0.0}
            for ts in _generate_timestamps(rng, 8):
                counters["biomass"] += (
                    rng.randrange(400) / 4 * (ts.month not in (1, 3, 12))
                )
                counters["gas"] += rng.randrange(200) / 4 * (ts.month not in (1, 12))
                values = {
                    name: _maybe_corrupt(rng, value) for name, value in counters.items()
                }
                rows.append(make_reading(meter, ts, building_id, **values))
        for device in rng.sample(_ROOM_DEVICES, 6):
            for ts in _generate_timestamps(rng, 6):
                values = {
                    "temp": rng.choice([16.5, 17, 21, 21, 21.25, 22, 26, 26.5]),
                    "rh": 45 if ts.month < 9 else rng.choice([29, 30, 55, 60, 63]),
                    "co2": rng.choice([600, 700, 800, 900, 1000, 1200, 1300]),
                }
                values = {
                    name: _maybe_corrupt(rng, value) for name, value in values.items()
                }
                rows.append(make_reading(device, ts, building_id, **values))
    biomass = 2.0**24
    for half_days in range(100):
        biomass += rng.choice([10, 10, 10, 12, 20, 25])
        ts = utc("2022-05-01") + timedelta(hours=12 * half_days)
        rows.append(
            make_reading(METER, ts, "7", biomass=_maybe_corrupt(rng, biomass), gas=1)
        )
    rows += [dict(row) for row in rng.sample(rows, 400)]
    rows += [
        row | {schemas.GAS: 5.0, "nivel_co2": 2000.0} for row in rng.sample(rows, 100)
    ]
    rows += [row | dict.fromkeys(schemas.MEASURES) for row in rng.sample(rows, 100)]
    delays = [timedelta(0)] * 6 + [
        timedelta(1),
        timedelta(1, microseconds=1),
        timedelta(200),
    ]
    for row in rows:
        row["received_at"] += rng.choice(delays)
    return sorted(rows, key=lambda row: row["received_at"])


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[tuple]:
    overrides = [
        {"entity_id": ""},
        {"entity_id": 5},
        {"time_index": "1650000000000"},
        {"time_index": 1650000000000.0},
        {"time_index": 10**30},
        {"time_index": 10**14},
        {"nivel_co2": "800"},
        {"otro": False},
        {schemas.BIOMASS: [1]},
        {"extra": {"nivel_co2": "x", "note": 'a "quoted\\" note'}},
    ]
    messages = []
    for message_id, row in enumerate(rng.choices(readings[::20], k=400)):
        fields = {
            "entity_id": row["entity_id"],
            "time_index": int(row["time_index"].timestamp() * 1000),
            **{
                name: rng.choice([1, 2.5, None])
                for name in ("otro", *schemas.MEASURES[:3])
            },
        }
        payload = json.dumps(
            fields | (rng.choice(overrides) if message_id % 3 == 0 else {})
        )
        if message_id % 10 == 0:
            payload = rng.choice(
                [None, "", "null", payload[:-9], f"[{payload}]", payload * 2]
            )
        messages.append((message_id, row["edificio_id"], row["received_at"], payload))
    return messages


def _generate_config_files(rng: random.Random) -> list[tuple]:
    suffixes = [
        "",
        "[edificio]\nSUPERFICIE\t:  12.5 \n; note\ncoeficiente_consumo=80",
        "superficie = 7\n[edificio]",
        "superficie = not inherited by anything",
        "[Edificio]\nsuperficie = 1,5\nÁREA = a=b:c # kept",
        "[edificio]\nsuperficie = 1,5",
        "[kpi_03]\nfecha_recarga = 2022-02-30",
        "[kpi_03]\nfecha_recarga = 2022-02-28\ncapacidad_silo = 100\n[kpi_06]\ndoy_verano = 7.5",
        "[kpi_19]\ncoste_energia =",
        "[kpi_19]\ncoste_energia = 0.25\n[kpi_20]\ncoste_energia = 9",
        "[a]\n[a]",
        "[a]\nb = 1\nB = 2",
        "stray line",
        "= no name",
        "[]",
    ]
    bodies = [
        "",
        "# only a comment",
        "early = 1\n[DEFAULT]",
        "[edificio]\nsuperficie = 1",
    ]
    bodies += [
        f"[DEFAULT]\nedificio = {building_id}\n{suffix}\n".replace(
            "\n", rng.choice(["\n", "\r\n"])
        )
        for building_id in ("007", "7", "", "_ático", "silent", "new", "NEW")
        for suffix in rng.sample(suffixes, 9)
    ]
    return [
        (n, utc(f"2022-01-0{rng.randint(1, 2)}"), body) for n, body in enumerate(bodies)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    kpi_ids = [*schemas.INDICATORS, "KPI_19 ", "kpi_06", ""]
    days = [boundary.date() for boundary in _BOUNDARY_TIMESTAMPS]
    values = [None, 1.5, 1.5, 1.5, 1.5, math.nan, math.inf, 0.1, 100.0]
    logged_at = utc("2022-10-01")

    def sample_tuple(*options: list) -> tuple:
        return tuple(map(rng.choice, options))

    def generate_kpi_keys() -> list[tuple]:
        timestamps = _BOUNDARY_TIMESTAMPS[1:3] + _BOUNDARY_TIMESTAMPS[-4:]
        return [
            sample_tuple(REPORTING_BUILDING_IDS, kpi_ids, timestamps)
            for _ in range(300)
        ]

    tables = {
        "etbuilding": (schemas.TELEMETRY, readings),
        "building_params": (schemas.BUILDING_PARAMS, BUILDINGS),
        "gateway_messages": (
            schemas.GATEWAY_MESSAGES,
            _generate_messages(rng, readings),
        ),
        "config_files": (schemas.CONFIG_FILES, _generate_config_files(rng)),
        "month_profiles": (
            schemas.MONTH_PROFILES,
            [
                (profile, month, math.nan if month == 4 else weight)
                for profile, weights in MONTH_WEIGHTS.items()
                for month, weight in enumerate(weights, start=1)
                if (profile, month) != ("energy", 10)
            ],
        ),
        "silo_refills": (
            schemas.SILO_REFILLS,
            [
                (
                    n,
                    *sample_tuple([*REPORTING_BUILDING_IDS, "silent"], [*days, None]),
                    logged_at,
                )
                for n in range(40)
            ],
        ),
        "run_requests": (
            schemas.RUN_REQUESTS,
            [
                (n, *sample_tuple(REPORTING_BUILDING_IDS, kpi_ids, days))
                for n in range(80)
            ],
        ),
        "kpi_edi": (
            schemas.KPI_EDI,
            [
                (
                    building_id,
                    kpi_id,
                    f"{ts:%Y-%m}",
                    *sample_tuple(values, values),
                    None,
                    ts,
                )
                for building_id, kpi_id, ts in generate_kpi_keys()
            ],
        ),
        "kpi_viv": (
            schemas.KPI_VIV,
            [
                (
                    building_id,
                    kpi_id,
                    rng.choice(["viv01", ""]),
                    "label",
                    rng.randint(0, 1),
                    ts,
                )
                for building_id, kpi_id, ts in generate_kpi_keys()
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(output_dir / f"{name}.parquet", rows, schema)
    return output_dir

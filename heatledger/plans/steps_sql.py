"""DuckDB SQL equivalents of the queries in `heatledger.plans.steps`."""

from heatledger.plans.shared_sql import STORED_KPI_COLUMNS, WITH_SHARED

_COMFORT_LIMIT_COLUMNS = "temp_min, temp_max, rh_min, rh_max, co2_max"
_HISTORY = "(SELECT * FROM scoped_monthly_rows WHERE scope = 'history')"
_IN_PORTFOLIO = "edificio_id IN (SELECT edificio_id FROM params)"


def _daily_stock_sql(columns: str) -> str:
    return f"{WITH_SHARED} SELECT edificio_id, day, {columns} FROM silo_days"


def _monthly_ledger_sql(columns: str) -> str:
    return f"{WITH_SHARED} SELECT edificio_id, month_start, {columns} FROM ledger"


SCAN_TELEMETRY = f"{WITH_SHARED} SELECT * FROM readings"

FILTER_ENTITY = f"{WITH_SHARED} SELECT * FROM meter_rows"

FILTER_ENTITY_PATTERN = (
    f"{WITH_SHARED} SELECT * EXCLUDE (v, hour_start) FROM sensor_rows"
)

FILTER_SINCE_REFILL = f"""{WITH_SHARED}
SELECT m.*, refill_date, time_index::DATE AS day
FROM meter_rows m JOIN params USING (edificio_id) WHERE time_index >= refill_date"""

FILTER_TIME_RANGE = f"""{FILTER_ENTITY_PATTERN}
WHERE time_index BETWEEN TIMESTAMP '2022-08-13' AND TIMESTAMP '2022-08-20'"""

FILTER_TRAILING_YEAR = f"""{FILTER_ENTITY}
WHERE time_index BETWEEN TIMESTAMP '2021-08-31' AND TIMESTAMP '2022-08-31'"""

CUMULATIVE_USE = _daily_stock_sql("biomass_kwh, used_kwh")

SILO_FULL_ENERGY = f"""{WITH_SHARED}
SELECT edificio_id, silo_capacity_kg, fuel_kwh_per_kg, full_kwh FROM silos"""

SILO_REMAINING_ENERGY = _daily_stock_sql("full_kwh, used_kwh, remaining_kwh")

TAG_KPI = _daily_stock_sql("remaining_kwh, 'KPI_03' AS kpi_id")

SHAPE_KPI_ROWS = f"""{WITH_SHARED}
SELECT edificio_id, 'KPI_03' AS kpi_id, strftime(day, '%m-%d') AS fecha, remaining_kwh AS v_01,
       remaining_pct AS v_02, day::TIMESTAMP AS time
FROM silo_days"""

ORDER_KPI_SERIES = (
    f"{WITH_SHARED} SELECT * FROM stored_edi ORDER BY edificio_id, kpi_id, time"
)

EXTRACT_DWELLING = (
    f"{WITH_SHARED} SELECT DISTINCT edificio_id, entity_id, v FROM sensor_rows"
)

LABEL_SEASON = f"{WITH_SHARED} SELECT DISTINCT edificio_id, day, season, {_COMFORT_LIMIT_COLUMNS} FROM hours"

FLAG_DISCOMFORT = f"""{WITH_SHARED}
SELECT edificio_id, entity_id, hour_start, mean_temp, mean_rh, mean_co2, {_COMFORT_LIMIT_COLUMNS}, discomfort
FROM hours"""

DAILY_DISCOMFORT_HOURS = f"{WITH_SHARED} SELECT * FROM dwelling_days"

ATTACH_BUILDING_PARAMS = _monthly_ledger_sql(
    "area_m2, baseline_kwh_m2, price_eur_kwh, gas_scale, gas_kg_per_kwh, baseline_kg_per_kwh"
)

ATTACH_MONTH_WEIGHT = _monthly_ledger_sql("energy_weight, co2_weight")

TOTAL_MONTHLY_USE = _monthly_ledger_sql("biomass_kwh, gas_kwh, use_kwh")

BASELINE_ENERGY = _monthly_ledger_sql(
    "area_m2, baseline_kwh_m2, energy_weight, baseline_kwh"
)

PERCENT_REDUCTION = _monthly_ledger_sql(
    "baseline_kwh, use_kwh, saving_pct, baseline_kg, actual_kg, reduction_pct"
)

COST_SAVING = _monthly_ledger_sql("baseline_kwh, use_kwh, price_eur_kwh, saving_eur")

GAS_EMISSIONS = _monthly_ledger_sql("gas_kwh, gas_scale, gas_kg_per_kwh, actual_kg")

BASELINE_EMISSIONS = _monthly_ledger_sql(
    "area_m2, baseline_kwh_m2, co2_weight, baseline_kg_per_kwh, baseline_kg"
)

AVOIDED_CO2_TONNES = _monthly_ledger_sql("baseline_kg, actual_kg, avoided_tonnes")

APPEND_KPI_ROWS = f"""{WITH_SHARED}
SELECT * FROM stored_edi
UNION ALL
SELECT {STORED_KPI_COLUMNS} FROM {_HISTORY} ANTI JOIN stored_edi USING (edificio_id, kpi_id, time)"""

REPLACE_BUILDING_KPI = f"""{WITH_SHARED}
SELECT * FROM stored_edi WHERE NOT (kpi_id IN ('KPI_19', 'KPI_20') AND {_IN_PORTFOLIO})
UNION ALL SELECT {STORED_KPI_COLUMNS} FROM {_HISTORY}"""

REPLACE_DWELLING_KPI = f"""{WITH_SHARED}
SELECT * FROM stored_viv WHERE NOT (kpi_id = 'KPI_06' AND {_IN_PORTFOLIO})
UNION ALL SELECT * EXCLUDE (scope) FROM scoped_discomfort_rows WHERE scope = 'history'"""

EXPORT_SPLIT_JSON = f"""{WITH_SHARED}
SELECT edificio_id, kpi_id,
       row_number() OVER (PARTITION BY edificio_id ORDER BY time)::INT AS row_no,
       'edificio_id,kpi_id,fecha,v_01,v_02' AS header, fecha,
       round(v_01, 10) AS v_01, round(v_02, 10) AS v_02
FROM {_HISTORY} WHERE kpi_id = 'KPI_20'"""

"""Intermediate KPI pipeline steps, for tracing a disputed value back to its source readings.

Each query exposes the inputs and outputs of one step and is named after that step.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.periods import utc_day
from heatledger.operators import comfort, filters, results, savings, series, silo
from heatledger.plans.folder import AS_OF, WEEK_END, WEEK_START, DataFolder
from heatledger.schemas import (
    CO2_REDUCTION,
    DEVICE_KEY,
    DISCOMFORT_HOURS,
    MONTHLY_INDICATORS,
    SILO_AUTONOMY,
)
from heatledger.sources import documents, kpi_tables

_BANDS = ("temp_min", "temp_max", "rh_min", "rh_max", "co2_max")


def _select_daily_stock(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return silo.daily_stock(data.readings, data.params).select(
        "edificio_id", "day", *columns
    )


def _build_sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return comfort.sensor_hours(data.readings, data.params)


def _select_monthly_ledger(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    ledger = savings.savings_ledger(data.readings, data.params, data.profiles)
    return ledger.select("edificio_id", "month_start", *columns)


def _build_monthly_kpi_history(data: DataFolder, *kpi_ids: str) -> DataFrame:
    ledger = savings.savings_ledger(data.readings, data.params, data.profiles)
    return savings.monthly_kpi_rows(ledger, kpi_ids)


# Telemetry filters


def scan_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all input telemetry, with non-finite measures replaced by null."""
    return DataFolder(spark, data_dir).readings


def filter_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from each building's configured heat meter."""
    data = DataFolder(spark, data_dir)
    return filters.filter_meter_readings(data.readings, data.params)


def filter_entity_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from room sensors."""
    return filters.filter_entity_pattern(scan_telemetry(spark, data_dir))


def filter_since_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter readings on or after each building's configured refill date."""
    data = DataFolder(spark, data_dir)
    recent_readings = filters.filter_half_open(
        data.readings, filters.earliest_refill(data.params)
    )
    meter_readings = filters.filter_meter_readings(
        recent_readings, data.params, "refill_date"
    )
    return filters.filter_since_refill(
        meter_readings.withColumn("day", utc_day("time_index"))
    )


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END
) -> DataFrame:
    """Return the room sensor readings within the discomfort KPI's reporting period."""
    return filters.filter_time_range(filter_entity_pattern(spark, data_dir), start, end)


def filter_trailing_year(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the trailing year of meter readings used by the monthly KPIs."""
    data = DataFolder(spark, data_dir)
    trailing_year_readings = filters.filter_trailing_year(data.readings, as_of)
    return filters.filter_meter_readings(trailing_year_readings, data.params)


# Silo autonomy


def cumulative_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily biomass consumption and its running total since the refill."""
    return _select_daily_stock(spark, data_dir, "biomass_kwh", "used_kwh")


def silo_full_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's silo capacity in kWh."""
    silos = silo.silo_full_energy(DataFolder(spark, data_dir).params)
    return silos.select(
        "edificio_id", "silo_capacity_kg", "fuel_kwh_per_kg", "full_kwh"
    )


def silo_remaining_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily remaining energy: silo capacity minus cumulative consumption."""
    return _select_daily_stock(spark, data_dir, "full_kwh", "used_kwh", "remaining_kwh")


def tag_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily silo stock tagged with its KPI ID."""
    return results.tag_kpi(
        _select_daily_stock(spark, data_dir, "remaining_kwh"), SILO_AUTONOMY
    )


def shape_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format daily silo stock as KPI rows, with the percentage in the otherwise unused ``v_02``."""
    value_cols = ["remaining_kwh", "remaining_pct"]
    tagged = results.tag_kpi(
        _select_daily_stock(spark, data_dir, *value_cols), SILO_AUTONOMY
    )
    return results.shape_kpi_rows(tagged, value_cols, "day", "MM-dd")


def order_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored building KPI rows by KPI ID and time for charting."""
    return series.order_kpi_series(
        DataFolder(spark, data_dir).kpi_edi, "kpi_id", "time"
    )


# Discomfort


def extract_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct room sensor to its dwelling."""
    sensors = filter_entity_pattern(spark, data_dir).select(*DEVICE_KEY).distinct()
    return comfort.extract_dwelling(sensors)


def label_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season and comfort limits for each building and day with sensor readings."""
    sensor_hours = _build_sensor_hours(spark, data_dir)
    return sensor_hours.select("edificio_id", "day", "season", *_BANDS).distinct()


def flag_discomfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean readings, comfort limits and discomfort flag per sensor and hour."""
    return _build_sensor_hours(spark, data_dir).select(
        *comfort.SENSOR_HOUR_KEY,
        "mean_temp",
        "mean_rh",
        "mean_co2",
        *_BANDS,
        "discomfort"
    )


def daily_discomfort_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and discomfort hours per dwelling and UTC day over the full history."""
    return comfort.daily_discomfort_hours(_build_sensor_hours(spark, data_dir))


# Energy and CO2


def attach_building_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building parameters used to compute savings for each metered month."""
    return _select_monthly_ledger(spark, data_dir, *savings.SAVINGS_SETTINGS)


def attach_month_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metered month's share of the annual energy and CO2 baselines."""
    return _select_monthly_ledger(spark, data_dir, "energy_weight", "co2_weight")


def total_monthly_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly biomass, gas and total consumption."""
    return _select_monthly_ledger(spark, data_dir, "biomass_kwh", "gas_kwh", "use_kwh")


def baseline_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly building-code energy baseline and its inputs."""
    return _select_monthly_ledger(
        spark, data_dir, "area_m2", "baseline_kwh_m2", "energy_weight", "baseline_kwh"
    )


def percent_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly consumption and emissions with their percentage reductions from baseline."""
    energy_cols = ("baseline_kwh", "use_kwh", "saving_pct")
    return _select_monthly_ledger(
        spark, data_dir, *energy_cols, "baseline_kg", "actual_kg", "reduction_pct"
    )


def cost_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost savings at each building's energy price."""
    return _select_monthly_ledger(
        spark, data_dir, "baseline_kwh", "use_kwh", "price_eur_kwh", "saving_eur"
    )


def gas_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CO2 emissions from gas and the inputs used to compute them."""
    return _select_monthly_ledger(
        spark, data_dir, "gas_kwh", "gas_scale", "gas_kg_per_kwh", "actual_kg"
    )


def baseline_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly CO2 baseline for a gas-only building and its inputs."""
    factor_cols = ("area_m2", "baseline_kwh_m2", "co2_weight", "baseline_kg_per_kwh")
    return _select_monthly_ledger(spark, data_dir, *factor_cols, "baseline_kg")


def avoided_co2_tonnes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly baseline and actual emissions, and their difference in tonnes."""
    return _select_monthly_ledger(
        spark, data_dir, "baseline_kg", "actual_kg", "avoided_tonnes"
    )


# Write steps: each backfills the full history instead of the usual reporting period


def append_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing monthly rows to a copy of the building KPI table and return it."""
    data = DataFolder(spark, data_dir)
    missing_rows = _build_monthly_kpi_history(data, *MONTHLY_INDICATORS).join(
        data.kpi_edi, ["edificio_id", "kpi_id", "time"], "left_anti"
    )
    return kpi_tables.append_kpi_rows(missing_rows, data.copy_of("kpi_edi")).read()


def replace_building_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the building KPI table with both monthly KPIs recomputed for all months."""
    data = DataFolder(spark, data_dir)
    kpi_rows = _build_monthly_kpi_history(data, *MONTHLY_INDICATORS)
    slices = results.portfolio_slices(data.params, *MONTHLY_INDICATORS)
    return kpi_tables.replace_building_kpi(
        kpi_rows, data.copy_of("kpi_edi"), slices
    ).read()


def replace_dwelling_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the dwelling KPI table with discomfort hours recomputed for all days."""
    data = DataFolder(spark, data_dir)
    kpi_rows = comfort.discomfort_kpi_rows(daily_discomfort_hours(spark, data_dir))
    slices = results.portfolio_slices(data.params, DISCOMFORT_HOURS)
    return kpi_tables.replace_dwelling_kpi(
        kpi_rows, data.copy_of("kpi_viv"), slices
    ).read()


def export_split_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CO2 reduction KPI for all months as JSON documents and read them back."""
    data = DataFolder(spark, data_dir)
    columns = documents.DOCUMENT_COLUMNS[CO2_REDUCTION]
    export_dir = data.output("exports")
    documents.export_split_json(
        _build_monthly_kpi_history(data, CO2_REDUCTION), columns, export_dir
    )
    return documents.read_split_json(spark, export_dir)

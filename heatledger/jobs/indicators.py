"""Jobs that compute and publish the four indicators for the whole portfolio.

Publishing an indicator replaces all its rows for every building that has settings, even when
there are no new rows. Rows for other buildings and other indicators are unchanged.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.defaults import SENSOR_PATTERN
from heatledger.functions.periods import month_start, trailing_year_bounds
from heatledger.operators.comfort import kpi_discomfort_hours
from heatledger.operators.counters import downsample_meter_readings
from heatledger.operators.filters import (
    earliest_refill,
    filter_half_open,
    filter_valid_sensor_patterns,
)
from heatledger.operators.results import portfolio_slices
from heatledger.operators.savings import (
    monthly_indicators,
    monthly_kpi_rows,
    savings_ledger,
)
from heatledger.operators.silo import kpi_silo_autonomy
from heatledger.schemas import (
    BIOMASS,
    BUILDING_INDICATORS,
    CO2_REDUCTION,
    DISCOMFORT_HOURS,
    ENERGY_SAVINGS,
    GAS,
    INDICATORS,
    MONTHLY_INDICATORS,
    SILO_AUTONOMY,
)
from heatledger.session import checkpointed, run_concurrently
from heatledger.sources.documents import (
    DOCUMENT_COLUMNS,
    with_document_paths,
    export_split_json,
)
from heatledger.sources.inputs import (
    StoredTelemetry,
    read_validated_params,
    read_month_profiles,
)
from heatledger.sources.kpi_tables import (
    append_kpi_rows,
    open_building_kpi_table,
    open_dwelling_kpi_table,
    replace_building_kpi,
    replace_dwelling_kpi,
)

log = logging.getLogger(__name__)


def get_indicator_slices(settings: DataFrame, *kpi_ids: str) -> DataFrame:
    """Return the slices to replace on publish. KPI_06 slices require a valid sensor pattern."""
    eligible_df = (
        filter_valid_sensor_patterns(settings)
        if kpi_ids == (DISCOMFORT_HOURS,)
        else settings
    )
    return portfolio_slices(eligible_df, *kpi_ids)


def silo_rows(source: StoredTelemetry, settings: DataFrame) -> DataFrame:
    """Compute `kpi_silo_autonomy`, reading only the months since the earliest refill."""
    since = earliest_refill(settings)
    return kpi_silo_autonomy(source.covering(since), settings, since)


def compute_building_kpi_rows(
    source: StoredTelemetry,
    settings: DataFrame,
    weights: DataFrame,
    as_of: date,
    kpi_ids: Sequence[str] = BUILDING_INDICATORS,
) -> DataFrame:
    """Compute any of KPI_03, KPI_19 and KPI_20 in a single scan of the required months."""
    start, end = trailing_year_bounds(as_of)
    monthly_ids = [kpi_id for kpi_id in MONTHLY_INDICATORS if kpi_id in kpi_ids]
    if SILO_AUTONOMY not in kpi_ids:
        return monthly_indicators(
            source.covering(start, end), settings, weights, as_of, monthly_ids
        )
    if not monthly_ids:
        return silo_rows(source, settings)
    since = min(start, earliest_refill(settings))
    readings = filter_half_open(source.covering(since), since)
    meter_readings = checkpointed(downsample_meter_readings(readings, settings))
    return monthly_indicators(
        meter_readings, settings, weights, as_of, monthly_ids
    ).unionByName(
        kpi_silo_autonomy(meter_readings, settings, since), allowMissingColumns=True
    )


def _publish(
    kpi_id: str, kpi_df: DataFrame, settings: DataFrame, target: str
) -> DataFrame:
    replace_kpi = (
        replace_dwelling_kpi if kpi_id == DISCOMFORT_HOURS else replace_building_kpi
    )
    table = replace_kpi(
        kpi_df, target, get_indicator_slices(settings, kpi_id), [kpi_id]
    )
    log.info("Published %s as version %d of %s", kpi_id, table.version, target)
    return table.read([kpi_id]).join(settings, "edificio_id", "left_semi")


def _publish_and_export(
    kpi_id: str, monthly_df: DataFrame, settings: DataFrame, target: str, exports: str
) -> DataFrame:
    """Export JSON first and publish last, so that a failure leaves the stored rows unchanged."""
    kpi_df = monthly_df.filter(F.col("kpi_id") == kpi_id)
    expected_docs = with_document_paths(portfolio_slices(settings, kpi_id))
    export_split_json(kpi_df, DOCUMENT_COLUMNS[kpi_id], exports, expected_docs)
    return _publish(kpi_id, kpi_df, settings, target)


def publish_silo_autonomy(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    biomass_col: str = BIOMASS,
) -> DataFrame:
    """Publish KPI_03: the daily remaining energy in each silo since its last full refill.

    Returns the new rows read back from the building result table at ``target``.
    """
    source = StoredTelemetry(spark, telemetry, column_map={BIOMASS: biomass_col})
    settings = read_validated_params(spark, params)
    return _publish(SILO_AUTONOMY, silo_rows(source, settings), settings, target)


def publish_discomfort_hours(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    start: date,
    end: date,
    pattern: str = SENSOR_PATTERN,
    zone: str | None = None,
) -> DataFrame:
    """Publish KPI_06: the hours per day that each dwelling spent outside its comfort limits.

    Uses readings from midnight UTC on ``start`` through midnight UTC on ``end``, for sensors whose
    full id matches their building's ``sensor_pattern`` (``pattern`` if unset). A building whose own
    pattern is invalid keeps its stored rows. Days are UTC unless ``zone`` specifies a time zone.
    Returns the rows read back from the dwelling result table at ``target``.
    """
    readings = StoredTelemetry(spark, telemetry).covering(start, end)
    settings = read_validated_params(spark, params)
    kpi_df = kpi_discomfort_hours(readings, settings, start, end, pattern, zone)
    return _publish(DISCOMFORT_HOURS, kpi_df, settings, target)


def publish_energy_savings(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    exports: str,
    as_of: date,
    profiles: str | None = None,
    biomass_col: str = BIOMASS,
    gas_col: str = GAS,
    whole_months: bool = False,
) -> DataFrame:
    """Publish KPI_19: monthly energy and cost savings for the year before ``as_of``.

    Also writes a JSON document per building under ``exports``. Returns the new rows read back
    from the building result table at ``target``.
    """
    source = StoredTelemetry(
        spark, telemetry, column_map={BIOMASS: biomass_col, GAS: gas_col}
    )
    readings = source.covering(*trailing_year_bounds(as_of))
    settings = read_validated_params(spark, params)
    weights = read_month_profiles(spark, profiles)
    kpi_df = monthly_indicators(
        readings, settings, weights, as_of, [ENERGY_SAVINGS], whole_months
    )
    return _publish_and_export(
        ENERGY_SAVINGS, checkpointed(kpi_df), settings, target, exports
    )


def publish_co2_reduction(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    exports: str,
    as_of: date,
    profiles: str | None = None,
    gas_col: str = GAS,
    whole_months: bool = False,
) -> DataFrame:
    """Publish KPI_20: monthly avoided CO2 emissions for the year before ``as_of``.

    Also writes a JSON document per building under ``exports``. Returns the new rows read back
    from the building result table at ``target``.
    """
    source = StoredTelemetry(spark, telemetry, column_map={GAS: gas_col})
    readings = source.covering(*trailing_year_bounds(as_of))
    settings = read_validated_params(spark, params)
    weights = read_month_profiles(spark, profiles)
    kpi_df = monthly_indicators(
        readings, settings, weights, as_of, [CO2_REDUCTION], whole_months
    )
    return _publish_and_export(
        CO2_REDUCTION, checkpointed(kpi_df), settings, target, exports
    )


def publish_portfolio(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    building_target: str,
    dwelling_target: str,
    exports: str,
    as_of: date,
    start: date | None = None,
    end: date | None = None,
    profiles: str | None = None,
    indicators: Sequence[str] = INDICATORS,
    pattern: str = SENSOR_PATTERN,
    zone: str | None = None,
    whole_months: bool = False,
) -> None:
    """Publish multiple indicators and their JSON documents in one run.

    All inputs and targets are validated before anything is written. Discomfort covers ``start``
    through ``end``, by default the week before ``as_of``. The monthly indicators share one scan
    of the telemetry. A failed indicator does not block the others; all failures are
    raised together at the end as an `ExceptionGroup`.
    """
    if unknown := set(indicators) - set(INDICATORS):
        raise ValueError(f"Unknown indicators: {', '.join(sorted(unknown))}")
    source = StoredTelemetry(spark, telemetry)
    settings = read_validated_params(spark, params)
    weights = read_month_profiles(spark, profiles)
    # Fail fast if a target contains anything other than the expected table.
    open_building_kpi_table(spark, building_target)
    open_dwelling_kpi_table(spark, dwelling_target)
    end = end or as_of
    start = start or end - timedelta(days=7)

    @cache
    def compute_monthly_kpis() -> DataFrame:
        kpi_ids = [kpi_id for kpi_id in MONTHLY_INDICATORS if kpi_id in indicators]
        readings = source.covering(*trailing_year_bounds(as_of))
        kpi_df = monthly_indicators(
            readings, settings, weights, as_of, kpi_ids, whole_months
        )
        return checkpointed(kpi_df)

    def publish_indicator(kpi_id: str) -> None:
        if kpi_id == SILO_AUTONOMY:
            _publish(kpi_id, silo_rows(source, settings), settings, building_target)
        elif kpi_id == DISCOMFORT_HOURS:
            readings = source.covering(start, end)
            kpi_df = kpi_discomfort_hours(readings, settings, start, end, pattern, zone)
            _publish(kpi_id, kpi_df, settings, dwelling_target)
        else:
            _publish_and_export(
                kpi_id, compute_monthly_kpis(), settings, building_target, exports
            )

    failures = {}

    def publish_sequentially(*kpi_ids: str) -> None:
        for kpi_id in sorted(set(kpi_ids) & set(indicators)):
            try:
                publish_indicator(kpi_id)
            except Exception as error:
                log.exception("%s failed", kpi_id)
                failures[kpi_id] = error

    # Group the indicators by target so that each table has a single writer.
    run_concurrently(
        spark,
        lambda: publish_sequentially(SILO_AUTONOMY, *MONTHLY_INDICATORS),
        lambda: publish_sequentially(DISCOMFORT_HOURS),
    )
    if failures:
        raise ExceptionGroup(
            f"Failed indicators: {', '.join(failures)}", list(failures.values())
        )


def append_energy_month(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    month: date,
    profiles: str | None = None,
) -> DataFrame:
    """Append one full month of KPI_19 to the stored history without deleting existing rows.

    ``month`` can be any date in the month. The table tracks the months appended this way, so
    reruns are idempotent. Returns the full table at ``target``.
    """
    start = month_start(month)
    next_month = month_start(month, 1)
    telemetry_df = StoredTelemetry(spark, telemetry).covering(
        start, next_month - timedelta(days=1)
    )
    readings = filter_half_open(telemetry_df, start, next_month)
    settings = read_validated_params(spark, params)
    weights = read_month_profiles(spark, profiles)
    kpi_df = monthly_kpi_rows(
        savings_ledger(readings, settings, weights), [ENERGY_SAVINGS]
    )
    return append_kpi_rows(
        kpi_df, target, once=f"{ENERGY_SAVINGS} {start:%Y-%m}"
    ).read()

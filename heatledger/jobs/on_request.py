"""Jobs that recompute only the requested indicators, each with its own as-of date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.operators.comfort import (
    daily_discomfort_hours,
    discomfort_kpi_rows,
    sensor_hours,
)
from heatledger.operators.counters import downsample_meter_readings
from heatledger.operators.filters import (
    filter_building_periods,
    filter_time_range,
    filter_valid_sensor_patterns,
)
from heatledger.operators.requests import requested_slices, with_periods
from heatledger.operators.savings import monthly_kpi_rows, savings_ledger
from heatledger.operators.silo import kpi_silo_autonomy
from heatledger.schemas import (
    BUILDING_INDICATORS,
    DISCOMFORT_HOURS,
    RUN_REQUESTS,
    SILO_AUTONOMY,
)
from heatledger.session import checkpointed
from heatledger.sources.inputs import (
    StoredTelemetry,
    read_validated_params,
    read_month_profiles,
    read_table,
)
from heatledger.sources.kpi_tables import (
    open_building_kpi_table,
    replace_building_kpi,
    replace_dwelling_kpi,
)


def _read_requests(
    requests: str, telemetry: str, settings: DataFrame, *kpi_ids: str
) -> tuple[DataFrame, list[str], DataFrame]:
    """Return the requested slices with their periods, their KPI ids, and the readings in range."""
    spark = settings.sparkSession
    source = StoredTelemetry(spark, telemetry)
    requests_df = read_table(spark, requests, RUN_REQUESTS)
    slices = checkpointed(
        with_periods(requested_slices(requests_df, settings, *kpi_ids), settings)
    )
    summary = slices.agg(F.collect_set("kpi_id"), F.min("first_day"), F.max("last_day"))
    requested_ids, *bounds = (
        date.max if value is None else value for value in summary.first()
    )
    return (
        slices,
        sorted(requested_ids),
        filter_time_range(source.covering(*bounds), *bounds),
    )


def recompute_building_requests(
    spark: SparkSession,
    *,
    requests: str,
    telemetry: str,
    params: str,
    target: str,
    profiles: str | None = None,
) -> DataFrame:
    """Recompute and replace the requested KPI_03, KPI_19 and KPI_20 rows per building.

    The monthly indicators cover the year before their latest requested ``as_of``; silo autonomy
    ignores it. Telemetry is read once, and all slices are replaced atomically, rewriting
    only the requested indicators. Returns the full table at ``target``.
    """
    settings = read_validated_params(spark, params)
    weights = read_month_profiles(spark, profiles)
    slices, kpi_ids, readings = _read_requests(
        requests, telemetry, settings, *BUILDING_INDICATORS
    )
    requested_settings = settings.join(slices, "edificio_id", "left_semi")
    meter_readings = checkpointed(
        downsample_meter_readings(readings, requested_settings)
    )

    result_df = open_building_kpi_table(spark, target).read(partitions=())
    for kpi_id in kpi_ids:
        kpi_readings = filter_building_periods(
            meter_readings, slices.filter(F.col("kpi_id") == kpi_id)
        )
        if kpi_id == SILO_AUTONOMY:
            kpi_df = kpi_silo_autonomy(kpi_readings, settings)
        else:
            kpi_df = monthly_kpi_rows(
                savings_ledger(kpi_readings, settings, weights), [kpi_id]
            )
        result_df = result_df.unionByName(kpi_df, allowMissingColumns=True)
    return replace_building_kpi(result_df, target, slices, kpi_ids).read()


def recompute_dwelling_requests(
    spark: SparkSession, *, requests: str, telemetry: str, params: str, target: str
) -> DataFrame:
    """Recompute and replace the requested KPI_06 rows per building.

    Covers the seven days before each building's latest requested ``as_of``. Returns the
    full table at ``target``.
    """
    settings = filter_valid_sensor_patterns(read_validated_params(spark, params))
    slices, kpi_ids, readings = _read_requests(
        requests, telemetry, settings, DISCOMFORT_HOURS
    )
    hourly_df = sensor_hours(filter_building_periods(readings, slices), settings)
    kpi_df = discomfort_kpi_rows(daily_discomfort_hours(hourly_df))
    return replace_dwelling_kpi(kpi_df, target, slices, kpi_ids).read()

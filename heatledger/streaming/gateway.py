"""End-to-end streaming pipeline from raw gateway messages to published indicators."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from heatledger.jobs.housekeeping import snapshot_table
from heatledger.jobs.indicators import compute_building_kpi_rows
from heatledger.jobs.telemetry import (
    MERGED_LAYOUT,
    write_to_landing,
    merge_readings,
    parse_and_quarantine_messages,
)
from heatledger.operators.comfort import kpi_discomfort_hours
from heatledger.operators.filters import filter_meter_readings, filter_sensors
from heatledger.operators.results import portfolio_slices
from heatledger.schemas import (
    BUILDING_INDICATORS,
    DEVICE_KEY,
    DISCOMFORT_HOURS,
    GATEWAY_MESSAGES,
)
from heatledger.session import checkpointed, run_concurrently
from heatledger.sources.inputs import (
    StoredTelemetry,
    read_validated_params,
    read_month_profiles,
    scan_telemetry,
)
from heatledger.sources.kpi_tables import replace_building_kpi, replace_dwelling_kpi
from heatledger.sources.tables import BatchMarker, VersionedTable, is_versioned
from heatledger.streaming.feed import ParquetStreamSource


def track_indicators(
    spark: SparkSession,
    *,
    messages: str,
    params: str,
    building_target: str,
    dwelling_target: str,
    output: str,
    as_of: date,
    start: date | None = None,
    end: date | None = None,
    start_from: str | None = None,
    profiles: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Maintain the building and dwelling KPI tables from a landing folder of gateway messages.

    Accepted readings are merged into ``<output>/telemetry``, which is seeded from ``start_from``,
    so that a corrected reading replaces its old values. They are also written to
    ``<output>/accepted`` for downstream streams; rejected messages go to ``<output>/quarantine``.
    Each batch republishes KPI_03, KPI_19 and KPI_20 for buildings with meter readings in the batch,
    and KPI_06 for those with room sensor readings. The periods match `publish_portfolio`. Each new
    version of a KPI table is also exported as plain Parquet under ``<output>/snapshots``. Every
    step is idempotent, so a restart neither loses nor duplicates data.
    """
    source = ParquetStreamSource(spark, messages, GATEWAY_MESSAGES, max_files)
    params_df = read_validated_params(spark, params)
    profiles_df = read_month_profiles(spark, profiles)
    telemetry_table = VersionedTable(spark, f"{output}/telemetry", MERGED_LAYOUT)
    if start_from and not telemetry_table.version:
        merge_readings(telemetry_table, scan_telemetry(spark, start_from))
    end = end or as_of
    start = start or end - timedelta(days=7)

    def get_building_params(devices: DataFrame) -> DataFrame:
        return checkpointed(params_df.join(devices, "edificio_id", "left_semi"))

    def export_snapshot(target: str, name: str) -> None:
        if is_versioned(spark, target):
            snapshot_table(spark, source=target, snapshots=f"{output}/snapshots/{name}")

    def republish_buildings(devices: DataFrame, readings: StoredTelemetry) -> None:
        affected_params = get_building_params(filter_meter_readings(devices, params_df))
        if not affected_params.isEmpty():
            kpi_df = compute_building_kpi_rows(
                readings, affected_params, profiles_df, as_of
            )
            slices = portfolio_slices(affected_params, *BUILDING_INDICATORS)
            replace_building_kpi(kpi_df, building_target, slices, BUILDING_INDICATORS)
        export_snapshot(building_target, "kpi_edi")

    def republish_dwellings(devices: DataFrame, readings: StoredTelemetry) -> None:
        affected_params = get_building_params(filter_sensors(devices, params_df))
        if not affected_params.isEmpty():
            kpi_df = kpi_discomfort_hours(
                readings.covering(start, end), affected_params, start, end
            )
            slices = portfolio_slices(affected_params, DISCOMFORT_HOURS)
            replace_dwelling_kpi(kpi_df, dwelling_target, slices, [DISCOMFORT_HOURS])
        export_snapshot(dwelling_target, "kpi_viv")

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        accepted_df = parse_and_quarantine_messages(
            batch_df, params_df, f"{output}/quarantine"
        ).filter("status = 'ok'")
        run_concurrently(
            spark,
            lambda: merge_readings(telemetry_table, accepted_df),
            lambda: write_to_landing(accepted_df, f"{output}/accepted"),
        )
        devices = accepted_df.select(*DEVICE_KEY).distinct()
        readings = StoredTelemetry(spark, telemetry_table.location)
        run_concurrently(
            spark,
            lambda: republish_buildings(devices, readings),
            lambda: republish_dwellings(devices, readings),
        )

    source.run("indicators", process_batch, output, every)

"""KPI publishing jobs and audits. Jobs run against copies of a data folder's result tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.periods import month_start
from heatledger.jobs import indicators, on_request, result_tables
from heatledger.operators import audits, savings, scorecard
from heatledger.operators.results import portfolio_slices
from heatledger.plans.folder import (
    ALARM_THRESHOLD_PCT,
    AS_OF,
    WEEK_END,
    WEEK_START,
    DataFolder,
)
from heatledger.schemas import MONTHLY_INDICATORS


def silo_autonomy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the energy remaining in each silo per day, and return the new rows."""
    data = DataFolder(spark, data_dir)
    return indicators.publish_silo_autonomy(
        spark, **data.locations("telemetry", "params"), target=data.copy_of("kpi_edi")
    )


def discomfort_hours_job(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END,
) -> DataFrame:
    """Publish a week of daily discomfort hours per dwelling, and return the new rows."""
    data = DataFolder(spark, data_dir)
    return indicators.publish_discomfort_hours(
        spark,
        **data.locations("telemetry", "params"),
        target=data.copy_of("kpi_viv"),
        start=start,
        end=end,
    )


def energy_savings_job(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Publish and export a year of monthly energy savings, and return the new rows."""
    data = DataFolder(spark, data_dir)
    return indicators.publish_energy_savings(
        spark,
        **data.locations("telemetry", "params", "profiles"),
        target=data.copy_of("kpi_edi"),
        exports=data.output("exports"),
        as_of=as_of,
    )


def co2_reduction_job(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Publish and export a year of monthly CO2 reductions, and return the new rows."""
    data = DataFolder(spark, data_dir)
    return indicators.publish_co2_reduction(
        spark,
        **data.locations("telemetry", "params", "profiles"),
        target=data.copy_of("kpi_edi"),
        exports=data.output("exports"),
        as_of=as_of,
    )


def portfolio_kpi_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    start: date = WEEK_START,
    end: date = WEEK_END,
) -> DataFrame:
    """Publish all four KPIs, and return the union of both result tables."""
    data = DataFolder(spark, data_dir)
    indicators.publish_portfolio(
        spark,
        **data.locations("telemetry", "params", "profiles"),
        **data.result_copies(),
        exports=data.output("exports"),
        as_of=as_of,
        start=start,
        end=end,
    )
    return data.all_results()


def replace_requested_building_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the requested building KPIs, and return the full result table."""
    data = DataFolder(spark, data_dir)
    return on_request.recompute_building_requests(
        spark,
        **data.locations("requests", "telemetry", "params", "profiles"),
        target=data.copy_of("kpi_edi"),
    )


def replace_requested_dwelling_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute discomfort hours for the requested weeks, and return the full result table."""
    data = DataFolder(spark, data_dir)
    return on_request.recompute_dwelling_requests(
        spark,
        **data.locations("requests", "telemetry", "params"),
        target=data.copy_of("kpi_viv"),
    )


def append_closed_month(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Append energy savings for the month before ``as_of``, and return the full result table."""
    data = DataFolder(spark, data_dir)
    return indicators.append_energy_month(
        spark,
        **data.locations("telemetry", "params", "profiles"),
        target=data.copy_of("kpi_edi"),
        month=month_start(as_of, -1),
    )


def export_kpi_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored monthly KPIs as JSON documents, and return the exported rows."""
    data = DataFolder(spark, data_dir)
    return result_tables.export_documents(
        spark, source=data.location("kpi_edi"), exports=data.output("exports")
    )


def repair_kpi_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated copies of both result tables, and report which KPIs need recomputing."""
    data = DataFolder(spark, data_dir)
    return result_tables.repair_results(
        spark, **data.locations("kpi_edi", "kpi_viv"), output=data.output("repaired")
    )


def kpi_freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored KPIs are missing or stale relative to the telemetry."""
    data = DataFolder(spark, data_dir)
    return audits.audit_freshness(
        data.readings, data.params, data.kpi_edi, data.kpi_viv
    )


def kpi_restatement_diff(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Preview which monthly KPI rows publishing would add, remove or change. Writes nothing."""
    data = DataFolder(spark, data_dir)
    recomputed_df = savings.monthly_indicators(
        data.readings, data.params, data.profiles, as_of
    )
    slices = portfolio_slices(data.params, *MONTHLY_INDICATORS)
    return audits.preview_restatement(data.kpi_edi, recomputed_df, slices)


def building_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    alarm_pct: float = ALARM_THRESHOLD_PCT,
) -> DataFrame:
    """Return one dashboard row per building: silo level, dwellings in alarm and annual results."""
    data = DataFolder(spark, data_dir)
    return scorecard.building_scorecard(
        data.readings, data.params, data.profiles, as_of, alarm_pct
    )

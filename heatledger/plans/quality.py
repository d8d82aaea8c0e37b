"""Data quality checks for telemetry, devices and building parameters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from heatledger.jobs.telemetry import split_telemetry
from heatledger.operators import counter_steps, device_health, validation
from heatledger.plans.folder import DataFolder


def validate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the telemetry into valid and quarantined rows, and count them by ``verdict``."""
    data = DataFolder(spark, data_dir)
    return split_telemetry(
        spark,
        **data.locations("telemetry", "params"),
        **data.outputs("target", "quarantine")
    )


def validate_building_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings whose parameters would exclude them from a run or invalidate their KPIs."""
    data = DataFolder(spark, data_dir)
    return validation.find_settings_problems(data.params, data.readings)


def counter_use_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile three measures of monthly heat use to show where the KPIs under- or overcount."""
    data = DataFolder(spark, data_dir)
    points_df = counter_steps.counter_points(data.readings, data.params)
    return counter_steps.reconcile_monthly_use(points_df)


def meter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat counter decreases, distinguishing persistent resets from transient glitches."""
    data = DataFolder(spark, data_dir)
    return counter_steps.meter_resets(
        counter_steps.counter_points(data.readings, data.params)
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, *, factor: float = 3.0
) -> DataFrame:
    """Find gaps longer than ``factor`` times each device's median reporting interval."""
    return device_health.reporting_gaps(DataFolder(spark, data_dir).readings, factor)


def stuck_sensors(
    spark: SparkSession, data_dir: str, *, min_instants: int = 6, min_hours: float = 6.0
) -> DataFrame:
    """Find periods of at least ``min_hours`` in which a room sensor reported a constant value."""
    readings_df = DataFolder(spark, data_dir).readings
    return device_health.stuck_sensors(
        readings_df, min_instants, timedelta(hours=min_hours)
    )


def dwelling_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dwelling codes shared by multiple sensors, and report the double-counted hours."""
    return device_health.dwelling_code_collisions(DataFolder(spark, data_dir).readings)

"""Streaming queries that process all available telemetry in a data folder and then stop."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.plans.folder import ALARM_THRESHOLD_PCT, DataFolder
from heatledger.streaming import devices, meters, rooms


def _get_stream_locations(
    spark: SparkSession, data_dir: str, *inputs: str
) -> dict[str, str]:
    data = DataFolder(spark, data_dir)
    return data.locations("telemetry", *inputs) | data.outputs("output")


def stream_telemetry_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive telemetry by month, deduplicating re-sent readings."""
    return devices.archive_telemetry(spark, **_get_stream_locations(spark, data_dir))


def stream_device_status(
    spark: SparkSession, data_dir: str, *, silent_hours: float = 24.0
) -> DataFrame:
    """Track each device's last report time, latest values and whether it has stopped reporting."""
    return devices.track_devices(
        spark, **_get_stream_locations(spark, data_dir), silent_hours=silent_hours
    )


def stream_silo_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each silo's daily stock, propagating late readings to all subsequent days."""
    return meters.track_silo_stock(
        spark, **_get_stream_locations(spark, data_dir, "params")
    )


def stream_monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-to-date energy and CO2 KPIs."""
    return meters.track_monthly_savings(
        spark, **_get_stream_locations(spark, data_dir, "params", "profiles")
    )


def stream_hourly_gauge_means(
    spark: SparkSession, data_dir: str, *, late_hours: float = 24.0
) -> DataFrame:
    """Compute hourly sensor means, dropping readings that arrive more than ``late_hours`` late."""
    return rooms.track_hourly_means(
        spark, **_get_stream_locations(spark, data_dir), late_hours=late_hours
    )


def stream_discomfort_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily discomfort hours per dwelling, updating them as late readings arrive."""
    return rooms.track_discomfort_hours(
        spark, **_get_stream_locations(spark, data_dir, "params")
    )


def stream_discomfort_alarms(
    spark: SparkSession, data_dir: str, *, threshold_pct: float = ALARM_THRESHOLD_PCT
) -> DataFrame:
    """Record an event whenever a dwelling's seven-day discomfort alarm is raised or cleared."""
    locations = _get_stream_locations(spark, data_dir, "params")
    return rooms.track_discomfort_alarms(
        spark, **locations, threshold_pct=threshold_pct
    )


def stream_cold_without_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dwellings that were cold on a day when their building produced no heat."""
    return rooms.track_cold_without_heat(
        spark, **_get_stream_locations(spark, data_dir, "params")
    )

"""Indoor climate and discomfort queries for dwellings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import comfort, comfort_insights
from heatledger.operators.savings import savings_ledger
from heatledger.operators.series import order_kpi_series
from heatledger.plans.folder import (
    ALARM_THRESHOLD_PCT,
    WEEK_END,
    WEEK_START,
    DataFolder,
)
from heatledger.schemas import DEVICE_KEY
from heatledger.session import checkpointed


def _load_sensor_hours(
    spark: SparkSession, data_dir: str, zone: str | None = None
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return comfort.sensor_hours(data.readings, data.params, zone=zone)


def kpi_discomfort_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END
) -> DataFrame:
    """Return the KPI_06 rows that would be published."""
    data = DataFolder(spark, data_dir)
    return comfort.kpi_discomfort_hours(data.readings, data.params, start, end)


def hourly_gauge_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mean temperature, humidity and CO2 per sensor, sorted by dwelling and hour."""
    means = comfort.hourly_gauge_means(DataFolder(spark, data_dir).readings)
    return order_kpi_series(means, "v", "hour_start", "entity_id").select(
        *DEVICE_KEY, "v", "hour_start", "n_rows", "mean_temp", "mean_rh", "mean_co2"
    )


def hourly_discomfort_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor-hour with its season and whether it breached a comfort limit."""
    return _load_sensor_hours(spark, data_dir).select(
        *DEVICE_KEY, "v", "hour_start", "season", "discomfort"
    )


def discomfort_hours_local_days(
    spark: SparkSession, data_dir: str, *, zone: str = "Europe/Madrid"
) -> DataFrame:
    """Count observed and discomfort hours per dwelling and local date in time zone ``zone``."""
    daily_hours = comfort.daily_discomfort_hours(
        _load_sensor_hours(spark, data_dir, zone)
    )
    return daily_hours.withColumnRenamed("day", "local_day")


def discomfort_alarm_7d(
    spark: SparkSession, data_dir: str, *, threshold_pct: float = ALARM_THRESHOLD_PCT
) -> DataFrame:
    """Return a daily alarm flag per dwelling, based on its rolling seven-day discomfort rate."""
    data = DataFolder(spark, data_dir)
    return comfort.discomfort_alarm_7d(data.readings, data.params, threshold_pct)


def discomfort_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dwelling's monthly discomfort hours and severity by cause."""
    return comfort_insights.discomfort_causes(_load_sensor_hours(spark, data_dir))


def discomfort_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive discomfort hours per dwelling."""
    return comfort_insights.discomfort_episodes(_load_sensor_hours(spark, data_dir))


def worst_dwellings(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Rank the least comfortable dwellings per building and month to prioritise site visits."""
    return comfort_insights.worst_dwellings(_load_sensor_hours(spark, data_dir), places)


def building_wide_discomfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per day in which most of a building's dwellings breached a comfort limit."""
    return comfort_insights.building_wide_discomfort(
        _load_sensor_hours(spark, data_dir)
    )


def comfort_limit_sensitivity(
    spark: SparkSession, data_dir: str, *, widenings: Sequence[int] = (-2, -1, 0, 1, 2)
) -> DataFrame:
    """Count each building's discomfort hours under stricter and looser comfort limits."""
    return comfort_insights.limit_sensitivity(
        _load_sensor_hours(spark, data_dir), widenings
    )


def savings_versus_cold_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly energy savings with cold hours to detect savings due to underheating."""
    data = DataFolder(spark, data_dir)
    return comfort_insights.savings_versus_cold_hours(
        comfort.sensor_hours(data.readings, data.params),
        savings_ledger(data.readings, data.params, data.profiles),
    )


def dwelling_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dwelling's daily temperature with the median for its building."""
    readings = DataFolder(spark, data_dir).readings
    temperatures = checkpointed(comfort_insights.daily_dwelling_temperatures(readings))
    return comfort_insights.peer_deviation(temperatures)

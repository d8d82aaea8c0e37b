"""Silo stock, refill and delivery queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import silo
from heatledger.plans.folder import AS_OF, DataFolder


def kpi_silo_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI_03 rows that would be published, at full precision."""
    data = DataFolder(spark, data_dir)
    return silo.kpi_silo_autonomy(data.readings, data.params)


def silo_autonomy_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock since the configured refill, in kWh and as a percentage of capacity."""
    data = DataFolder(spark, data_dir)
    return silo.silo_autonomy_percent(data.readings, data.params)


def silo_level_all_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock over the full history, reset to capacity at each known refill."""
    data = DataFolder(spark, data_dir)
    return silo.stock_between_refills(data.readings, data.params, data.refills)


def silo_refill_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and fuel consumption of each refill cycle."""
    data = DataFolder(spark, data_dir)
    return silo.refill_cycles(data.readings, data.params, data.refills)


def silo_days_left(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each silo's stock and days of supply at the recent burn rate, for fuel ordering."""
    data = DataFolder(spark, data_dir)
    return silo.days_left(data.readings, data.params, data.refills, as_of)


def silo_delivery_schedule(
    spark: SparkSession, data_dir: str, *, reserve_share: float = 0.2
) -> DataFrame:
    """Return delivery dates and quantities per silo, assuming a refill at the reserve level."""
    data = DataFolder(spark, data_dir)
    return silo.delivery_schedule(data.readings, data.params, reserve_share)

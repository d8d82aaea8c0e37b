"""Energy, cost and CO2 savings queries against the building-code baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import counter_steps, savings
from heatledger.plans.folder import AS_OF, DataFolder

_LEDGER_COLUMNS = (
    "edificio_id",
    "month_start",
    *savings.ENERGY_METRICS,
    *savings.CO2_METRICS,
)


def _build_savings_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return savings.savings_ledger(data.readings, data.params, data.profiles)


def kpi_energy_savings(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the KPI_19 rows that would be published, at full precision."""
    data = DataFolder(spark, data_dir)
    return savings.kpi_energy_savings(data.readings, data.params, data.profiles, as_of)


def kpi_co2_reduction(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the KPI_20 rows that would be published, at full precision."""
    data = DataFolder(spark, data_dir)
    return savings.kpi_co2_reduction(data.readings, data.params, data.profiles, as_of)


def annual_energy_reduction(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return energy and cost savings per building over the last 12 complete months."""
    data = DataFolder(spark, data_dir)
    return savings.annual_energy_reduction(
        data.readings, data.params, data.profiles, as_of
    )


def annual_co2_reduction(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return avoided CO2 emissions per building over the last 12 complete months."""
    data = DataFolder(spark, data_dir)
    return savings.annual_co2_reduction(
        data.readings, data.params, data.profiles, as_of
    )


def monthly_savings_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy, cost and CO2 savings per building and month over the full history."""
    return _build_savings_ledger(spark, data_dir).select(*_LEDGER_COLUMNS)


def portfolio_savings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up portfolio energy and cost savings by month and year, with a grand total."""
    return savings.portfolio_rollup(_build_savings_ledger(spark, data_dir))


def rolling_annual_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month energy savings per building."""
    return savings.rolling_annual_savings(_build_savings_ledger(spark, data_dir))


def corrected_savings_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ledger corrected for counter resets, spurious zeros and outages."""
    data = DataFolder(spark, data_dir)
    points = counter_steps.counter_points(data.readings, data.params)
    monthly_use = counter_steps.interpolated_monthly_use(
        counter_steps.remove_glitches(points)
    )
    return savings.ledger_from_use(monthly_use, data.params, data.profiles).select(
        *_LEDGER_COLUMNS
    )

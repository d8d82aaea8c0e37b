"""Queries for daily and monthly metered heat use, rankings and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import counter_steps, counters, heat_insights
from heatledger.plans.folder import DataFolder
from heatledger.session import checkpointed


def daily_counter_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily biomass and gas use per building, with running totals."""
    data = DataFolder(spark, data_dir)
    return counters.with_running_totals(
        counters.daily_counter_use(data.readings, data.params)
    )


def monthly_counter_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly biomass and gas use per building, with the biomass share."""
    data = DataFolder(spark, data_dir)
    return counters.with_biomass_share(
        counters.monthly_counter_use(data.readings, data.params)
    )


def reset_safe_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily heat use, handling counter resets and including overnight consumption."""
    data = DataFolder(spark, data_dir)
    points_df = counter_steps.counter_points(data.readings, data.params)
    return counter_steps.reset_safe_daily_use(points_df)


def interpolated_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily heat use by interpolating linearly between counter readings."""
    data = DataFolder(spark, data_dir)
    points_df = counter_steps.counter_points(data.readings, data.params)
    return counter_steps.interpolated_daily_use(points_df)


def energy_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings within each month by heat use per square metre."""
    data = DataFolder(spark, data_dir)
    monthly_df = counters.monthly_counter_use(data.readings, data.params)
    intensity_df = checkpointed(heat_insights.heat_intensity(monthly_df, data.params))
    return heat_insights.intensity_ranking(intensity_df)


def abnormal_daily_use(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 28,
    min_history: int = 14,
    factor: float = 2.0,
) -> DataFrame:
    """Find days when a building's heat use exceeded ``factor`` times its trailing median."""
    data = DataFolder(spark, data_dir)
    daily_df = counters.daily_counter_use(data.readings, data.params)
    return heat_insights.abnormal_days(daily_df, history_days, min_history, factor)


def gas_fallback_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days when a biomass-heated building used only gas."""
    data = DataFolder(spark, data_dir)
    daily_df = counters.daily_counter_use(data.readings, data.params)
    return heat_insights.gas_fallback_episodes(daily_df, data.params)

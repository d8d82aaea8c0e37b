"""Queries based on approximate aggregations and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.models import (
    climate_types,
    discomfort_risk,
    heat_forecast,
    heating_signature,
    month_profile,
    wasteful_operation,
)
from heatledger.operators import (
    comfort,
    counter_steps,
    counters,
    heat_insights,
    sketches,
)
from heatledger.operators.filters import filter_half_open
from heatledger.plans.folder import ALARM_THRESHOLD_PCT, AS_OF, WEEK_END, DataFolder


def approx_gauge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of temperature, humidity and CO2 per building."""
    return sketches.gauge_quantiles(DataFolder(spark, data_dir).readings)


def approx_reporting_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting dwellings and sensor-hours by day, by month and overall."""
    return sketches.reporting_coverage(DataFolder(spark, data_dir).readings)


def approx_daily_intensity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily bands of heat use per square metre, for benchmarking buildings."""
    data = DataFolder(spark, data_dir)
    daily_df = counters.daily_counter_use(data.readings, data.params)
    return sketches.intensity_bands(heat_insights.heat_intensity(daily_df, data.params))


def fit_month_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 25,
    max_annual_share: float = 0.5,
) -> DataFrame:
    """Fit the portfolio's monthly shares of annual heat use and compare with configured shares."""
    data = DataFolder(spark, data_dir)
    monthly_df = counters.monthly_counter_use(data.readings, data.params)
    return month_profile.fit_month_profile(
        monthly_df, data.params, data.profiles, min_days, max_annual_share
    )


def cluster_dwelling_climates(
    spark: SparkSession, data_dir: str, *, types: int = 4
) -> DataFrame:
    """Cluster dwellings by indoor climate."""
    climates_df = climate_types.dwelling_climates(DataFolder(spark, data_dir).readings)
    return climate_types.cluster_climates(climates_df, types)


def forecast_daily_heat_use(
    spark: SparkSession, data_dir: str, *, learn_before: date = date(2022, 3, 1)
) -> DataFrame:
    """Return day-ahead heat use forecasts and actual values for each building."""
    data = DataFolder(spark, data_dir)
    daily_df = counters.daily_counter_use(data.readings, data.params)
    return heat_forecast.forecast_heat_use(daily_df, learn_before).filter(
        "actual_kwh IS NOT NULL"
    )


def expected_heat_use(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each building's heat use on ``as_of``, training on all earlier days."""
    data = DataFolder(spark, data_dir)
    daily_df = counters.daily_counter_use(
        filter_half_open(data.readings, before=as_of), data.params
    )
    return heat_forecast.forecast_heat_use(daily_df, as_of).drop("actual_kwh")


def predict_next_day_discomfort(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = date(2022, 8, 15),
    threshold_pct: float = ALARM_THRESHOLD_PCT,
) -> DataFrame:
    """Predict each dwelling's next-day discomfort probability, for days with a known outcome."""
    data = DataFolder(spark, data_dir)
    hourly_df = comfort.sensor_hours(data.readings, data.params)
    predictions_df = discomfort_risk.predict_discomfort(
        hourly_df, learn_before, threshold_pct
    )
    return predictions_df.filter("uncomfortable IS NOT NULL")


def dwellings_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = WEEK_END,
    threshold_pct: float = ALARM_THRESHOLD_PCT,
) -> DataFrame:
    """Predict each dwelling's discomfort probability on ``as_of``, training on all earlier days."""
    data = DataFolder(spark, data_dir)
    hourly_df = comfort.sensor_hours(
        filter_half_open(data.readings, before=as_of), data.params
    )
    return discomfort_risk.predict_discomfort(hourly_df, as_of, threshold_pct).drop(
        "uncomfortable"
    )


def detect_wasteful_operation(
    spark: SparkSession, data_dir: str, *, min_excess: float = 0.2, min_days: int = 7
) -> DataFrame:
    """Detect sustained excess heat use not explained by season, weather or indoor conditions."""
    data = DataFolder(spark, data_dir)
    return wasteful_operation.detect_waste_episodes(
        data.readings, data.params, data.profiles, min_excess, min_days
    )


def fit_heating_signature(
    spark: SparkSession,
    data_dir: str,
    *,
    lowest_balance: float = 10.0,
    highest_balance: float = 20.0,
    min_days: int = 30,
) -> DataFrame:
    """Fit each building's constant base load and additional heat use per heating degree day."""
    data = DataFolder(spark, data_dir)
    metered_df = counter_steps.metered_days(data.readings, data.params)
    daily_df = heating_signature.with_outdoor_temperature(metered_df, data.outdoors)
    return heating_signature.fit_heating_signature(
        daily_df, lowest_balance, highest_balance, min_days
    )

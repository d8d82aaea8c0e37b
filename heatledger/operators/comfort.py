"""Derive discomfort hours, daily totals and alarms from room-sensor readings.

The unit of assessment is the sensor-hour: one sensor's mean values over one UTC clock hour.
Sensors that share a dwelling code count separately, so a dwelling's day can exceed 24 hours.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.defaults import SENSOR_PATTERN
from heatledger.functions.columns import named_exprs
from heatledger.functions.numbers import percent_of
from heatledger.functions.periods import local_day, utc_day, utc_hour
from heatledger.operators.filters import (
    filter_entity_pattern,
    filter_sensors,
    filter_time_range,
)
from heatledger.operators.lookups import attach_building_params
from heatledger.operators.results import shape_kpi_rows, tag_kpi
from heatledger.schemas import (
    COMFORT_LIMITS,
    DEVICE_KEY,
    DISCOMFORT_HOURS,
    DWELLING_KEY,
    GAUGES,
    SENSOR_PATTERN_COLUMN,
    SEASON_LIMITS,
)

SENSOR_HOUR_KEY = (*DEVICE_KEY, "hour_start")

# Maps each discomfort cause to its gauge and the bound (min or max) that is breached.
CAUSES = {
    "cold": ("temp", "min"),
    "hot": ("temp", "max"),
    "dry": ("rh", "min"),
    "humid": ("rh", "max"),
    "co2": ("co2", "max"),
}


def extract_dwelling(df: DataFrame, start: int = 13, length: int = 5) -> DataFrame:
    """Add the dwelling code ``v``: ``length`` characters of the entity id from ``start`` (1-based)."""
    return df.selectExpr("*", f"substring(entity_id, {start:d}, {length:d}) AS v")


def hourly_gauge_means(readings: DataFrame, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Compute ``n_rows`` and the unweighted ``mean_<gauge>`` for every sensor-hour with readings."""
    return (
        filter_entity_pattern(readings, pattern)
        .groupBy(*DEVICE_KEY, utc_hour("time_index").alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"avg({column}) AS mean_{gauge}")
                for gauge, column in GAUGES.items()
            ),
        )
        .transform(extract_dwelling)
    )


def label_season(df: DataFrame) -> DataFrame:
    """Add the ``season`` of ``day`` and its comfort limits, ``temp_min`` to ``rh_max``.

    The season is 'verano' strictly between the building's two season limits, otherwise 'invierno'.
    """
    is_summer = "dayofyear(day) > summer_after_doy AND dayofyear(day) < winter_from_doy"
    limit_exprs = (
        f"if(season = 'verano', {limit}_summer, {limit}_winter) AS {limit}"
        for limit in ("temp_min", "temp_max", "rh_min", "rh_max")
    )
    labelled = df.selectExpr("*", f"if({is_summer}, 'verano', 'invierno') AS season")
    return labelled.selectExpr("*", *limit_exprs)


def breach_sql(**margins: float) -> str:
    """Build a SQL predicate for any mean strictly outside its limits; treat a null result as false.

    ``margins`` widen the limits of the named gauges on both sides.
    """
    conditions = []
    for gauge, bound in CAUSES.values():
        comparison, sign = ("<", "-") if bound == "min" else (">", "+")
        margin = f" {sign} double({float(margins[gauge])})" if gauge in margins else ""
        conditions.append(f"mean_{gauge} {comparison} {gauge}_{bound}{margin}")
    return " OR ".join(conditions)


def flag_discomfort(df: DataFrame) -> DataFrame:
    """Add ``discomfort``: 1 if any limit is breached, else 0. A null mean or limit is not a breach."""
    return df.selectExpr("*", f"if({breach_sql()}, 1, 0) AS discomfort")


def flag_discomfort_hours(
    hourly_means: DataFrame,
    source: DataFrame,
    params: DataFrame,
    zone: str | None = None,
) -> DataFrame:
    """Add ``day``, the season, its limits and ``discomfort`` to the hourly means of ``source``.

    Days are UTC, or the calendar days of ``zone``. Hours are always truncated in UTC, so the
    repeated local hour at the end of daylight saving time counts as two separate hours.
    """
    day = utc_day("hour_start") if zone is None else local_day("hour_start", zone)
    limit_columns = (*COMFORT_LIMITS, *SEASON_LIMITS)
    return (
        hourly_means.withColumn("day", day)
        .transform(attach_building_params, params, *limit_columns, skewed_like=source)
        .transform(label_season)
        .transform(flag_discomfort)
    )


def sensor_hours(
    readings: DataFrame,
    params: DataFrame,
    pattern: str = SENSOR_PATTERN,
    zone: str | None = None,
) -> DataFrame:
    """Return the means, limits and discomfort flag per sensor-hour for the buildings in ``params``.

    ``pattern`` selects the sensors of buildings that have no ``sensor_pattern`` of their own.
    """
    if SENSOR_PATTERN_COLUMN in params.columns:
        # Aggregating all devices first leaves far fewer rows to join and pattern-match.
        hourly_means = filter_sensors(
            hourly_gauge_means(readings, ".*"), params, pattern
        )
    else:
        hourly_means = hourly_gauge_means(readings, pattern)
    return flag_discomfort_hours(hourly_means, readings, params, zone)


def daily_discomfort_hours(hours: DataFrame) -> DataFrame:
    """Count ``observed_hours`` and ``breach_hours`` (0 if comfortable) per dwelling and day."""
    return hours.groupBy(*DWELLING_KEY, "day").agg(
        *named_exprs(observed_hours="count(*)", breach_hours="sum(discomfort)")
    )


def discomfort_kpi_rows(days: DataFrame) -> DataFrame:
    """Convert daily dwelling totals to KPI rows, with the discomfort hours in ``v_01``."""
    tagged = tag_kpi(days, DISCOMFORT_HOURS)
    return shape_kpi_rows(tagged, ["breach_hours"], "day", "yyyy-MM-dd", keys=["v"])


def kpi_discomfort_hours(
    readings: DataFrame,
    params: DataFrame,
    start: date | datetime,
    end: date | datetime,
    pattern: str = SENSOR_PATTERN,
    zone: str | None = None,
) -> DataFrame:
    """Compute discomfort KPI rows per dwelling and day, for readings from ``start`` through ``end``."""
    hours = sensor_hours(filter_time_range(readings, start, end), params, pattern, zone)
    return discomfort_kpi_rows(daily_discomfort_hours(hours))


def alarm_days(days: DataFrame, threshold_pct: float) -> DataFrame:
    """Compute each dwelling's rolling seven-day discomfort share; set ``alarm`` above the threshold.

    The denominator is observed hours, so that an outage neither raises nor hides an alarm.
    """
    rolling_window = "OVER (PARTITION BY edificio_id, v ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    rolling_sums = {
        column: F.expr(f"sum({column}) {rolling_window}")
        for column in ("observed_hours", "breach_hours")
    }
    return (
        days.withColumns(rolling_sums)
        .withColumn("discomfort_pct", percent_of("breach_hours", "observed_hours"))
        .withColumn("alarm", F.col("discomfort_pct") > threshold_pct)
    )


def discomfort_alarm_7d(
    readings: DataFrame, params: DataFrame, threshold_pct: float
) -> DataFrame:
    """Compute the seven-day discomfort share and alarm for each dwelling and day with readings."""
    return alarm_days(
        daily_discomfort_hours(sensor_hours(readings, params)), threshold_pct
    )


def alarm_events(alarms: DataFrame, initial_state: str = "false") -> DataFrame:
    """Return the days on which an alarm changes state, with ``event`` 'raised' or 'cleared'.

    Before a dwelling's first day the alarm is off, unless the ``initial_state`` expression is true.
    """
    lagged_alarm = "lag(alarm) OVER (PARTITION BY edificio_id, v ORDER BY day)"
    previous_state = f"coalesce({lagged_alarm}, {initial_state}, false)"
    event_expr = (
        f"CASE WHEN alarm != {previous_state} THEN if(alarm, 'raised', 'cleared') END"
    )
    return alarms.selectExpr("*", f"{event_expr} AS event").filter("event IS NOT NULL")

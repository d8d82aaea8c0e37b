"""Filter telemetry by device and time range."""

import re
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.defaults import SENSOR_PATTERN
from heatledger.functions.periods import (
    day_start,
    to_aware_datetime,
    month_start,
    trailing_year_bounds,
)
from heatledger.operators.lookups import join_lookup
from heatledger.schemas import SENSOR_PATTERN_COLUMN
from heatledger.session import fits_broadcast

_PLAIN_SUFFIX = re.compile(r"\.\*([\w:-]*)")
_FULL_MATCH_TEMPLATE = r"(?s)\A(?:%s)\z"

# Number of hash buckets for meter ids. Bounds the size of the list collected to the driver.
_ID_BUCKETS = 1024


def filter_entity(df: DataFrame, entity: str | Column) -> DataFrame:
    """Keep rows whose ``entity_id`` equals ``entity``, a literal id or a column."""
    return df.filter(F.col("entity_id") == entity)


def heat_meters(params: DataFrame) -> DataFrame:
    """Return the device key of each building's heat meter."""
    return params.selectExpr("edificio_id", "meter_entity AS entity_id")


def filter_meter_readings(
    readings: DataFrame, params: DataFrame, *settings: str
) -> DataFrame:
    """Keep readings from each building's heat meter and add the columns named in ``settings``.

    If the lookup is too large to broadcast, readings are prefiltered by meter id hash bucket
    before the join.
    """
    lookup = params.select("edificio_id", "meter_entity", *settings)
    if not fits_broadcast(lookup):
        bucket = F.pmod(F.hash("entity_id"), F.lit(_ID_BUCKETS))
        meter_buckets = heat_meters(params).select(bucket).distinct().collect()
        readings = readings.filter(
            bucket.isin([bucket_id for (bucket_id,) in meter_buckets])
        )
    joined = join_lookup(readings, lookup)
    return filter_entity(joined, F.col("meter_entity")).drop("meter_entity")


def matches_entity(pattern: str = SENSOR_PATTERN) -> Column:
    """Return a predicate for a case-sensitive full match of the entity id against ``pattern``.

    Suffix-only patterns use ``endswith`` to avoid the regex engine.
    """
    if suffix := _PLAIN_SUFFIX.fullmatch(pattern):
        return F.col("entity_id").endswith(suffix[1])
    return F.col("entity_id").rlike(_FULL_MATCH_TEMPLATE % pattern)


def filter_entity_pattern(df: DataFrame, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Keep rows whose entity id fully matches ``pattern``. The default matches room sensors."""
    return df.filter(matches_entity(pattern))


def has_invalid_sensor_pattern() -> Column:
    """Return a predicate that is true if ``sensor_pattern`` is set but is not a valid regex."""
    compile_results = (
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), regex)
        for regex in (
            F.col(SENSOR_PATTERN_COLUMN),
            F.format_string(_FULL_MATCH_TEMPLATE, SENSOR_PATTERN_COLUMN),
        )
    )
    return F.isnotnull(SENSOR_PATTERN_COLUMN) & F.concat(*compile_results).isNull()


def filter_valid_sensor_patterns(params: DataFrame) -> DataFrame:
    """Drop buildings with an invalid ``sensor_pattern`` from ``params``, if the column exists."""
    return (
        params.filter(~has_invalid_sensor_pattern())
        if SENSOR_PATTERN_COLUMN in params.columns
        else params
    )


def filter_sensors(
    df: DataFrame, params: DataFrame, pattern: str = SENSOR_PATTERN
) -> DataFrame:
    """Keep rows whose entity id fully matches their building's ``sensor_pattern``.

    Falls back to ``pattern`` if that column is null or missing from ``params``. Buildings with an
    invalid pattern return no rows.
    """
    if SENSOR_PATTERN_COLUMN not in params.columns:
        return filter_entity_pattern(df, pattern)
    pattern_override = F.when(
        F.col(SENSOR_PATTERN_COLUMN) != pattern,
        F.format_string(_FULL_MATCH_TEMPLATE, SENSOR_PATTERN_COLUMN),
    ).alias(SENSOR_PATTERN_COLUMN)
    matches = F.coalesce(
        F.regexp_like("entity_id", SENSOR_PATTERN_COLUMN), matches_entity(pattern)
    )
    patterns = filter_valid_sensor_patterns(params).select(
        "edificio_id", pattern_override
    )
    return join_lookup(df, patterns).filter(matches).drop(SENSOR_PATTERN_COLUMN)


def earliest_refill(silos: DataFrame) -> date:
    """Return the earliest ``refill_date``, or ``date.max`` if none is set.

    Spark cannot push a bound from a joined table down to a scan, so it is collected up front.
    """
    return silos.agg(F.min("refill_date")).first()[0] or date.max


def filter_since_refill(df: DataFrame) -> DataFrame:
    """Keep rows with ``day`` on or after ``refill_date``. Drops rows with a null refill date."""
    return df.filter("day >= refill_date")


def filter_time_range(
    df: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Keep readings from ``start`` to ``end``, inclusive. Dates are treated as UTC midnight."""
    return df.filter(
        F.col("time_index").between(to_aware_datetime(start), to_aware_datetime(end))
    )


def filter_half_open(
    df: DataFrame,
    since: date | datetime | None = None,
    before: date | datetime | None = None,
    column: str = "time_index",
) -> DataFrame:
    """Keep rows from ``since`` (inclusive) to ``before`` (exclusive). Both bounds are optional."""
    if since is not None:
        df = df.filter(F.col(column) >= to_aware_datetime(since))
    if before is not None:
        df = df.filter(F.col(column) < to_aware_datetime(before))
    return df


def filter_trailing_year(
    df: DataFrame, as_of: date, whole_months: bool = False
) -> DataFrame:
    """Keep readings from the year preceding the month of ``as_of``.

    The published period starts 366 days before that month and ends at midnight one day before it,
    so it usually includes one day of a thirteenth month and excludes most of its last day.
    ``whole_months`` selects exactly twelve calendar months instead.
    """
    if whole_months:
        return filter_half_open(df, month_start(as_of, -12), month_start(as_of))
    return filter_time_range(df, *trailing_year_bounds(as_of))


def filter_building_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep readings between their building's ``first_day`` and ``last_day`` at 00:00, inclusive.

    ``periods`` must have at most one row per building.
    """
    joined = join_lookup(df, periods.select("edificio_id", "first_day", "last_day"))
    in_period = F.col("time_index").between(
        day_start("first_day"), day_start("last_day")
    )
    return joined.filter(in_period).drop("first_day", "last_day")

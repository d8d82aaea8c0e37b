"""Data quality checks for telemetry and building settings, to be run before computing KPIs."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.periods import utc_month
from heatledger.operators.filters import heat_meters, matches_entity
from heatledger.operators.lookups import join_lookup
from heatledger.schemas import (
    BIOMASS,
    BUILDING_PARAMS,
    DEVICE_KEY,
    GAS,
    GAUGES,
    MEASURES,
    SILO_SETTINGS,
)

# Inclusive (min, max) range of plausible values for each measure.
PLAUSIBLE_RANGES = {
    BIOMASS: (0, math.inf),
    GAS: (0, math.inf),
    GAUGES["temp"]: (-30, 60),
    GAUGES["rh"]: (0, 100),
    GAUGES["co2"]: (0, 10_000),
}

_OPTIONAL_SETTINGS = ("biomass_col", "gas_col", *SILO_SETTINGS)

_SETTING_PROBLEMS = {
    "missing_value": " OR ".join(
        f"{name} IS NULL"
        for name in BUILDING_PARAMS.names
        if name not in _OPTIONAL_SETTINGS
    ),
    "incomplete_silo": " + ".join(f"int({name} IS NULL)" for name in SILO_SETTINGS)
    + " IN (1, 2)",
    "not_positive": "least(area_m2, baseline_kwh_m2, silo_capacity_kg, fuel_kwh_per_kg) <= 0",
    "band_inverted": " OR ".join(
        f"{gauge}_min_{season} > {gauge}_max_{season}"
        for gauge in ("temp", "rh")
        for season in ("summer", "winter")
    ),
    "season_inverted": "summer_after_doy >= winter_from_doy",
    "meter_silent": "meter_heard IS NULL",
}


def validate_readings(
    raw: DataFrame,
    params: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Add a ``verdict`` to raw telemetry (NaNs still present): 'ok' or the first failed check."""
    meters = params.selectExpr("edificio_id", "meter_entity", "true AS registered")
    # NaN sorts above infinity, and greatest() skips nulls.
    max_abs_value = f"greatest({', '.join(f'abs({measure})' for measure in MEASURES)})"
    range_violations = (
        ~F.col(measure).between(*bounds) for measure, bounds in ranges.items()
    )
    verdict = (
        F.when(F.isnull("registered"), "unknown_building")
        .when(
            ~(F.expr("entity_id <=> meter_entity") | matches_entity()), "unknown_device"
        )
        .when(F.expr(f"{max_abs_value} >= double('Infinity')"), "not_finite")
        .when(F.expr(f"{max_abs_value} IS NULL"), "empty")
        .when(reduce(or_, range_violations, F.lit(False)), "out_of_range")
        .otherwise("ok")
    )
    joined = join_lookup(raw, meters, "left")
    return joined.withColumn("verdict", verdict).drop("meter_entity", "registered")


def validation_report(validated: DataFrame) -> DataFrame:
    """Count rows and distinct devices per building, month and verdict."""
    return validated.groupBy(
        "edificio_id", utc_month("time_index").alias("month_start"), "verdict"
    ).agg(*named_exprs(n_rows="count(*)", n_devices="count(DISTINCT entity_id)"))


def find_settings_problems(params: DataFrame, readings: DataFrame) -> DataFrame:
    """Return a row per building and ``problem`` that would drop it from a run or distort its KPIs.

    A building with readings but no settings is reported only as 'unregistered'.
    """
    activity = (
        readings.groupBy(*DEVICE_KEY)
        .count()
        .join(
            heat_meters(params).selectExpr("*", "true AS is_meter"),
            list(DEVICE_KEY),
            "left",
        )
        .groupBy("edificio_id")
        .agg(*named_exprs(n_readings="sum(count)", meter_heard="bool_or(is_meter)"))
    )
    checks = {
        name: f"registered AND ({predicate})"
        for name, predicate in _SETTING_PROBLEMS.items()
    }
    checks["unregistered"] = "registered IS NULL"
    return (
        params.selectExpr("*", "true AS registered")
        .join(activity, "edificio_id", "full")
        .select("edificio_id", "n_readings", stack_rows(("problem", "applies"), checks))
        .filter("applies")
        .selectExpr("edificio_id", "problem", "coalesce(n_readings, 0) AS n_readings")
    )

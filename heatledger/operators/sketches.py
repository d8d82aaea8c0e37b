"""Portfolio-wide quantiles and distinct counts from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.periods import utc_day, utc_hour, utc_month
from heatledger.operators.comfort import extract_dwelling
from heatledger.operators.filters import filter_entity_pattern
from heatledger.schemas import GAUGES

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_DISTINCT_PRECISION = 14


def _percentiles_sql(column: str, percentiles: Sequence[int]) -> str:
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    return f"percentile_approx({column}, array({fractions}), {_QUANTILE_ACCURACY})"


def _percentile_columns(percentiles: Sequence[int]) -> list[str]:
    return [
        f"spread[{index}] AS p{percentile:02}"
        for index, percentile in enumerate(percentiles)
    ]


def gauge_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute percentiles and exact counts of room-sensor values per building, month and gauge."""
    agg_exprs = {
        f"{gauge}_n": f"count({column})" for gauge, column in GAUGES.items()
    } | {
        f"{gauge}_spread": _percentiles_sql(column, percentiles)
        for gauge, column in GAUGES.items()
    }
    stack_expr = stack_rows(
        ("gauge", "n_values", "spread"),
        {column: (f"{gauge}_n", f"{gauge}_spread") for gauge, column in GAUGES.items()},
    )
    return (
        filter_entity_pattern(readings)
        .groupBy("edificio_id", utc_month("time_index").alias("month_start"))
        .agg(*named_exprs(**agg_exprs))
        .select("edificio_id", "month_start", stack_expr)
        .filter("n_values > 0")
        .selectExpr("*", *_percentile_columns(percentiles))
        .drop("spread")
    )


def intensity_bands(
    intensity: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute daily percentiles of ``kwh_m2`` across buildings, with an exact building count."""
    return (
        intensity.groupBy("day")
        .agg(
            *named_exprs(
                n_buildings="count(*)", spread=_percentiles_sql("kwh_m2", percentiles)
            )
        )
        .selectExpr("day", "n_buildings", *_percentile_columns(percentiles))
    )


def reporting_coverage(readings: DataFrame) -> DataFrame:
    """Count readings, distinct dwellings and distinct sensor-hours by day, month and 'all'.

    Theta sketches are built per day and merged for longer periods. A merged sketch depends only
    on the set of keys, so duplicates and row order do not affect the estimates.
    """
    distinct_keys = {
        "dwellings": "edificio_id, v",
        "sensor_hours": "edificio_id, entity_id, hour_start",
    }
    sketches = {
        name: f"theta_sketch_agg(xxhash64({key}), {_DISTINCT_PRECISION})"
        for name, key in distinct_keys.items()
    }
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_DISTINCT_PRECISION}))"
        for name in distinct_keys
    }
    periods = (
        "array(date_format(day, 'yyyy-MM-dd'), date_format(day, 'yyyy-MM'), 'all')"
    )
    return (
        extract_dwelling(filter_entity_pattern(readings))
        .withColumns(
            {"day": utc_day("time_index"), "hour_start": utc_hour("time_index")}
        )
        .groupBy("day")
        .agg(*named_exprs(n_readings="count(*)", **sketches))
        .selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(*named_exprs(n_readings="sum(n_readings)", **estimates))
    )

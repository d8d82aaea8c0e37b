"""Analyse the causes, location and duration of discomfort in dwellings.

``hours`` is always the result of `heatledger.operators.comfort.sensor_hours`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.numbers import percent_of
from heatledger.functions.periods import utc_day
from heatledger.operators.comfort import CAUSES, breach_sql, extract_dwelling
from heatledger.operators.filters import filter_entity_pattern
from heatledger.operators.ranks import exact_median
from heatledger.operators.series import label_runs
from heatledger.schemas import DWELLING_KEY, GAUGES

# Step size for widening each limit: degrees, percentage points of humidity and ppm.
WIDENING_STEP = {"temp": 0.5, "rh": 2.5, "co2": 100.0}

_MONTH = "trunc(day, 'month') AS month_start"


def discomfort_causes(hours: DataFrame) -> DataFrame:
    """Aggregate the count and magnitude of limit breaches per dwelling, month and cause."""
    excess_exprs = {
        cause: (
            f"{gauge}_min - mean_{gauge}"
            if bound == "min"
            else f"mean_{gauge} - {gauge}_max"
        )
        for cause, (gauge, bound) in CAUSES.items()
    }
    return (
        hours.filter("discomfort = 1")
        .select(
            *DWELLING_KEY, F.expr(_MONTH), stack_rows(("cause", "excess"), excess_exprs)
        )
        .filter("excess > 0")
        .groupBy(*DWELLING_KEY, "month_start", "cause")
        .agg(
            *named_exprs(
                n_hours="count(*)",
                total_excess="sum(excess)",
                worst_excess="max(excess)",
            )
        )
    )


def discomfort_episodes(hours: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which any sensor of a dwelling breached a limit."""
    return (
        hours.filter("discomfort = 1")
        .select(*DWELLING_KEY, "hour_start")
        .distinct()
        .transform(label_runs, DWELLING_KEY, "unix_seconds(hour_start) div 3600")
        .groupBy(*DWELLING_KEY, "run")
        .agg(
            *named_exprs(
                start_time="min(hour_start)",
                end_time="max(hour_start) + INTERVAL 1 HOUR",
                n_hours="count(*)",
            )
        )
        .drop("run")
    )


def worst_dwellings(hours: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` dwellings by discomfort per building and month, among those with breaches.

    Spark also applies the limit before the shuffle, so no task receives all of an estate's dwellings.
    """
    rank_window = Window.partitionBy("edificio_id", "month_start").orderBy(
        F.desc("discomfort_pct"), F.desc("breach_hours"), "v"
    )
    metric_columns = ("observed_hours", "breach_hours", "discomfort_pct")
    return (
        hours.groupBy(*DWELLING_KEY, F.expr(_MONTH))
        .agg(*named_exprs(observed_hours="count(*)", breach_hours="sum(discomfort)"))
        .filter("breach_hours > 0")
        .withColumn("discomfort_pct", percent_of("breach_hours", "observed_hours"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("edificio_id", "month_start", "place", "v", *metric_columns)
    )


def building_wide_discomfort(hours: DataFrame) -> DataFrame:
    """Count the hours in which most reporting dwellings were uncomfortable, per building and day.

    Only hours with two or more reporting dwellings are comparable.
    """
    return (
        hours.groupBy(*DWELLING_KEY, "hour_start")
        .agg(*named_exprs(discomfort="max(discomfort)"))
        .groupBy("edificio_id", "hour_start")
        .agg(*named_exprs(reporting="count(*)", uncomfortable="sum(discomfort)"))
        .filter("reporting >= 2")
        .groupBy("edificio_id", utc_day("hour_start").alias("day"))
        .agg(
            *named_exprs(
                comparable_hours="int(count(*))",
                majority_hours="int(count_if(2 * uncomfortable > reporting))",
                peak_dwellings="max(uncomfortable)",
            )
        )
    )


def limit_sensitivity(
    hours: DataFrame,
    widenings: Sequence[int] = (-2, -1, 0, 1, 2),
    step_sizes: Mapping[str, float] = WIDENING_STEP,
) -> DataFrame:
    """Count discomfort hours per building and season with all limits widened by each number of steps.

    All scenarios are counted in one aggregation; only the totals are exploded into rows.
    """
    scenarios = []
    for widening in widenings:
        is_breach = breach_sql(
            **{gauge: size * widening for gauge, size in step_sizes.items()}
        )
        scenarios.append(
            f"struct({widening:d} AS widening, count_if({is_breach}) AS breach_hours)"
        )
    return (
        hours.groupBy("edificio_id", "season")
        .agg(
            *named_exprs(
                observed_hours="count(*)", scenarios=f"array({', '.join(scenarios)})"
            )
        )
        .selectExpr("*", "inline(scenarios)")
        .select("edificio_id", "season", "widening", "observed_hours", "breach_hours")
    )


def savings_versus_cold_hours(hours: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each building-month's energy saving with its percentage of cold sensor-hours."""
    count_columns = ("measured_hours", "cold_hours", "cold_dwellings")
    return (
        hours.groupBy(*DWELLING_KEY, F.expr(_MONTH))
        .agg(
            *named_exprs(
                measured="count(mean_temp)", cold="count_if(mean_temp < temp_min)"
            )
        )
        .groupBy("edificio_id", "month_start")
        .agg(
            *named_exprs(
                measured_hours="sum(measured)",
                cold_hours="sum(cold)",
                cold_dwellings="count_if(cold > 0)",
            )
        )
        .join(ledger, ["edificio_id", "month_start"])
        .select("edificio_id", "month_start", "saving_pct", *count_columns)
        .withColumn("cold_pct", percent_of("cold_hours", "measured_hours"))
    )


def daily_dwelling_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``dwelling_temp``, the exact median temperature per dwelling and day over all sensors.

    Spark's median keeps a count per distinct value, which is cheap as a dwelling has few per day.
    """
    return (
        extract_dwelling(filter_entity_pattern(readings))
        .groupBy(*DWELLING_KEY, utc_day("time_index").alias("day"))
        .agg(*named_exprs(dwelling_temp=f"median({GAUGES['temp']})"))
        .filter("dwelling_temp IS NOT NULL")
    )


def peer_deviation(temperatures: DataFrame) -> DataFrame:
    """Compare each daily dwelling temperature with the median of its building on that day."""
    join_keys = ["edificio_id", "day"]
    building_medians = exact_median(temperatures, join_keys, "dwelling_temp")
    return temperatures.join(building_medians, join_keys).selectExpr(
        *DWELLING_KEY,
        "day",
        "dwelling_temp",
        "median AS building_temp",
        "n_total AS n_dwellings",
        "dwelling_temp - median AS deviation",
    )

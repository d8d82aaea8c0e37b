"""Analyse heat consumption: intensity rankings, daily anomalies and gas fallback episodes.

Daily and monthly inputs are the outputs of `daily_counter_use` and `monthly_counter_use`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.operators.counters import total_use
from heatledger.operators.lookups import attach_building_params
from heatledger.operators.ranks import median_of_ranks, value_ranks
from heatledger.operators.savings import gas_emissions
from heatledger.operators.series import label_runs, spread_buildings


def heat_intensity(consumption: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``kwh_m2``, keeping daily or monthly rows with non-null consumption and positive area."""
    return (
        attach_building_params(
            total_use(consumption), params.filter("area_m2 > 0"), "area_m2"
        )
        .filter("use_kwh IS NOT NULL")
        .selectExpr("*", "try_divide(use_kwh, area_m2) AS kwh_m2")
    )


def intensity_ranking(intensity: DataFrame) -> DataFrame:
    """Rank buildings by descending ``kwh_m2`` within each month, and add the monthly median.

    Ties share a rank. Avoids a single window per month, which would hold the entire portfolio.
    """
    ranks = value_ranks(intensity, ["month_start"], "kwh_m2")
    medians = median_of_ranks(ranks, ["month_start"], "kwh_m2").drop("n_total")
    return (
        intensity.join(ranks, ["month_start", "kwh_m2"])
        # Safe to broadcast: there is only one row per calendar month.
        .join(F.broadcast(medians), "month_start").selectExpr(
            "month_start",
            "edificio_id",
            "kwh_m2",
            "n_total - n_below - n + 1 AS intensity_rank",
            "n_total AS n_buildings",
            "median AS median_kwh_m2",
        )
    )


def abnormal_days(
    daily: DataFrame,
    lookback_days: int = 28,
    min_periods: int = 14,
    factor: float = 2.0,
) -> DataFrame:
    """Find days whose consumption exceeds ``factor`` times the building's trailing median."""
    lookback_window = f"""OVER (PARTITION BY edificio_id ORDER BY day
                        RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"""
    return (
        total_use(daily)
        .filter("use_kwh IS NOT NULL")
        .transform(spread_buildings)
        .selectExpr(
            "edificio_id",
            "day",
            "use_kwh",
            f"percentile(use_kwh, 0.5) {lookback_window} AS median_kwh",
            f"int(count(*) {lookback_window}) AS n_history",
        )
        .filter(f"n_history >= {min_periods:d} AND median_kwh > 0")
        .filter(F.col("use_kwh") > F.col("median_kwh") * factor)
        .selectExpr("*", "use_kwh / median_kwh AS ratio")
    )


def gas_fallback_episodes(daily: DataFrame, params: DataFrame) -> DataFrame:
    """Find runs of consecutive gas-only days in buildings with a silo, and their CO2 emissions."""
    factor_columns = ("gas_scale", "gas_kg_per_kwh")
    return (
        daily.filter("biomass_kwh = 0 AND gas_kwh > 0")
        .transform(
            attach_building_params,
            params.filter("silo_capacity_kg > 0"),
            *factor_columns,
        )
        .transform(label_runs, ["edificio_id"], "unix_date(day)")
        .groupBy("edificio_id", "run", *factor_columns)
        .agg(
            *named_exprs(
                first_day="min(day)",
                last_day="max(day)",
                n_days="int(count(*))",
                gas_kwh="sum(gas_kwh)",
            )
        )
        .transform(gas_emissions, "co2_kg")
        .drop("run", *factor_columns)
    )

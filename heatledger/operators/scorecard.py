"""Dashboard scorecard that combines all KPIs into one row per building."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.periods import month_start
from heatledger.operators.comfort import discomfort_alarm_7d
from heatledger.operators.counters import (
    daily_extremes,
    merged_extremes,
    use_from_extremes,
)
from heatledger.operators.filters import earliest_refill, filter_half_open
from heatledger.operators.lookups import attach_building_params
from heatledger.operators.savings import annual_totals, ledger_from_use
from heatledger.operators.silo import silo_full_energy, silo_remaining_energy
from heatledger.schemas import DWELLING_KEY


def _compute_meter_metrics(
    readings: DataFrame, params: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Compute annual totals and the biomass ``used_kwh`` from the refill through ``silo_day``.

    Both derive from the same daily min/max values, so meter readings are scanned only once.
    """
    first_month = month_start(as_of, -12)
    last_month = month_start(as_of, -1)
    filtered_readings = filter_half_open(
        readings, min(first_month, earliest_refill(params))
    )
    since_refill = "FILTER (WHERE day >= refill_date AND biomass_max IS NOT NULL)"
    silo_aggs = named_exprs(
        used_kwh=f"sum(biomass_max - biomass_min) {since_refill}",
        silo_day=f"max(day) {since_refill}",
    )
    in_trailing_year = F.col("month_start").between(first_month, last_month)
    return (
        daily_extremes(filtered_readings, params)
        .transform(attach_building_params, params, "refill_date")
        .groupBy("edificio_id", *named_exprs(month_start="trunc(day, 'month')"))
        .agg(*merged_extremes(), *silo_aggs)
        .transform(use_from_extremes)
        .withColumns(
            {
                column: F.when(in_trailing_year, F.col(column))
                for column in ("biomass_kwh", "gas_kwh")
            }
        )
        .transform(ledger_from_use, params, profiles)
        .transform(
            annual_totals,
            *named_exprs(used_kwh="sum(used_kwh)", silo_day="max(silo_day)"),
        )
    )


def building_scorecard(
    readings: DataFrame,
    params: DataFrame,
    profiles: DataFrame,
    as_of: date,
    alarm_pct: float,
) -> DataFrame:
    """Return each configured building's latest silo level, dwellings in alarm and annual KPIs."""
    dwelling_counts = (
        discomfort_alarm_7d(readings, params, alarm_pct)
        .groupBy(*DWELLING_KEY)
        .agg(*named_exprs(alarm="max_by(alarm, day)"))
        .groupBy("edificio_id")
        .agg(*named_exprs(n_dwellings="count(*)", dwellings_in_alarm="count_if(alarm)"))
    )
    return (
        silo_full_energy(params)
        .join(
            _compute_meter_metrics(readings, params, profiles, as_of),
            "edificio_id",
            "left",
        )
        .join(dwelling_counts, "edificio_id", "left")
        .transform(silo_remaining_energy)
        .selectExpr(
            "edificio_id",
            "nvl2(remaining_pct, silo_day, NULL) AS silo_day",
            "remaining_pct AS silo_pct",
            "zeroifnull(n_dwellings) AS n_dwellings",
            "zeroifnull(dwellings_in_alarm) AS dwellings_in_alarm",
            "saving_pct",
            "saving_eur",
            "reduction_pct",
            "avoided_tonnes",
        )
    )

"""Energy, cost and CO2 savings relative to a baseline building that just meets the building code.

Values are not rounded or clamped, so savings are negative when consumption exceeds the baseline.
A null operand or a zero baseline yields null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.numbers import percent_below
from heatledger.operators.counters import monthly_counter_use, total_use
from heatledger.operators.filters import filter_trailing_year
from heatledger.operators.lookups import attach_building_params, attach_month_weight
from heatledger.operators.results import shape_kpi_rows
from heatledger.schemas import CO2_REDUCTION, ENERGY_SAVINGS, MONTHLY_INDICATORS

SAVINGS_SETTINGS = (
    "area_m2",
    "baseline_kwh_m2",
    "price_eur_kwh",
    "gas_scale",
    "gas_kg_per_kwh",
    "baseline_kg_per_kwh",
)
ENERGY_METRICS = ("use_kwh", "baseline_kwh", "saving_pct", "saving_eur")
CO2_METRICS = ("actual_kg", "baseline_kg", "reduction_pct", "avoided_tonnes")

# Source columns for v_01 and v_02 of each monthly KPI.
_KPI_VALUE_COLUMNS = {
    ENERGY_SAVINGS: ("saving_pct", "saving_eur"),
    CO2_REDUCTION: ("reduction_pct", "avoided_tonnes"),
}

# A month is included in a sum only if both its actual and baseline values are non-null.
_ENERGY_KNOWN = "use_kwh IS NOT NULL AND baseline_kwh IS NOT NULL"
_CO2_KNOWN = "actual_kg IS NOT NULL AND baseline_kg IS NOT NULL"


def baseline_energy(df: DataFrame) -> DataFrame:
    """Add ``baseline_kwh``: the building code's energy allowance for the floor area and month."""
    return df.selectExpr(
        "*", "area_m2 * baseline_kwh_m2 * energy_weight AS baseline_kwh"
    )


def percent_reduction(
    df: DataFrame, baseline: str, actual: str, name: str
) -> DataFrame:
    """Add column ``name``: the percentage reduction from ``baseline`` to ``actual``."""
    return df.withColumn(name, percent_below(baseline, actual))


def cost_saving(df: DataFrame) -> DataFrame:
    """Add ``saving_eur``: the energy saved multiplied by the building's energy price."""
    return df.selectExpr("*", "(baseline_kwh - use_kwh) * price_eur_kwh AS saving_eur")


def gas_emissions(df: DataFrame, name: str = "actual_kg") -> DataFrame:
    """Add the CO2 emissions from ``gas_kwh``, in kg. Biomass is treated as carbon neutral."""
    return df.selectExpr("*", f"gas_kwh * gas_scale * gas_kg_per_kwh AS {name}")


def baseline_emissions(df: DataFrame) -> DataFrame:
    """Add ``baseline_kg``: the monthly CO2 emissions of a gas-only baseline building."""
    return df.selectExpr(
        "*",
        "area_m2 * baseline_kwh_m2 * co2_weight * baseline_kg_per_kwh AS baseline_kg",
    )


def avoided_co2_tonnes(df: DataFrame) -> DataFrame:
    """Add ``avoided_tonnes``: baseline minus actual emissions."""
    return df.selectExpr("*", "(baseline_kg - actual_kg) / 1000 AS avoided_tonnes")


def _compare_with_baselines(df: DataFrame) -> DataFrame:
    return (
        df.transform(percent_reduction, "baseline_kwh", "use_kwh", "saving_pct")
        .transform(cost_saving)
        .transform(percent_reduction, "baseline_kg", "actual_kg", "reduction_pct")
        .transform(avoided_co2_tonnes)
    )


def ledger_from_use(
    monthly: DataFrame, params: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich monthly consumption with settings, month weights and all energy and CO2 metrics."""
    return (
        monthly.transform(attach_building_params, params, *SAVINGS_SETTINGS)
        .transform(attach_month_weight, profiles)
        .transform(total_use)
        .transform(baseline_energy)
        .transform(gas_emissions)
        .transform(baseline_emissions)
        .transform(_compare_with_baselines)
    )


def savings_ledger(
    readings: DataFrame, params: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute energy and CO2 metrics for each building and month with meter readings.

    All monthly and annual results derive from this DataFrame. Catalyst prunes unused metric
    columns, along with any counter that the remaining metrics do not need.
    """
    return ledger_from_use(monthly_counter_use(readings, params), params, profiles)


def monthly_kpi_rows(
    ledger: DataFrame, kpi_ids: Sequence[str] = MONTHLY_INDICATORS
) -> DataFrame:
    """Unpivot each ledger month into one result row per requested KPI, in a single pass."""
    stack_expr = stack_rows(
        ("kpi_id", "percent", "amount"),
        {kpi: _KPI_VALUE_COLUMNS[kpi] for kpi in kpi_ids},
    )
    unpivoted = ledger.select("edificio_id", "month_start", stack_expr)
    return shape_kpi_rows(unpivoted, ["percent", "amount"], "month_start", "yyyy-MM")


def monthly_indicators(
    readings: DataFrame,
    params: DataFrame,
    profiles: DataFrame,
    as_of: date,
    kpi_ids: Sequence[str] = MONTHLY_INDICATORS,
    whole_months: bool = False,
) -> DataFrame:
    """Return result rows for the given monthly KPIs over the year before ``as_of``."""
    trailing_year = filter_trailing_year(readings, as_of, whole_months)
    return monthly_kpi_rows(savings_ledger(trailing_year, params, profiles), kpi_ids)


def kpi_energy_savings(
    readings: DataFrame, params: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Return trailing-year monthly energy savings in percent (``v_01``) and euros (``v_02``)."""
    return monthly_indicators(readings, params, profiles, as_of, [ENERGY_SAVINGS])


def kpi_co2_reduction(
    readings: DataFrame, params: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Return trailing-year monthly CO2 reductions in percent (``v_01``) and tonnes (``v_02``)."""
    return monthly_indicators(readings, params, profiles, as_of, [CO2_REDUCTION])


def annual_totals(ledger: DataFrame, *more: Column) -> DataFrame:
    """Aggregate energy and CO2 metrics, plus ``more``, per building over all ledger months.

    Percentages are computed from sums, so winter is weighted more heavily than summer.
    ``energy_months`` and ``co2_months`` count the months included in the sums.
    """
    agg_exprs = named_exprs(
        energy_months=f"int(count_if({_ENERGY_KNOWN}))",
        use_kwh=f"sum(use_kwh) FILTER (WHERE {_ENERGY_KNOWN})",
        baseline_kwh=f"sum(baseline_kwh) FILTER (WHERE {_ENERGY_KNOWN})",
        co2_months=f"int(count_if({_CO2_KNOWN}))",
        actual_kg=f"sum(actual_kg) FILTER (WHERE {_CO2_KNOWN})",
        baseline_kg=f"sum(baseline_kg) FILTER (WHERE {_CO2_KNOWN})",
        price_eur_kwh="max(price_eur_kwh)",
    )
    return _compare_with_baselines(ledger.groupBy("edificio_id").agg(*agg_exprs, *more))


def annual_reductions(
    readings: DataFrame, params: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Compute `annual_totals` for the twelve complete months before ``as_of``."""
    trailing_year = filter_trailing_year(readings, as_of, whole_months=True)
    return annual_totals(savings_ledger(trailing_year, params, profiles))


def annual_energy_reduction(
    readings: DataFrame, params: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Select the energy and cost metrics from `annual_reductions`."""
    annual = annual_reductions(readings, params, profiles, as_of)
    return annual.selectExpr(
        "edificio_id", "energy_months AS months_counted", *ENERGY_METRICS
    )


def annual_co2_reduction(
    readings: DataFrame, params: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Select the emissions metrics from `annual_reductions`."""
    annual = annual_reductions(readings, params, profiles, as_of)
    return annual.selectExpr(
        "edificio_id", "co2_months AS months_counted", *CO2_METRICS
    )


def portfolio_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up energy and cost savings across all buildings by ``period``: month, year and 'all'."""
    periods = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    return (
        ledger.filter(_ENERGY_KNOWN)
        .selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            *named_exprs(
                n_buildings="count(DISTINCT edificio_id)",
                use_kwh="sum(use_kwh)",
                baseline_kwh="sum(baseline_kwh)",
                saving_eur="sum(saving_eur)",
            )
        )
        .transform(percent_reduction, "baseline_kwh", "use_kwh", "saving_pct")
        .select("period", "n_buildings", *ENERGY_METRICS)
    )


def rolling_annual_savings(ledger: DataFrame) -> DataFrame:
    """Compute rolling 12-calendar-month savings and prior-year consumption for each month."""
    month_spec = "PARTITION BY edificio_id ORDER BY month_no"
    rolling_window = f"OVER ({month_spec} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"
    year_ago_window = f"OVER ({month_spec} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    baseline_sum, use_sum = (
        f"sum(if({_ENERGY_KNOWN}, {metric}, NULL)) {rolling_window}"
        for metric in ("baseline_kwh", "use_kwh")
    )
    return ledger.selectExpr(
        "*", "year(month_start) * 12 + month(month_start) AS month_no"
    ).select(
        "edificio_id",
        "month_start",
        "use_kwh",
        *named_exprs(
            year_ago_kwh=f"max(use_kwh) {year_ago_window}",
            months_counted=f"int(count_if({_ENERGY_KNOWN}) {rolling_window})",
        ),
        percent_below(baseline_sum, use_sum).alias("saving_pct_12m"),
    )

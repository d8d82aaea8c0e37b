"""Wood-chip silo stock per building, derived from refills and metered biomass heat.

Stock is never clamped: a negative value indicates an unlogged refill or a counter reset.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.numbers import percent_of, truncate_double
from heatledger.operators.counters import daily_counter_use
from heatledger.operators.filters import (
    earliest_refill,
    filter_half_open,
    filter_since_refill,
)
from heatledger.operators.lookups import attach_building_params
from heatledger.operators.results import shape_kpi_rows, tag_kpi
from heatledger.operators.series import cumulative_use
from heatledger.schemas import SILO_AUTONOMY, SILO_SETTINGS

_SILO_CAPACITY_COLUMNS = ("silo_capacity_kg", "fuel_kwh_per_kg")
_CYCLE_KEY = ("edificio_id", "refill_date")


def silo_full_energy(df: DataFrame) -> DataFrame:
    """Add ``full_kwh``: the energy content of a full silo, truncated to whole kWh."""
    return df.withColumn(
        "full_kwh", truncate_double("silo_capacity_kg * fuel_kwh_per_kg")
    )


def silo_remaining_energy(df: DataFrame) -> DataFrame:
    """Add ``remaining_kwh`` (``full_kwh`` minus ``used_kwh``) and ``remaining_pct``."""
    remaining = df.selectExpr("*", "full_kwh - used_kwh AS remaining_kwh")
    return remaining.withColumn(
        "remaining_pct", percent_of("remaining_kwh", "full_kwh")
    )


def _with_remaining_stock(daily_use: DataFrame) -> DataFrame:
    return (
        daily_use.transform(cumulative_use, "biomass_kwh", "used_kwh", _CYCLE_KEY)
        .transform(silo_full_energy)
        .transform(silo_remaining_energy)
    )


def stock_from_use(daily_use: DataFrame, params: DataFrame) -> DataFrame:
    """Compute end-of-day stock for each day in ``daily_use`` since the configured refill."""
    return _with_remaining_stock(
        filter_since_refill(attach_building_params(daily_use, params, *SILO_SETTINGS))
    )


def daily_stock(
    readings: DataFrame, params: DataFrame, since: date | None = None
) -> DataFrame:
    """Compute `stock_from_use` from readings, scanning only from `earliest_refill` onwards.

    Pass that date as ``since`` if it is already known.
    """
    recent_readings = filter_half_open(readings, since or earliest_refill(params))
    return stock_from_use(daily_counter_use(recent_readings, params), params)


def silo_autonomy_percent(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Return consumption and stock per building and metered day since the configured refill."""
    return daily_stock(readings, params).selectExpr(
        "edificio_id",
        "day",
        "biomass_kwh AS use_kwh",
        "used_kwh",
        "full_kwh",
        "remaining_kwh",
        "remaining_pct",
    )


def kpi_silo_autonomy(
    readings: DataFrame, params: DataFrame, since: date | None = None
) -> DataFrame:
    """Return KPI rows with remaining kWh (``v_01``). Labels omit the year, so key by ``time``."""
    stock = tag_kpi(daily_stock(readings, params, since), SILO_AUTONOMY)
    return shape_kpi_rows(stock, ["remaining_kwh"], "day", "MM-dd")


def known_refills(params: DataFrame, refill_log: DataFrame) -> DataFrame:
    """Return each building's distinct refill dates, whether logged or configured."""
    return (
        refill_log.select(*_CYCLE_KEY)
        .union(params.select(*_CYCLE_KEY))
        .dropna()
        .distinct()
    )


def _refill_timeline(
    readings: DataFrame, params: DataFrame, refill_log: DataFrame
) -> DataFrame:
    """Union metered days and refills, tagging each row with the latest refill on or before it.

    This as-of join uses a union and a window to avoid joining each day to every refill.
    """
    daily_use = daily_counter_use(readings, params).selectExpr(
        "edificio_id", "day", "biomass_kwh", "false AS is_refill"
    )
    refills = known_refills(params, refill_log).selectExpr(
        "edificio_id",
        "refill_date AS day",
        "double(NULL) AS biomass_kwh",
        "true AS is_refill",
    )
    latest_refill = (
        "max(if(is_refill, day, NULL)) OVER (PARTITION BY edificio_id ORDER BY day)"
    )
    timeline = daily_use.unionByName(refills).selectExpr(
        "*", f"{latest_refill} AS refill_date"
    )
    return timeline.filter("refill_date IS NOT NULL")


def stock_between_refills(
    readings: DataFrame, params: DataFrame, refill_log: DataFrame
) -> DataFrame:
    """Compute daily stock since the first known refill, resetting to full at each refill."""
    daily_use = _refill_timeline(readings, params, refill_log).filter("NOT is_refill")
    stock = _with_remaining_stock(
        attach_building_params(daily_use, params, *_SILO_CAPACITY_COLUMNS)
    )
    return stock.select("edificio_id", "day", "refill_date", "remaining_kwh")


def refill_cycles(
    readings: DataFrame, params: DataFrame, refill_log: DataFrame
) -> DataFrame:
    """Compute the duration and metered fuel consumption of each refill cycle."""
    next_refill = (
        "lead(refill_date) OVER (PARTITION BY edificio_id ORDER BY refill_date)"
    )
    return (
        _refill_timeline(readings, params, refill_log)
        .groupBy(*_CYCLE_KEY)
        .agg(
            *named_exprs(
                metered_days="int(count(biomass_kwh))",
                used_kwh="coalesce(sum(biomass_kwh), 0)",
            )
        )
        .transform(attach_building_params, params, *_SILO_CAPACITY_COLUMNS)
        .select(
            "*",
            *named_exprs(
                next_refill_date=next_refill,
                used_kg="try_divide(used_kwh, fuel_kwh_per_kg)",
            ),
        )
        .select(
            *_CYCLE_KEY,
            "next_refill_date",
            F.datediff("next_refill_date", "refill_date").alias("cycle_days"),
            "metered_days",
            "used_kwh",
            "used_kg",
            percent_of("used_kg", "silo_capacity_kg").alias("used_pct"),
        )
    )


def _get_valid_silos(params: DataFrame) -> DataFrame:
    silos = silo_full_energy(params).filter("full_kwh > 0")
    return silos.select("edificio_id", "full_kwh", "fuel_kwh_per_kg")


def days_left(
    readings: DataFrame,
    params: DataFrame,
    refill_log: DataFrame,
    as_of: date,
    lookback_days: int = 14,
) -> DataFrame:
    """Return each silo's stock at the start of ``as_of`` and days left at the recent burn rate."""
    latest_refills = (
        known_refills(params, refill_log)
        .filter(F.col("refill_date") <= as_of)
        .groupBy("edificio_id")
        .agg(*named_exprs(refill_date="max(refill_date)"))
    )
    silos = _get_valid_silos(params).join(latest_refills, "edificio_id")
    lookback_start = as_of - timedelta(lookback_days)
    filtered_readings = filter_half_open(
        readings, min(earliest_refill(silos), lookback_start), as_of
    )
    return (
        silos.join(daily_counter_use(filtered_readings, params), "edificio_id", "left")
        .withColumn("is_recent", F.col("day") >= lookback_start)
        .groupBy(*_CYCLE_KEY, "full_kwh")
        .agg(
            *named_exprs(
                used_kwh="coalesce(sum(biomass_kwh) FILTER (WHERE day >= refill_date), 0)",
                daily_kwh="avg(biomass_kwh) FILTER (WHERE is_recent)",
            )
        )
        .transform(silo_remaining_energy)
        .selectExpr(
            *_CYCLE_KEY,
            "remaining_kwh",
            "daily_kwh",
            "try_divide(greatest(remaining_kwh, 0), daily_kwh) AS days_left",
        )
    )


def delivery_schedule(
    readings: DataFrame, params: DataFrame, reserve_fraction: float = 0.2
) -> DataFrame:
    """Simulate deliveries that refill a silo whenever its end-of-day stock is below the reserve.

    The silo starts full. Each delivery depends on the previous one, which window functions cannot
    express, so each building's days (at most 366 a year) are collected into an array and folded.
    """
    empty_deliveries = "cast(array() AS array<struct<day: date, stock: double>>)"
    closing_stock = "silo.stock - today.biomass_kwh"
    updated_deliveries = (
        f"array_append(silo.due, struct(today.day AS day, {closing_stock} AS stock))"
    )
    deliveries = f"""
        aggregate(
            days,
            struct(full_kwh AS stock, {empty_deliveries} AS due),
            (silo, today) -> if(
                {closing_stock} < reserve_kwh,
                struct(full_kwh AS stock, {updated_deliveries} AS due),
                struct({closing_stock} AS stock, silo.due AS due)
            ),
            silo -> silo.due
        )"""
    return (
        daily_counter_use(readings, params)
        .filter("biomass_kwh IS NOT NULL")
        .groupBy("edificio_id")
        .agg(*named_exprs(days="sort_array(collect_list(struct(day, biomass_kwh)))"))
        .join(_get_valid_silos(params), "edificio_id")
        .withColumn("reserve_kwh", F.col("full_kwh") * reserve_fraction)
        .selectExpr("*", f"posexplode({deliveries}) AS (earlier, delivery)")
        .selectExpr(
            "edificio_id",
            "earlier + 1 AS delivery_no",
            "delivery.day AS day",
            "delivery.stock AS stock_kwh",
            "(full_kwh - delivery.stock) / fuel_kwh_per_kg AS delivered_kg",
        )
    )

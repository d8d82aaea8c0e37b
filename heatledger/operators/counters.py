"""Compute heat consumption from the cumulative biomass and gas counters of each building's meter.

The KPIs define a period's consumption as its maximum minus its minimum value. This needs no
sorting and is unaffected by duplicate readings, but it misses consumption between periods and
greatly overstates it when a counter resets. `heatledger.operators.counter_steps` handles both cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import stack_rows
from heatledger.functions.numbers import percent_of
from heatledger.functions.periods import MICROS_PER_DAY, utc_day, utc_day_sql
from heatledger.operators.filters import heat_meters
from heatledger.operators.series import cumulative_use
from heatledger.schemas import COUNTERS, DEVICE_KEY
from heatledger.session import fits_broadcast


def counter_extremes() -> list[Column]:
    """Build ``<counter>_min`` and ``<counter>_max`` aggregates; mergeable, unlike consumption."""
    return [
        F.expr(f"{agg_fn}({column}) AS {name}_{agg_fn}")
        for name, column in COUNTERS.items()
        for agg_fn in ("min", "max")
    ]


def merged_extremes() -> list[Column]:
    """Build aggregates that merge partial `counter_extremes` results into one row."""
    return [
        F.expr(f"{agg_fn}({name}_{agg_fn}) AS {name}_{agg_fn}")
        for name in COUNTERS
        for agg_fn in ("min", "max")
    ]


def use_from_extremes(df: DataFrame) -> DataFrame:
    """Replace min/max columns with ``biomass_kwh`` and ``gas_kwh``: 0 for one value, null for none."""
    use_exprs = (f"{name}_max - {name}_min AS {name}_kwh" for name in COUNTERS)
    return df.selectExpr("*", *use_exprs).drop(
        "biomass_min", "biomass_max", "gas_min", "gas_max"
    )


def total_use(df: DataFrame, name: str = "use_kwh") -> DataFrame:
    """Add column ``name`` with the sum of biomass and gas consumption, or null if either is null."""
    return df.selectExpr("*", f"biomass_kwh + gas_kwh AS {name}")


def _meter_extremes(
    readings: DataFrame, params: DataFrame, period: Column, *count_exprs: Column
) -> DataFrame:
    """Aggregate ``count_exprs`` and `counter_extremes` per building's heat meter and ``period``.

    Raw readings are never shuffled. If the meter list can be broadcast, other devices are filtered
    out during the scan; otherwise all devices are aggregated first and then filtered to meters.
    """
    meters = heat_meters(params)
    aggregates = [*count_exprs, *counter_extremes()]
    if fits_broadcast(meters):
        meter_readings = readings.join(
            F.broadcast(meters), list(DEVICE_KEY), "left_semi"
        )
        return meter_readings.groupBy("edificio_id", period).agg(*aggregates)
    per_device = readings.groupBy(*DEVICE_KEY, period).agg(*aggregates)
    return per_device.join(meters, list(DEVICE_KEY), "left_semi").drop("entity_id")


def daily_extremes(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Return ``n_rows`` and counter min/max values per building and UTC ``day`` with meter data."""
    day = utc_day("time_index").alias("day")
    return _meter_extremes(readings, params, day, F.expr("count(*) AS n_rows"))


def downsample_meter_readings(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Downsample to at most four rows per building and day without changing the meter KPIs.

    Keeps each counter's min and max at midnight, where periods end, and over the rest of the day.
    """
    micros = "unix_micros(time_index)"
    since_midnight = f"pmod({micros}, {MICROS_PER_DAY})"
    time_bucket = F.expr(
        f"timestamp_micros({micros} - greatest({since_midnight} - 1, 0)) AS time_index"
    )
    min_max_columns = {
        agg_fn: [f"{name}_{agg_fn}" for name in COUNTERS] for agg_fn in ("min", "max")
    }
    return (
        _meter_extremes(readings, params, time_bucket)
        .join(heat_meters(params), "edificio_id")
        .select(
            *DEVICE_KEY,
            "time_index",
            stack_rows(("extreme", *COUNTERS.values()), min_max_columns),
        )
    )


def daily_counter_use(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``biomass_kwh`` and ``gas_kwh`` per building and metered UTC ``day``."""
    return use_from_extremes(daily_extremes(readings, params))


def monthly_counter_use(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Return ``n_days``, ``biomass_kwh`` and ``gas_kwh`` per building and UTC ``month_start``.

    Consumption is computed from the month's readings, not by summing daily values. Days are counted
    with a bitmask to avoid the second shuffle of a distinct count.
    """
    day = utc_day_sql("time_index")
    month = F.expr(f"trunc({day}, 'month') AS month_start")
    n_days = F.expr(f"bit_count(bit_or(shiftleft(1L, dayofmonth({day})))) AS n_days")
    return use_from_extremes(_meter_extremes(readings, params, month, n_days))


def with_running_totals(daily: DataFrame) -> DataFrame:
    """Add ``<counter>_total_kwh`` running totals per building, with each series sorted by day."""
    for name in COUNTERS:
        daily = cumulative_use(daily, f"{name}_kwh", f"{name}_total_kwh")
    return daily.sortWithinPartitions("edificio_id", "day")


def with_biomass_share(consumption: DataFrame) -> DataFrame:
    """Add ``total_kwh`` and ``biomass_pct``, the percentage of the total supplied by biomass."""
    biomass_pct = percent_of("biomass_kwh", "total_kwh")
    return total_use(consumption, "total_kwh").withColumn("biomass_pct", biomass_pct)

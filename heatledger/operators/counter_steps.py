"""Compute heat consumption from deltas between consecutive counter readings.

Positive deltas count as consumption. Negative deltas indicate a reset or a glitch and count as 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.periods import MICROS_PER_DAY, utc_day, utc_day_sql
from heatledger.operators.counters import counter_extremes
from heatledger.operators.filters import filter_meter_readings
from heatledger.operators.series import (
    distinct_by_day,
    daily_window_sql,
    spread_for_joins,
    spread_points,
    with_neighbours,
)
from heatledger.schemas import BIOMASS, COUNTERS, GAS
from heatledger.session import checkpointed

COUNTER_KEY = ("edificio_id", "counter")

# A first positive value above this multiple of the later mean delta did not accumulate from zero.
_IMPLAUSIBLE_STEPS = 100

# A value is a spike if it exceeds a later value by more than this multiple of the increase from
# an earlier value to that later value.
_SPIKE_FACTOR = 3


def counter_points(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Return one row per building, ``counter`` and timestamp with a non-null value.

    ``kwh`` is the maximum value reported for the timestamp, and ``lowest_kwh`` is the minimum.
    """
    unpivot_expr = stack_rows(
        ("counter", "kwh", "lowest_kwh"),
        {name: (f"{name}_max", f"{name}_min") for name in COUNTERS},
    )
    return (
        readings.filter(f"{BIOMASS} IS NOT NULL OR {GAS} IS NOT NULL")
        .transform(filter_meter_readings, params)
        .transform(distinct_by_day, ["edificio_id"], BIOMASS, GAS)
        .groupBy("edificio_id", "day", "time_index")
        .agg(*counter_extremes())
        .select("edificio_id", "time_index", "day", unpivot_expr)
        .filter("kwh IS NOT NULL")
    )


def _aggregate_daily_steps(points: DataFrame) -> DataFrame:
    """Aggregate intraday deltas per counter and day, and add the delta from the preceding reading.

    The result is partitioned by building, which downstream aggregations by day, month or building
    can reuse.
    """
    counter_window = "OVER (PARTITION BY edificio_id, counter ORDER BY day)"
    return (
        points.selectExpr(
            "*", f"kwh - lag(kwh) {daily_window_sql(COUNTER_KEY)} AS step"
        )
        .groupBy(*COUNTER_KEY, "day")
        .agg(
            *named_exprs(
                inner_rises="sum(greatest(step, 0))",
                inner_falls="count_if(step < 0)",
                first_time="min(time_index)",
                last_time="max(time_index)",
                first_kwh="min_by(kwh, time_index)",
                last_kwh="max_by(kwh, time_index)",
                low_kwh="min(lowest_kwh)",
                high_kwh="max(kwh)",
            )
        )
        .transform(spread_points, "edificio_id")
        .selectExpr(
            "*",
            f"lag(last_time) {counter_window} AS opening_from",
            f"greatest(first_kwh - lag(last_kwh) {counter_window}, 0) AS opening_rise",
            f"if(first_kwh < lag(last_kwh) {counter_window}, 1, 0) AS opening_falls",
        )
    )


def reset_safe_daily_use(points: DataFrame) -> DataFrame:
    """Sum the positive deltas that end on each day, and count the negative ones."""
    return _aggregate_daily_steps(points).selectExpr(
        *COUNTER_KEY,
        "day",
        "opening_rise + inner_rises AS use_kwh",
        "opening_falls + inner_falls AS n_falls",
    )


def interpolated_daily_use(points: DataFrame) -> DataFrame:
    """Linearly interpolate consumption for every day from a counter's first to last reading."""
    start = "unix_micros(opening_from)"
    end = "unix_micros(first_time)"
    midnight = f"unix_date(day) * {MICROS_PER_DAY}"
    overlap = (
        f"least({end}, {midnight} + {MICROS_PER_DAY}) - greatest({start}, {midnight})"
    )
    prorated_delta = f"coalesce(opening_rise * (({overlap}) / ({end} - {start})), 0)"
    spanned_days = F.sequence(
        utc_day("coalesce(opening_from, first_time)"), "reading_day"
    )
    return (
        _aggregate_daily_steps(points)
        .withColumnRenamed("day", "reading_day")
        .withColumn("day", F.explode(spanned_days))
        .groupBy(*COUNTER_KEY, "day")
        .agg(
            *named_exprs(
                use_kwh=f"sum({prorated_delta} + if(day = reading_day, inner_rises, 0))",
                has_reading="bool_or(day = reading_day)",
            )
        )
    )


def interpolated_monthly_use(points: DataFrame) -> DataFrame:
    """Sum `interpolated_daily_use` into ``biomass_kwh`` and ``gas_kwh`` per building and month."""
    sums = {
        f"{name}_kwh": f"sum(use_kwh) FILTER (WHERE counter = '{name}')"
        for name in COUNTERS
    }
    return (
        interpolated_daily_use(points)
        .groupBy("edificio_id", *named_exprs(month_start="trunc(day, 'month')"))
        .agg(*named_exprs(**sums))
    )


def metered_days(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Return each building's ``use_kwh`` for days with readings from both counters.

    Applies `remove_glitches` before `interpolated_daily_use`, so resets and outliers do not count.
    """
    return (
        interpolated_daily_use(remove_glitches(counter_points(readings, params)))
        .filter("has_reading")
        .groupBy("edificio_id", "day")
        .agg(*named_exprs(use_kwh="sum(use_kwh)", n_counters="count(*)"))
        .filter(F.col("n_counters") == len(COUNTERS))
        .drop("n_counters")
    )


def reconcile_monthly_use(points: DataFrame) -> DataFrame:
    """Compute monthly consumption three ways: range, summed daily ranges and summed increases."""
    return (
        _aggregate_daily_steps(points)
        .groupBy(*COUNTER_KEY, *named_exprs(month_start="trunc(day, 'month')"))
        .agg(
            *named_exprs(
                n_days="int(count(*))",
                monthly_range_kwh="max(high_kwh) - min(low_kwh)",
                daily_ranges_kwh="sum(high_kwh - low_kwh)",
                rises_kwh="sum(opening_rise + inner_rises)",
            )
        )
    )


def meter_resets(points: DataFrame) -> DataFrame:
    """Find and classify every decrease in a counter's value.

    ``kind`` is 'glitch' if the next value recovers to at least the previous level, 'reset' if it
    does not, and 'open' if there is no next value yet.
    """
    return with_neighbours(
        points, COUNTER_KEY, "kwh", wanted="kwh < previous_kwh"
    ).selectExpr(
        *COUNTER_KEY,
        "time_index",
        "previous_time",
        "previous_kwh",
        "kwh AS value_kwh",
        """CASE WHEN next_kwh IS NULL THEN 'open'
                WHEN next_kwh >= previous_kwh THEN 'glitch'
                ELSE 'reset' END AS kind""",
    )


def _remove_spikes(points: DataFrame) -> DataFrame:
    """Remove high outliers by comparing each point with the three points on either side.

    Points are evaluated within their day. Only those near a day boundary are shuffled into a
    window that spans the whole series.
    """
    row_number = f"row_number() {daily_window_sql(COUNTER_KEY)}"
    n_points = "count(*) OVER (PARTITION BY edificio_id, counter, day)"
    boundary_distance = f"least({row_number}, {n_points} + 1 - {row_number})"
    scope_window = "OVER (PARTITION BY edificio_id, counter, scope ORDER BY time_index)"

    def build_neighbour_exprs(window: str) -> dict[str, str]:
        return {
            side: f"array({', '.join(f'{offset_fn}(kwh, {n}) {window}' for n in (1, 2, 3))})"
            for side, offset_fn in (("before", "lag"), ("after", "lead"))
        }

    exceeds_threshold = (
        f"low > 0 AND high >= low AND kwh - high > {_SPIKE_FACTOR} * (high - low)"
    )
    is_spike = f"exists(before, low -> exists(after, high -> {exceeds_threshold}))"
    return (
        points.select(
            "*",
            *named_exprs(
                depth=boundary_distance,
                **build_neighbour_exprs(daily_window_sql(COUNTER_KEY)),
            ),
        )
        .selectExpr(
            *points.columns,
            f"if(depth > 3, {is_spike} IS TRUE, NULL) AS is_spike",
            "if(depth > 6, day, NULL) AS scope",
        )
        .transform(spread_points, *COUNTER_KEY, "scope")
        .select("*", *named_exprs(**build_neighbour_exprs(scope_window)))
        .filter(f"coalesce(is_spike, {is_spike}) IS NOT TRUE")
        .select(*points.columns)
    )


def _find_dips(points: DataFrame, daily_maxima: DataFrame) -> DataFrame:
    """Find intervals where a counter drops and later jumps back to its prior level in one step."""
    decreases = (
        with_neighbours(points, COUNTER_KEY, "kwh", wanted="kwh < previous_kwh")
        .join(daily_maxima, list(COUNTER_KEY))
        .selectExpr(
            *COUNTER_KEY,
            "time_index AS since",
            "previous_kwh AS level",
            "(previous_kwh + kwh) / 2 AS half_way",
            "day AS fall_day",
            "highs",
        )
    )
    # The counter first exceeds the midpoint either on the day of the decrease or on the next day
    # whose maximum is above the midpoint.
    later_maxima = "filter(highs, top -> top.since > since AND top.kwh > half_way)"
    recovery_day = utc_day_sql(f"array_min({later_maxima}.since)")
    return (
        decreases.withColumn("day", F.expr(f"explode(array(fall_day, {recovery_day}))"))
        .join(points, [*COUNTER_KEY, "day"])
        .filter("time_index > since AND kwh > half_way")
        .groupBy(*COUNTER_KEY, "since")
        .agg(
            *named_exprs(
                before="min(time_index)", is_back="min_by(kwh >= level, time_index)"
            )
        )
        .filter("is_back")
        .drop("is_back")
    )


def _summarise_days(points: DataFrame) -> DataFrame:
    """Compute each counter's daily max, first timestamp, first positive point and positive count."""
    return points.groupBy(*COUNTER_KEY, "day").agg(
        *named_exprs(
            kwh="max(kwh)",
            since="min(time_index)",
            before="min(time_index) FILTER (WHERE kwh > 0)",
            first_kwh="min_by(kwh, time_index) FILTER (WHERE kwh > 0)",
            n_positive="count_if(kwh > 0)",
        )
    )


def remove_glitches(points: DataFrame) -> DataFrame:
    """Remove spikes and runs of spurious low values, which would otherwise inflate consumption.

    A decrease is classified by the first later value that recovers more than half of the drop. If
    that value reaches the previous level, all values in between are a glitch, regardless of count
    or duration. Otherwise the counter was reset and is accumulating again. Leading zeros are a
    glitch if the first positive value exceeds 100 times the mean delta after it; otherwise the
    meter is treated as new.
    """
    despiked = checkpointed(_remove_spikes(points))
    # Drop nulls up front so the joins add no null filters and all branches reuse one shuffle.
    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in (*COUNTER_KEY, "day", "time_index", "kwh")
    )
    points_by_day = spread_for_joins(
        despiked.filter(not_null), *COUNTER_KEY, "day", sized_like=points
    )
    daily_stats = _summarise_days(points_by_day)
    daily_maxima = (
        spread_for_joins(daily_stats, *COUNTER_KEY, sized_like=points)
        .groupBy(*COUNTER_KEY)
        .agg(*named_exprs(highs="collect_list(struct(since, kwh))"))
    )
    stats_with_nulls = daily_stats.unionByName(
        _summarise_days(despiked.filter(f"NOT ({not_null})"))
    )
    counter_stats = stats_with_nulls.groupBy(*COUNTER_KEY).agg(
        *named_exprs(
            since="min(since)",
            before="min(before)",
            first_kwh="min_by(first_kwh, before)",
            mean_step="try_divide(max(kwh) - min_by(first_kwh, before), sum(n_positive) - 1)",
        )
    )
    has_leading_glitch = (
        f"since < before AND first_kwh > {_IMPLAUSIBLE_STEPS} * mean_step"
    )
    glitches_by_day = (
        _find_dips(points_by_day, daily_maxima)
        .unionByName(
            counter_stats.filter(has_leading_glitch).select(
                *COUNTER_KEY, "since", "before"
            )
        )
        .withColumn("day", F.explode(F.sequence(utc_day("since"), utc_day("before"))))
        .transform(spread_for_joins, *COUNTER_KEY, "day", sized_like=points)
        .groupBy(*COUNTER_KEY, "day")
        .agg(*named_exprs(glitches="collect_list(struct(since, before))"))
    )
    is_glitch = (
        "exists(glitches, it -> time_index >= it.since AND time_index < it.before)"
    )
    joined = points_by_day.join(glitches_by_day, [*COUNTER_KEY, "day"], "left")
    return joined.filter(f"{is_glitch} IS NOT TRUE").drop("glitches")

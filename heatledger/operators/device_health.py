"""Detect device faults that silently distort KPIs: outages, stuck values and code collisions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.periods import micros, utc_day
from heatledger.operators.comfort import extract_dwelling
from heatledger.operators.filters import filter_entity_pattern
from heatledger.operators.ranks import exact_median
from heatledger.operators.series import constant_runs, distinct_by_day, daily_window_sql
from heatledger.schemas import DEVICE_KEY, DWELLING_KEY, GAUGES


def _compute_intervals(points: DataFrame, previous_time: str) -> DataFrame:
    return (
        points.selectExpr(
            *DEVICE_KEY, "day", "time_index", f"{previous_time} AS previous_time"
        )
        .selectExpr(
            "*", "unix_micros(time_index) - unix_micros(previous_time) AS micros"
        )
        .filter("micros IS NOT NULL")
    )


def reporting_gaps(readings: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find gaps between a device's distinct timestamps over ``factor`` times its median interval.

    Intraday intervals come from a daily window; intervals between days use only each day's first
    and last timestamps. The median is joined per day, so a high-volume device's timestamps are
    never shuffled into a single task.
    """
    device_day_key = [*DEVICE_KEY, "day"]
    # Drop null keys so all branches that read the timestamps share one plan, which runs once.
    valid_readings = readings.withColumn("day", utc_day("time_index")).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in device_day_key)
    )
    timestamps = distinct_by_day(valid_readings, DEVICE_KEY)
    daily_bounds = timestamps.groupBy(*device_day_key).agg(
        *named_exprs(time_index="min(time_index)", last_time="max(time_index)")
    )
    device_window = "OVER (PARTITION BY edificio_id, entity_id ORDER BY day)"
    intraday_intervals = _compute_intervals(
        timestamps, f"lag(time_index) {daily_window_sql(DEVICE_KEY)}"
    )
    cross_day_intervals = _compute_intervals(
        daily_bounds, f"lag(last_time) {device_window}"
    )

    thresholds = exact_median(
        intraday_intervals.unionByName(cross_day_intervals), DEVICE_KEY, "micros"
    ).select(*DEVICE_KEY, "median", (F.col("median") * factor).alias("tolerated"))
    candidate_days = (
        daily_bounds.join(thresholds, list(DEVICE_KEY))
        .filter("unix_micros(last_time) - unix_micros(time_index) > tolerated")
        .drop("time_index", "last_time")
    )
    return (
        # The window has already partitioned and sorted the rows as a sort-merge join requires.
        intraday_intervals.join(candidate_days.hint("merge"), device_day_key)
        .unionByName(cross_day_intervals.join(thresholds, list(DEVICE_KEY)))
        .filter("micros > tolerated")
        .selectExpr(
            *DEVICE_KEY,
            "previous_time AS gap_start",
            "time_index AS gap_end",
            "micros / 1000000 AS gap_seconds",
            "median / 1000000 AS usual_seconds",
        )
    )


def stuck_sensors(
    readings: DataFrame,
    min_timestamps: int = 6,
    min_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find constant runs of a room sensor gauge that reach ``min_timestamps`` and ``min_duration``.

    Uses the maximum value per timestamp. Null values and reporting gaps do not end a run.
    """
    gauges = {column: column for column in GAUGES.values()}
    points = (
        filter_entity_pattern(readings)
        .transform(distinct_by_day, DEVICE_KEY, *gauges)
        .groupBy(*DEVICE_KEY, "day", "time_index")
        .agg(*(F.expr(f"max({column}) AS {column}") for column in gauges))
        .select(
            *DEVICE_KEY, "time_index", "day", stack_rows(("gauge", "value"), gauges)
        )
        .filter("value IS NOT NULL")
    )
    is_stuck = (
        f"n_instants >= {min_timestamps:d} AND"
        f" unix_micros(last_time) - unix_micros(first_time) >= {micros(min_duration)}"
    )
    runs = constant_runs(points, [*DEVICE_KEY, "gauge"], is_stuck)
    return runs.withColumnRenamed("value", "stuck_value")


def dwelling_code_collisions(readings: DataFrame) -> DataFrame:
    """Find dwelling codes shared by multiple sensors and count their overlapping reporting hours.

    Each sensor's hours are stored as a daily bitmask. The only array collected is the distinct
    sensor ids per code, which the report includes.
    """
    hour_bit = "shiftleft(1, int(pmod(unix_seconds(time_index), 86400) div 3600))"
    preceding_window = """OVER (PARTITION BY edificio_id, v, day ORDER BY entity_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        filter_entity_pattern(readings)
        .groupBy(*DEVICE_KEY, utc_day("time_index").alias("day"))
        .agg(*named_exprs(hours=f"bit_or({hour_bit})"))
        .transform(extract_dwelling)
        .selectExpr(
            "*", f"hours & coalesce(bit_or(hours) {preceding_window}, 0) AS seen"
        )
        .selectExpr(
            "*", f"seen & coalesce(bit_or(seen) {preceding_window}, 0) AS seen_twice"
        )
        .groupBy(*DWELLING_KEY)
        .agg(
            *named_exprs(
                n_sensors="bigint(size(collect_set(entity_id)))",
                entity_ids="array_join(sort_array(collect_set(entity_id)), ',')",
                sensor_hours="sum(bit_count(hours))",
                clock_hours="sum(bit_count(hours & ~seen))",
                shared_hours="sum(bit_count(seen & ~seen_twice))",
            )
        )
        .filter("n_sensors >= 2")
    )

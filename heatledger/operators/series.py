"""Order-dependent time series transformations.

Hourly, daily and monthly series are bounded by the calendar and fit in one window partition. Raw
series are unbounded, so they are partitioned by day and then merged across day boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.periods import utc_day
from heatledger.session import (
    get_max_checkpoint_partitions,
    estimated_bytes,
    estimate_source_bytes,
    estimate_sort_tasks,
)


def _estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate a partition count from the source size of ``df``, or return None for small inputs.

    A checkpoint's size is unknown, so its existing partition count is used instead.
    """
    spark = df.sparkSession
    sort_partitions = estimate_sort_tasks(spark, estimate_source_bytes(df))
    checkpoint_partitions = get_max_checkpoint_partitions(df)
    return (
        checkpoint_partitions
        if checkpoint_partitions
        > (sort_partitions or spark.sparkContext.defaultParallelism)
        else sort_partitions
    )


def spread_buildings(df: DataFrame) -> DataFrame:
    """Repartition by building, with at least one task per core, for a CPU-intensive step.

    Adaptive query execution sizes partitions by bytes and would coalesce this work into too few
    tasks. Large inputs get more partitions than ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(df) >> 20
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(
            min(target_partitions, shuffle_partitions),
            _estimate_partition_count(df) or 0,
        ),
        "edificio_id",
    )


def spread_points(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to keep each partition small.

    Small inputs are returned unchanged.
    """
    num_partitions = _estimate_partition_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def spread_for_joins(df: DataFrame, *keys: str, sized_like: DataFrame) -> DataFrame:
    """Repartition like `spread_points`, sized by ``sized_like``, so joins can reuse one shuffle."""
    spark = df.sparkSession
    num_partitions = _estimate_partition_count(sized_like)
    # Below the session's shuffle partition count, each join would trigger its own shuffle.
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(max(num_partitions, min_partitions), *keys)
        if num_partitions
        else df
    )


def cumulative_use(
    df: DataFrame, value: str, total: str, series: Sequence[str] = ("edificio_id",)
) -> DataFrame:
    """Add ``total``, the running sum of ``value`` in ``day`` order.

    A day with a null value gets a null total; the sum resumes on the next day.
    """
    running_window = (
        Window.partitionBy(*series)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(
        total, F.when(F.isnotnull(value), F.sum(value).over(running_window))
    )


def order_kpi_series(df: DataFrame, *keys: str) -> DataFrame:
    """Order by building, then by ``keys``. A large building spans several range partitions."""
    return df.orderBy("edificio_id", *keys)


def label_runs(df: DataFrame, series: Sequence[str], position: str) -> DataFrame:
    """Add ``run``, an ID shared by rows with consecutive positions in a series (gaps and islands).

    ``position`` is an integer SQL expression that must be unique within each series, such as a
    day number.
    """
    row_num = F.row_number().over(Window.partitionBy(*series).orderBy(F.expr(position)))
    return df.withColumn("run", F.expr(position) - row_num)


def distinct_by_day(
    readings: DataFrame, series: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate each series on ``time_index`` and ``columns``, partitioned by series and ``day``.

    Each input partition is deduplicated first, so heavily duplicated rows cannot skew one task.
    Small inputs use map-side aggregation into one set per day. That would use too much memory for
    large inputs, so their partitions are first split by day, with a task count based on input size.
    """
    keys = [*series, "day"]
    with_day = readings.select(
        *series, utc_day("time_index").alias("day"), "time_index", *columns
    )
    if num_partitions := _estimate_partition_count(with_day):
        return (
            with_day.withColumn("_source", F.spark_partition_id())
            .repartition(num_partitions, "_source", *keys)
            .distinct()
            .drop("_source")
            .repartition(num_partitions, *keys)
            .distinct()
        )
    return (
        with_day.groupBy(*keys)
        .agg(F.collect_set(F.struct("time_index", *columns)).alias("readings"))
        .select(*keys, F.inline_outer("readings"))
    )


def daily_window_sql(series: Sequence[str], frame: str = "") -> str:
    """Build a SQL OVER clause partitioned by ``series`` and ``day`` and ordered by time."""
    return f"OVER (PARTITION BY {', '.join(series)}, day ORDER BY time_index {frame})"


def with_neighbours(
    points: DataFrame, series: Sequence[str], value: str, wanted: str = "true"
) -> DataFrame:
    """Return points matching ``wanted`` with their ``previous_`` and ``next_`` time and ``value``.

    ``points`` must have one row per series and ``time_index``, and a ``day`` column. Lag and lead
    are computed within each day first. Only a day's first and last points can lack a neighbour,
    so only those boundary rows share a series-wide window partition.
    """

    def build_lag_lead_exprs(window: str) -> dict[str, str]:
        return {
            f"{prefix}_{name}": f"{offset_func}({source_col}) {window}"
            for prefix, offset_func in (("previous", "lag"), ("next", "lead"))
            for name, source_col in (("time", "time_index"), (value, value))
        }

    is_boundary = "previous_time IS NULL OR next_time IS NULL"
    # Interior points already have both neighbours, so they stay partitioned by day.
    scope_expr = f"if({is_boundary}, NULL, day) AS _scope"
    boundary_window = (
        f"OVER (PARTITION BY {', '.join(series)}, _scope ORDER BY time_index)"
    )
    neighbour_exprs = {
        name: f"if({name.partition('_')[0]}_time IS NULL, {boundary_expr}, {name})"
        for name, boundary_expr in build_lag_lead_exprs(boundary_window).items()
    }
    return (
        points.select(
            "*", *named_exprs(**build_lag_lead_exprs(daily_window_sql(series)))
        )
        .filter(f"{is_boundary} OR {wanted}")
        .selectExpr("*", scope_expr)
        .transform(spread_points, *series, "_scope")
        .select(*points.columns, *named_exprs(**neighbour_exprs))
        .filter(wanted)
    )


def constant_runs(points: DataFrame, series: Sequence[str], wanted: str) -> DataFrame:
    """Return maximal runs of consecutive points with the same ``value``, filtered by ``wanted``.

    ``points`` must have one row per series and ``time_index``, with ``day`` and a non-null value.
    The ``wanted`` predicate may use a run's ``first_time``, ``last_time``, ``n_instants`` and
    ``value``. Runs are detected per day. Interior segments are complete and are filtered early;
    only matching segments and those on a day boundary are shuffled by series and merged.
    """
    day_window = daily_window_sql(series)
    running_window = daily_window_sql(series, "ROWS UNBOUNDED PRECEDING")
    is_first_segment = "n_instants = place"
    segments = (
        points.selectExpr(
            "*",
            f"row_number() {day_window} AS place",
            f"value <=> lag(value) {day_window} AS repeats",
            f"lead(value) {day_window} AS next_value",
        )
        .selectExpr(
            "*",
            f"max(if(repeats, NULL, time_index)) {running_window} AS first_time",
            "time_index AS last_time",
            f"place - max(if(repeats, NULL, place)) {running_window} + 1 AS n_instants",
        )
        .filter(
            f"next_value IS NULL OR next_value != value AND ({is_first_segment} OR {wanted})"
        )
    )
    series_window = f"OVER (PARTITION BY {', '.join(series)} ORDER BY first_time)"
    return (
        segments.selectExpr(
            "*",
            f"{is_first_segment} AND value <=> lag(value) {series_window} AS goes_on",
        )
        .selectExpr("*", f"count_if(NOT goes_on) {series_window} AS run")
        .groupBy(*series, "run")
        .agg(
            *named_exprs(
                first_time="min(first_time)",
                last_time="max(last_time)",
                n_instants="sum(n_instants)",
                value="max(value)",
            )
        )
        .filter(wanted)
        .drop("run")
    )

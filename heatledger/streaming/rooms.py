"""Streams over room sensors: hourly means, discomfort, alarms, and cold dwellings without heat.

Each batch is added to the hourly sensor aggregates exactly once. The affected days are then
recomputed from that table, so late data can revise earlier results. Building parameters are read
at stream startup.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from heatledger.defaults import SENSOR_PATTERN
from heatledger.functions.columns import named_exprs
from heatledger.functions.periods import day_start, micros, utc_day, utc_hour
from heatledger.operators import comfort
from heatledger.operators.filters import (
    filter_entity_pattern,
    filter_meter_readings,
    filter_sensors,
)
from heatledger.operators.lookups import attach_building_params
from heatledger.schemas import (
    COUNTERS,
    DATE,
    DEVICE_KEY,
    DOUBLE,
    DWELLING_KEY,
    GAUGES,
    KPI_VIV,
    LONG,
    STRING,
    TELEMETRY,
    extend_schema,
    build_schema,
)
from heatledger.session import checkpointed, run_concurrently
from heatledger.sources.inputs import read_validated_params
from heatledger.sources.tables import Layout, BatchMarker, VersionedTable
from heatledger.streaming.feed import ParquetStreamSource
from heatledger.streaming.summaries import METER_DAYS, SENSOR_HOURS, SummaryTable

_DWELLING_DAY_KEY = [*DWELLING_KEY, "day"]
_MEAN_EXPRS = {
    f"mean_{gauge}": f"try_divide({gauge}_sum, {gauge}_count)" for gauge in GAUGES
}

# On-time readings are at most a day old, so a batch rarely affects more than one weekly partition.
_HOURLY_MEANS_LAYOUT = Layout(
    extend_schema(SENSOR_HOURS.schema, **dict.fromkeys(_MEAN_EXPRS, DOUBLE)),
    "trunc(day, 'week')",
    "day",
)

# Both counters have readings at two or more distinct timestamps, and neither value changed.
_NO_HEAT_CONDITION = " AND ".join(
    f"{name}_min_time < {name}_max_time AND {name}_min = {name}_max"
    for name in COUNTERS
)


def _build_dwelling_day_layout(**columns: DataType) -> Layout:
    return Layout.by_month(
        build_schema(edificio_id=STRING, v=STRING, day=DATE, **columns), "day"
    )


def _with_grouping_keys(readings: DataFrame) -> DataFrame:
    period_columns = {
        "day": utc_day("time_index"),
        "hour_start": utc_hour("time_index"),
    }
    return comfort.extract_dwelling(readings).withColumns(period_columns)


def _select_gauges(readings: DataFrame) -> DataFrame:
    return _with_grouping_keys(readings).select(*SENSOR_HOURS.keys, *GAUGES.values())


def _with_means(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.select("*", *named_exprs(**_MEAN_EXPRS))


def track_hourly_means(
    spark: SparkSession,
    *,
    telemetry: str,
    output: str,
    late_hours: float = 24,
    pattern: str = SENSOR_PATTERN,
    every: str | None = None,
) -> DataFrame:
    """Maintain the hourly means of all room sensors in ``<output>/hourly_means``.

    Readings that arrive more than ``late_hours`` late are routed to ``<output>/late_readings``
    instead. Lateness is based on each reading's event and arrival times rather than a watermark, so
    the result does not depend on batch boundaries. Returns the means.
    """
    means_table = VersionedTable(spark, f"{output}/hourly_means", _HOURLY_MEANS_LAYOUT)
    late_readings_table = VersionedTable(
        spark, f"{output}/late_readings", Layout.by_month(TELEMETRY, "time_index")
    )
    allowed_delay = micros(timedelta(hours=late_hours))
    is_late = f"unix_micros(received_at) - unix_micros(time_index) > {allowed_delay}"

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        return _with_means(SENSOR_HOURS.combined(partial_aggregates))

    def route_readings(batch_df: DataFrame, mark: BatchMarker) -> None:
        hourly_means = _with_means(SENSOR_HOURS.of(batch_df.filter(f"NOT ({is_late})")))
        run_concurrently(
            spark,
            lambda: means_table.merge(
                hourly_means, comfort.SENSOR_HOUR_KEY, merge_aggregates, mark
            ),
            lambda: late_readings_table.append(batch_df.filter(is_late), mark),
        )

    def prepare_readings(readings: DataFrame) -> DataFrame:
        return filter_entity_pattern(_with_grouping_keys(readings), pattern)

    ParquetStreamSource(spark, telemetry).run(
        "hourly means", route_readings, output, every, prepare_readings
    )
    return means_table.read().select(
        *DEVICE_KEY, "v", "hour_start", "n_rows", *_MEAN_EXPRS
    )


def _update_dwelling_days(
    sensor_hours_table: SummaryTable,
    batch_df: DataFrame,
    mark: BatchMarker,
    params_df: DataFrame,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a batch and return the totals, keys and months of the affected dwelling-days."""
    batch_df = filter_sensors(batch_df, params_df)
    affected_keys, _ = run_concurrently(
        sensor_hours_table.spark,
        lambda: checkpointed(batch_df.select(*_DWELLING_DAY_KEY).distinct()),
        lambda: sensor_hours_table.add(batch_df, mark),
    )
    months = sensor_hours_table.partitions_of(affected_keys)
    hourly_means = _with_means(sensor_hours_table.rows_for(affected_keys, months))
    flagged_hours = comfort.flag_discomfort_hours(
        hourly_means, affected_keys, params_df
    )
    return comfort.daily_discomfort_hours(flagged_hours), affected_keys, months


def track_discomfort_hours(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain KPI_06 per dwelling and day in ``<output>/kpi_viv``, and return the table."""
    params_df = read_validated_params(spark, params)
    sensor_hours_table = SummaryTable(spark, f"{output}/sensor_hours", SENSOR_HOURS)
    kpi_table = VersionedTable(
        spark, f"{output}/kpi_viv", Layout.by_month(KPI_VIV, "time")
    )

    def upsert_kpis(batch_df: DataFrame, mark: BatchMarker) -> None:
        daily_totals, affected_keys, months = _update_dwelling_days(
            sensor_hours_table, batch_df, mark, params_df
        )
        kpi_keys = affected_keys.select(*DWELLING_KEY, day_start("day").alias("time"))
        kpi_table.replace(comfort.discomfort_kpi_rows(daily_totals), kpi_keys, months)

    ParquetStreamSource(spark, telemetry).run(
        "discomfort hours", upsert_kpis, output, every, _select_gauges
    )
    return kpi_table.read()


def _recompute_alarms(
    daily_totals: DataFrame,
    alarm_log: DataFrame,
    affected_keys: DataFrame,
    months: Sequence[str],
    threshold_pct: float,
) -> DataFrame:
    """Recompute each affected dwelling's alarms from its earliest affected day onward.

    ``was_on`` holds the alarm state before that day. The only history needed is the previous six
    days and the last logged event.
    """
    start_days = affected_keys.groupBy(*DWELLING_KEY).agg(
        *named_exprs(changed_from="min(day)")
    )
    last_events = (
        alarm_log.join(start_days, list(DWELLING_KEY))
        .filter("day < changed_from")
        .groupBy(*DWELLING_KEY)
        .agg(*named_exprs(was_on="max_by(event = 'raised', day)"))
    )
    earliest_month = F.array_min(F.lit(list(months)).cast("array<date>"))
    return (
        daily_totals.filter(F.col("day") >= F.date_sub(earliest_month, 6))
        .join(start_days, list(DWELLING_KEY))
        .transform(comfort.alarm_days, threshold_pct)
        .filter("day >= changed_from")
        .join(last_events, list(DWELLING_KEY), "left")
    )


def track_discomfort_alarms(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    output: str,
    threshold_pct: float,
    every: str | None = None,
) -> DataFrame:
    """Maintain a log in ``<output>/alarm_log`` of when each seven-day alarm is raised and cleared.

    A change to one day can shift all later events for that dwelling, so the log is recomputed from
    that day onward using the daily totals in ``<output>/dwelling_days``. Returns the log.
    """
    params_df = read_validated_params(spark, params)
    sensor_hours_table = SummaryTable(spark, f"{output}/sensor_hours", SENSOR_HOURS)
    totals_table = VersionedTable(
        spark,
        f"{output}/dwelling_days",
        _build_dwelling_day_layout(observed_hours=LONG, breach_hours=LONG),
    )
    log_table = VersionedTable(
        spark,
        f"{output}/alarm_log",
        _build_dwelling_day_layout(event=STRING, discomfort_pct=DOUBLE),
    )

    def update_alarm_log(batch_df: DataFrame, mark: BatchMarker) -> None:
        daily_totals, affected_keys, months = _update_dwelling_days(
            sensor_hours_table, batch_df, mark, params_df
        )
        totals_table.replace(daily_totals, affected_keys, months)
        alarms = _recompute_alarms(
            totals_table.read(), log_table.read(), affected_keys, months, threshold_pct
        )
        alarms = checkpointed(alarms)
        log_table.replace(
            comfort.alarm_events(alarms, "was_on"), alarms.select(*_DWELLING_DAY_KEY)
        )

    ParquetStreamSource(spark, telemetry).run(
        "discomfort alarms", update_alarm_log, output, every, _select_gauges
    )
    return log_table.read()


def _find_cold_dwellings(
    hourly_df: DataFrame, batch_df: DataFrame, params_df: DataFrame
) -> DataFrame:
    return (
        attach_building_params(
            _with_means(hourly_df), params_df, "temp_min_winter", skewed_like=batch_df
        )
        .filter("mean_temp < temp_min_winter")
        .groupBy(*_DWELLING_DAY_KEY)
        .agg(*named_exprs(cold_hours="count(*)", lowest_temp="min(mean_temp)"))
    )


def track_cold_without_heat(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Record dwellings that were cold on a day with no heat consumption in ``<output>/findings``.

    Cold means an hourly mean below the winter minimum, regardless of season. A finding is removed
    if later readings show heat consumption or warmer temperatures. Returns the findings.
    """
    params_df = read_validated_params(spark, params)
    sensor_hours_table = SummaryTable(spark, f"{output}/sensor_hours", SENSOR_HOURS)
    meter_days_table = SummaryTable(spark, f"{output}/meter_days", METER_DAYS)
    findings_table = VersionedTable(
        spark,
        f"{output}/findings",
        _build_dwelling_day_layout(cold_hours=LONG, lowest_temp=DOUBLE),
    )

    def update_findings(batch_df: DataFrame, mark: BatchMarker) -> None:
        affected_keys, *_ = run_concurrently(
            spark,
            lambda: checkpointed(batch_df.select("edificio_id", "day").distinct()),
            lambda: sensor_hours_table.add(filter_sensors(batch_df, params_df), mark),
            lambda: meter_days_table.add(
                filter_meter_readings(batch_df, params_df), mark
            ),
        )
        months = findings_table.partitions_of(affected_keys)
        no_heat_days = (
            meter_days_table.rows_for(affected_keys, months)
            .filter(_NO_HEAT_CONDITION)
            .select(*affected_keys.columns)
        )
        cold_dwellings = _find_cold_dwellings(
            sensor_hours_table.rows_for(no_heat_days, months), batch_df, params_df
        )
        findings_table.replace(cold_dwellings, affected_keys, months)

    ParquetStreamSource(spark, telemetry).run(
        "cold without heat", update_findings, output, every, _with_grouping_keys
    )
    return findings_table.read()

"""Audit the stored result tables for freshness, correctness, and duplicate or obsolete rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.functions.numbers import finite_or_null
from heatledger.functions.periods import utc_day
from heatledger.operators.filters import heat_meters, matches_entity
from heatledger.operators.results import portfolio_slices
from heatledger.schemas import (
    DEVICE_KEY,
    DISCOMFORT_HOURS,
    INDICATORS,
    MONTHLY_INDICATORS,
    BUILDING_KPI_KEY,
)

# Key columns that identify one published data point in each result table.
POINT_KEYS = {
    "kpi_edi": (*BUILDING_KPI_KEY, "time"),
    "kpi_viv": (*BUILDING_KPI_KEY, "v", "time"),
}


def union_result_tables(kpi_edi: DataFrame, kpi_viv: DataFrame) -> DataFrame:
    """Union both result tables, with the table name in ``target`` and values cast to double."""
    value_exprs = [
        f"double({column}) AS {column}" for column in ("v_01", "v_02", "v_03")
    ]
    buildings = kpi_edi.selectExpr(
        "'kpi_edi' AS target",
        *BUILDING_KPI_KEY,
        "string(NULL) AS v",
        "fecha",
        *value_exprs,
        "time",
    )
    dwellings = kpi_viv.selectExpr(
        "'kpi_viv' AS target", *BUILDING_KPI_KEY, "v", "fecha", value_exprs[0], "time"
    )
    return buildings.unionByName(dwellings, allowMissingColumns=True)


def _get_latest_input_times(readings: DataFrame, params: DataFrame) -> DataFrame:
    source_by_kpi = {
        kpi: "sensors" if kpi == DISCOMFORT_HOURS else "meter" for kpi in INDICATORS
    }
    return (
        readings.groupBy(*DEVICE_KEY)
        .agg(*named_exprs(last_time="max(time_index)"))
        .join(
            heat_meters(params).selectExpr("*", "true AS is_meter"),
            list(DEVICE_KEY),
            "left",
        )
        .withColumn("is_sensor", matches_entity())
        .groupBy("edificio_id")
        .agg(
            *named_exprs(
                meter="max(last_time) FILTER (WHERE is_meter)",
                sensors="max(last_time) FILTER (WHERE is_sensor)",
            )
        )
        .select("edificio_id", stack_rows(("kpi_id", "input_until"), source_by_kpi))
    )


def audit_freshness(
    readings: DataFrame, params: DataFrame, kpi_edi: DataFrame, kpi_viv: DataFrame
) -> DataFrame:
    """Compare the latest stored time of each building's four indicators with their source telemetry.

    An indicator is 'stale' if it lags by more than one of its own periods, a day or a month.
    """
    latest_stored_times = (
        union_result_tables(kpi_edi, kpi_viv)
        .filter(f"(kpi_id = '{DISCOMFORT_HOURS}') = (target = 'kpi_viv')")
        .groupBy(*BUILDING_KPI_KEY)
        .agg(*named_exprs(stored_until="max(time)"))
    )
    input_day = utc_day("input_until")
    previous_period = F.when(
        F.col("kpi_id").isin(*MONTHLY_INDICATORS),
        F.add_months(F.trunc(input_day, "month"), -1),
    ).otherwise(F.date_sub(input_day, 1))
    status = (
        F.when(F.isnull("input_until"), "no_input")
        .when(F.isnull("stored_until"), "missing")
        .when(utc_day("stored_until") < previous_period, "stale")
        .otherwise("current")
    )
    return (
        portfolio_slices(params, *INDICATORS)
        .join(latest_stored_times, list(BUILDING_KPI_KEY), "left")
        .join(_get_latest_input_times(readings, params), list(BUILDING_KPI_KEY), "left")
        .withColumn("status", status)
    )


def preview_restatement(
    stored: DataFrame, recomputed: DataFrame, slices: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Show how replacing ``slices`` of ``stored`` with ``recomputed`` would change each ``v_01``."""
    join_keys = list(POINT_KEYS["kpi_edi"])
    before = (
        stored.groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_stored"),
            F.max(finite_or_null("double(v_01)")).alias("stored_pct"),
        )
        .join(slices, list(BUILDING_KPI_KEY), "left_semi")
    )
    after = recomputed.selectExpr(*join_keys, "v_01 AS fresh_pct", "true AS is_fresh")
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(n_stored, 0) AS n_stored",
        "stored_pct",
        "fresh_pct",
        f"""CASE WHEN n_stored IS NULL THEN 'added'
                 WHEN is_fresh IS NULL THEN 'removed'
                 WHEN stored_pct <=> fresh_pct THEN 'same'
                 WHEN abs(stored_pct - fresh_pct) <= {float(tolerance)}D THEN 'same'
                 ELSE 'changed' END AS effect""",
    )


def summarise_stored_points(stored: DataFrame, target: str) -> DataFrame:
    """Return one row per data point of the result table ``target``, with its row count in ``n_rows``.

    A point is ``consistent`` if all its rows are identical, in which case it holds their values.
    """
    key_columns = POINT_KEYS[target]
    value_struct = f"struct({', '.join(name for name in stored.columns if name not in key_columns)})"
    return (
        stored.groupBy(*key_columns)
        .agg(
            *named_exprs(
                n_rows="count(*)",
                low=f"min({value_struct})",
                high=f"max({value_struct})",
            )
        )
        .selectExpr(*key_columns, "low.*", "n_rows", "low <=> high AS consistent")
    )


def repair_report(points: DataFrame, target: str) -> DataFrame:
    """Count the rows that deduplication keeps and quarantines, per building and indicator."""
    return points.groupBy(F.lit(target).alias("target"), *BUILDING_KPI_KEY).agg(
        *named_exprs(
            rows_before="sum(n_rows)",
            rows_after="count_if(consistent)",
            rows_quarantined="sum(if(consistent, 0, n_rows))",
            needs_rerun="bool_or(NOT consistent)",
        )
    )

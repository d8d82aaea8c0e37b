"""The two result tables: ``kpi_edi`` per building and ``kpi_viv`` per dwelling.

A *slice* is all rows for one (building, indicator) key. The tables are partitioned by indicator
only; partitioning by building would create millions of small files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heatledger.schemas import INDICATORS, KPI_EDI, KPI_VIV, BUILDING_KPI_KEY
from heatledger.sources.tables import Layout, VersionedTable

_KPI_PARTITION_EXPR = f"if(kpi_id IN {INDICATORS}, kpi_id, 'other')"

RESULT_LAYOUTS = {
    "kpi_edi": Layout(KPI_EDI, _KPI_PARTITION_EXPR),
    "kpi_viv": Layout(KPI_VIV, _KPI_PARTITION_EXPR),
}


def open_building_kpi_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the result table with one row per building, indicator and period."""
    return VersionedTable(spark, location, RESULT_LAYOUTS["kpi_edi"])


def open_dwelling_kpi_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the result table with one row per dwelling, indicator and period."""
    return VersionedTable(spark, location, RESULT_LAYOUTS["kpi_viv"])


def append_kpi_rows(
    df: DataFrame, target: str, once: str | None = None
) -> VersionedTable:
    """Append building result rows by column name, creating the table if it does not exist.

    Missing value columns are filled with null. ``once`` is an optional idempotency key: the append
    is skipped if that key was used before.
    """
    table = open_building_kpi_table(df.sparkSession, target)
    table.append(df, mark=(once, 0) if once else None)
    return table


def replace_building_kpi(
    df: DataFrame, target: str, slices: DataFrame, kpi_ids: Sequence[str] | None = None
) -> VersionedTable:
    """Atomically overwrite ``slices`` of the building results with ``df``.

    A slice's existing rows are deleted for all dates, even if ``df`` has no rows for it. Pass the
    indicators in ``slices`` as ``kpi_ids`` to avoid looking them up.
    """
    table = open_building_kpi_table(df.sparkSession, target)
    table.replace(df, slices.select(*BUILDING_KPI_KEY), kpi_ids)
    return table


def replace_dwelling_kpi(
    df: DataFrame, target: str, slices: DataFrame, kpi_ids: Sequence[str] | None = None
) -> VersionedTable:
    """Overwrite ``slices`` of the dwelling results, as in `replace_building_kpi`.

    All dwellings of a building are replaced together.
    """
    table = open_dwelling_kpi_table(df.sparkSession, target)
    table.replace(df, slices.select(*BUILDING_KPI_KEY), kpi_ids)
    return table

"""Jobs that import, export and repair the result tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.operators.audits import (
    POINT_KEYS,
    repair_report,
    summarise_stored_points,
)
from heatledger.schemas import KPI_EDI
from heatledger.session import checkpointed, run_concurrently
from heatledger.sources.documents import (
    DOCUMENT_COLUMNS,
    export_split_json,
    read_split_json,
    list_documents,
)
from heatledger.sources.files import Folder
from heatledger.sources.inputs import read_table
from heatledger.sources.kpi_tables import RESULT_LAYOUTS
from heatledger.sources.tables import VersionedTable, overwrite_table


def copy_results(spark: SparkSession, *, table: str, source: str, target: str) -> None:
    """Create a result table at ``target`` from the rows at ``source``, unless it already exists.

    ``table`` is 'kpi_edi' or 'kpi_viv'. Use this to convert plain Parquet files into a table that
    the publishing jobs can update.
    """
    target_table = VersionedTable(spark, target, RESULT_LAYOUTS[table])
    if not target_table.version:
        target_table.append(read_table(spark, source, target_table.layout.schema))


def export_documents(spark: SparkSession, *, source: str, exports: str) -> DataFrame:
    """Export the stored KPI_19 and KPI_20 rows as one JSON document per building and indicator.

    Existing documents whose rows are no longer in the table are emptied. Returns the rows read
    back from all documents.
    """
    stored_df = read_table(spark, source, KPI_EDI)
    Folder(spark, exports).create()
    existing_docs = list_documents(spark, exports)
    for kpi_id, columns in DOCUMENT_COLUMNS.items():
        expected_docs = existing_docs.filter(F.col("path").endswith(f"/{kpi_id}.json"))
        export_split_json(
            stored_df.filter(F.col("kpi_id") == kpi_id), columns, exports, expected_docs
        )
    return read_split_json(spark, exports)


def repair_results(
    spark: SparkSession, *, kpi_edi: str, kpi_viv: str, output: str
) -> DataFrame:
    """Write copies of both result tables without the stale rows left by failed deletes.

    Identical rows are deduplicated. For conflicting rows with the same key, the latest cannot be
    determined, so all are written to ``<output>/quarantine``. Returns counts per building and
    indicator, with ``needs_rerun`` set where data points were lost.
    """
    tables = {
        name: read_table(spark, location, RESULT_LAYOUTS[name].schema)
        for name, location in (("kpi_edi", kpi_edi), ("kpi_viv", kpi_viv))
    }

    def repair_table(name: str, stored_df: DataFrame) -> DataFrame:
        points = checkpointed(summarise_stored_points(stored_df, name))
        conflicts = stored_df.join(
            points.filter("NOT consistent"), list(POINT_KEYS[name]), "left_semi"
        )
        overwrite_table(conflicts, f"{output}/quarantine/{name}", RESULT_LAYOUTS[name])
        overwrite_table(
            points.filter("consistent"), f"{output}/{name}", RESULT_LAYOUTS[name]
        )
        return repair_report(points, name)

    repair_tasks = (
        partial(repair_table, name, stored_df) for name, stored_df in tables.items()
    )
    building_report, dwelling_report = run_concurrently(spark, *repair_tasks)
    return building_report.unionByName(dwelling_report)

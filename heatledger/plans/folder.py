"""Access to input tables stored as ``<name>.parquet`` in a data folder, and query defaults."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from heatledger import schemas
from heatledger.jobs.result_tables import copy_results
from heatledger.operators.audits import union_result_tables
from heatledger.session import run_concurrently, new_work_dir
from heatledger.sources import inputs
from heatledger.sources.tables import VersionedTable

AS_OF = date(2022, 9, 15)
WEEK_START = date(2022, 8, 13)
WEEK_END = date(2022, 8, 20)
ALARM_THRESHOLD_PCT = 25.0


class DataFolder:
    """Reads a data folder's tables and provides an isolated work directory for query output."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def location(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self._path}/{table}.parquet"

    def locations(self, *arg_names: str) -> dict[str, str]:
        """Map job argument names to input table paths."""
        table_by_arg = {
            "telemetry": "etbuilding",
            "params": "building_params",
            "profiles": "month_profiles",
            "messages": "gateway_messages",
            "configs": "config_files",
            "requests": "run_requests",
        }
        return {arg: self.location(table_by_arg.get(arg, arg)) for arg in arg_names}

    def output(self, name: str) -> str:
        """Return an output path in this query's isolated work directory."""
        return f"{self._work_folder}/{name}"

    def outputs(self, *arg_names: str) -> dict[str, str]:
        """Map job argument names to `output` paths."""
        return {arg: self.output(arg) for arg in arg_names}

    def copy_of(self, table: str) -> str:
        """Copy a result table for a job to update, and return the path of the copy."""
        copy_path = self.output(table)
        copy_results(
            self._spark, table=table, source=self.location(table), target=copy_path
        )
        return copy_path

    def result_copies(self) -> dict[str, str]:
        """Copy both result tables, and return the new paths keyed by job argument name."""
        copy_tasks = (partial(self.copy_of, table) for table in ("kpi_edi", "kpi_viv"))
        # Resolve the paths first so the two threads do not race to initialise the work directory.
        building_path = self.output("kpi_edi")
        dwelling_path = self.output("kpi_viv")
        run_concurrently(self._spark, *copy_tasks)
        return {"building_target": building_path, "dwelling_target": dwelling_path}

    def all_results(self) -> DataFrame:
        """Return the union of the current rows in the tables created by `result_copies`."""
        tables = (
            VersionedTable(self._spark, self.output(name))
            for name in ("kpi_edi", "kpi_viv")
        )
        return union_result_tables(*(table.read() for table in tables))

    @cached_property
    def _work_folder(self) -> str:
        return new_work_dir(self._spark, "heatledger")

    @cached_property
    def readings(self) -> DataFrame:
        return inputs.scan_telemetry(self._spark, self.location("etbuilding"))

    @cached_property
    def params(self) -> DataFrame:
        return inputs.read_building_params(
            self._spark, self.location("building_params")
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return inputs.read_month_profiles(self._spark, self.location("month_profiles"))

    @cached_property
    def refills(self) -> DataFrame:
        return inputs.read_table(
            self._spark, self.location("silo_refills"), schemas.SILO_REFILLS
        )

    @cached_property
    def outdoors(self) -> DataFrame:
        path = self.location("outdoor_temperature")
        return inputs.read_table(self._spark, path, schemas.OUTDOOR_TEMPERATURE)

    @cached_property
    def kpi_edi(self) -> DataFrame:
        return inputs.read_table(self._spark, self.location("kpi_edi"), schemas.KPI_EDI)

    @cached_property
    def kpi_viv(self) -> DataFrame:
        return inputs.read_table(self._spark, self.location("kpi_viv"), schemas.KPI_VIV)

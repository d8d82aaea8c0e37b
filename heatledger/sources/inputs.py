"""Read input tables with their declared schemas, validating every file first."""

from collections.abc import Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatledger import schemas
from heatledger.defaults import MONTH_WEIGHTS
from heatledger.functions.numbers import finite_or_null_sql
from heatledger.sources.columns import (
    InputError,
    get_input_files,
    require_columns,
    require_file_columns,
)
from heatledger.sources.files import Folder
from heatledger.sources.tables import Layout, VersionedTable, is_versioned

TELEMETRY_LAYOUT = Layout.by_month(schemas.TELEMETRY, "time_index")


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Validate plain Parquet files against ``schema`` and read the declared columns."""
    df = spark.read.schema(schema).parquet(location)
    if not (files := get_input_files(df)):
        raise InputError(f"{location}: there are no files")
    require_file_columns(spark, files, schema)
    return df if df.columns == schema.names else df.to(schema)


def _open_validated_table(
    spark: SparkSession, location: str, schema: StructType
) -> VersionedTable | None:
    if not is_versioned(spark, location):
        return None
    table = VersionedTable(spark, location)
    require_columns(table.layout.schema, schema, location)
    return table


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the declared columns from plain Parquet or a `VersionedTable`, with values unchanged."""
    table = _open_validated_table(spark, location, schema)
    return table.read().to(schema) if table else read_parquet(spark, location, schema)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null_sql(name)} AS {name}"
                if dtype in ("float", "double")
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _resolve_source_columns(
    building: str | None, column_map: Mapping[str, str] | None
) -> dict[str, str]:
    mapping = {name: name for name in schemas.TELEMETRY.names} | dict(column_map or {})
    if building is not None:
        del mapping["edificio_id"]
    return mapping


def build_source_schema(
    building: str | None = None, column_map: Mapping[str, str] | None = None
) -> StructType:
    """Build the input schema that `standardize_telemetry` requires, using source column names."""
    mapping = _resolve_source_columns(building, column_map)
    return schemas.build_schema(
        **{mapping[name]: schemas.TELEMETRY[name].dataType for name in mapping}
    )


def standardize_telemetry(
    source_df: DataFrame,
    building: str | None = None,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename telemetry columns to the standard names and replace non-finite measures with null.

    ``column_map`` maps standard column names to source column names. ``building`` supplies the id
    for a single-building source that has no id column.
    """
    mapping = _resolve_source_columns(building, column_map)
    # A redundant alias can prevent Spark from reusing a scan across two branches of a query.
    columns = (
        name if source_col == name else f"{_quote_identifier(source_col)} AS {name}"
        for name, source_col in mapping.items()
    )
    renamed_df = source_df.selectExpr(*columns)
    if building is not None:
        renamed_df = renamed_df.select(F.lit(building).alias("edificio_id"), "*")
    return nullify_non_finite(renamed_df)


class StoredTelemetry:
    """A telemetry reader that validates its source once, however many date ranges are read."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        building: str | None = None,
        column_map: Mapping[str, str] | None = None,
    ):
        self._building = building
        self._column_map = column_map or {}
        self._schema = build_source_schema(building, column_map)
        self._table = _open_validated_table(spark, location, self._schema)
        self._files = (
            None if self._table else read_parquet(spark, location, self._schema)
        )

    def covering(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return standardized telemetry for at least the UTC days ``start`` through ``end``.

        For tables written by this library, other months' partitions are pruned before file listing.
        """
        source_df = self._files
        if self._table:
            is_monthly = self._table.layout.partition == TELEMETRY_LAYOUT.partition
            can_prune = (
                (start or end) and is_monthly and "time_index" not in self._column_map
            )
            months = self._table.months(start, end) if can_prune else None
            source_df = self._table.read(months).to(self._schema)
        return standardize_telemetry(source_df, self._building, self._column_map)


def scan_telemetry(
    spark: SparkSession,
    location: str,
    building: str | None = None,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all stored telemetry and apply `standardize_telemetry`."""
    return StoredTelemetry(spark, location, building, column_map).covering()


def detect_params_schema(spark: SparkSession, location: str) -> StructType:
    """Return the parameter table's schema, including the optional ``sensor_pattern`` if present."""
    if is_versioned(spark, location):
        schema = VersionedTable(spark, location).layout.schema
    elif (
        len(
            files := get_input_files(
                spark.read.schema(schemas.BUILDING_PARAMS).parquet(location)
            )
        )
        > 1
    ):
        schema = spark.read.parquet(location, mergeSchema=True).schema
    else:
        schema = (
            Folder(spark, unquote(files[0])).parquet_schema() if files else StructType()
        )
    return (
        schemas.BUILDING_PARAMS_WITH_PATTERN
        if schemas.SENSOR_PATTERN_COLUMN in schema.names
        else schemas.BUILDING_PARAMS
    )


def read_building_params(spark: SparkSession, location: str) -> DataFrame:
    """Read the settings of every building, replacing non-finite numbers with null."""
    return nullify_non_finite(
        read_table(spark, location, detect_params_schema(spark, location))
    )


def require_one_row_per_building(params: DataFrame) -> DataFrame:
    """Return ``params``, or raise `InputError` on duplicate buildings that would fan out joins."""
    duplicate = params.groupBy("edificio_id").count().filter("count > 1").first()
    if duplicate:
        raise InputError(
            f"Building {duplicate.edificio_id!r} has more than one row of settings."
        )
    return params


def read_validated_params(spark: SparkSession, location: str) -> DataFrame:
    """Call `read_building_params` and reject duplicate buildings, for jobs that write output."""
    return require_one_row_per_building(read_building_params(spark, location))


def read_month_profiles(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read each profile's monthly weights, or return the defaults if no location is given."""
    if location is not None:
        return nullify_non_finite(read_table(spark, location, schemas.MONTH_PROFILES))
    rows = [
        (profile, month, weight)
        for profile, weights in MONTH_WEIGHTS.items()
        for month, weight in enumerate(weights, start=1)
    ]
    return spark.createDataFrame(rows, schemas.MONTH_PROFILES)

"""Jobs that load the buildings' INI config files and apply them to the parameter table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.defaults import EMISSION_FACTORS
from heatledger.jobs.indicators import publish_portfolio
from heatledger.operators.filters import has_invalid_sensor_pattern
from heatledger.operators.settings import apply_latest_settings
from heatledger.schemas import (
    CONFIG_FILES,
    SENSOR_PATTERN_COLUMN,
    BUILDING_PARAMS_WITH_PATTERN,
    SILO_SETTINGS,
    STRING,
    extend_schema,
)
from heatledger.session import checkpointed
from heatledger.sources.config_files import (
    SETTING_NAMES,
    parse_config_lines,
    resolve_config_settings,
    find_invalid_files,
    scan_config_folder,
    parse_typed_settings,
)
from heatledger.sources.inputs import (
    detect_params_schema,
    read_table,
    require_one_row_per_building,
)
from heatledger.sources.tables import Layout, VersionedTable, overwrite_table

# Operational settings maintained by site staff.
SITE_SETTINGS = ("area_m2", "baseline_kwh_m2", *SILO_SETTINGS, "price_eur_kwh")

_REJECTED_FILES_LAYOUT = Layout(extend_schema(CONFIG_FILES, reason=STRING))


def collect_config_files(
    spark: SparkSession, *, folder: str, target: str, name_pattern: str = "*.cfg"
) -> DataFrame:
    """Ingest the config files under ``folder`` into the table read by the other settings jobs."""
    return overwrite_table(
        scan_config_folder(spark, folder, name_pattern), target, Layout(CONFIG_FILES)
    )


def load_settings(spark: SparkSession, *, configs: str, quarantine: str) -> DataFrame:
    """Parse all config files into one row per file, section and setting.

    Invalid files produce no rows and are written to ``quarantine`` with the rejection reason.
    """
    files = read_table(spark, configs, CONFIG_FILES)
    lines = checkpointed(parse_config_lines(files))
    rejected_df = files.join(find_invalid_files(lines), "config_id")
    VersionedTable(spark, quarantine, _REJECTED_FILES_LAYOUT).overwrite(rejected_df)
    return resolve_config_settings(lines)


def _load_valid_config_files(
    spark: SparkSession, configs: str, quarantine: str, columns: Sequence[str]
) -> DataFrame:
    files = checkpointed(
        parse_typed_settings(read_table(spark, configs, CONFIG_FILES), columns)
    )
    warning = F.when(
        has_invalid_sensor_pattern(),
        "entity_vent is no regular expression; the rest is used",
    )
    flagged_df = files.withColumn("reason", F.coalesce("reason", warning)).filter(
        "reason IS NOT NULL"
    )
    VersionedTable(spark, quarantine, _REJECTED_FILES_LAYOUT).overwrite(flagged_df)
    return files.filter("reason IS NULL")


def update_params(
    spark: SparkSession,
    *,
    configs: str,
    params: str,
    target: str,
    quarantine: str,
    columns: Sequence[str] = SITE_SETTINGS,
) -> DataFrame:
    """Upsert each building's latest valid config file into the parameter table.

    Only ``columns`` are updated, and only where the file sets them; new buildings are inserted. The
    result is written to ``target``, which may equal ``params`` if the library wrote that table.
    Returns each building's outcome and resulting settings.
    """
    schema = detect_params_schema(spark, params)
    stored_df = require_one_row_per_building(read_table(spark, params, schema))
    files = _load_valid_config_files(spark, configs, quarantine, columns)
    updated_df = apply_latest_settings(stored_df, files, columns)
    VersionedTable(spark, target, Layout(schema)).overwrite(updated_df)
    return updated_df.select("edificio_id", "outcome", "config_id", *columns)


def import_params(
    spark: SparkSession, *, configs: str, target: str, quarantine: str
) -> DataFrame:
    """Build a complete parameter table from each building's latest valid config file.

    Use this to bootstrap a portfolio that only has config files. Emission factors take
    their default values, and a file's ``entity_vent`` becomes the building's ``sensor_pattern``.
    Returns the new table.
    """
    columns = [column for column in SETTING_NAMES if column != "edificio_id"]
    table = VersionedTable(spark, target, Layout(BUILDING_PARAMS_WITH_PATTERN))
    files = _load_valid_config_files(spark, configs, quarantine, columns)
    imported_df = apply_latest_settings(
        table.read(partitions=()), files, [*columns, SENSOR_PATTERN_COLUMN]
    )
    table.overwrite(imported_df.fillna(EMISSION_FACTORS))
    return table.read()


def publish_from_settings(
    spark: SparkSession,
    *,
    configs: str,
    telemetry: str,
    params_target: str,
    building_target: str,
    dwelling_target: str,
    exports: str,
    quarantine: str,
    as_of: date,
    start: date | None = None,
    end: date | None = None,
    profiles: str | None = None,
) -> DataFrame:
    """Publish all four indicators directly from each building's latest valid config file.

    Runs `import_params` into ``params_target``, followed by `publish_portfolio`. Buildings
    without a valid file keep all their stored rows, and those with an invalid ``entity_vent``
    keep their KPI_06 rows. Returns both kinds of files from ``quarantine``, with the reason.
    """
    import_params(spark, configs=configs, target=params_target, quarantine=quarantine)
    publish_portfolio(
        spark,
        telemetry=telemetry,
        params=params_target,
        building_target=building_target,
        dwelling_target=dwelling_target,
        exports=exports,
        as_of=as_of,
        start=start,
        end=end,
        profiles=profiles,
    )
    return VersionedTable(spark, quarantine).read().drop("body")

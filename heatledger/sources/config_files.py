"""Parse building settings from the INI files maintained by site staff.

Files are exploded into lines and parsed with window functions partitioned by file, so any number
of files is read in one shuffle and a malformed file does not affect the others.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.schemas import BUILDING_PARAMS, SENSOR_PATTERN_COLUMN

# Maps each parameter table column to its INI section and lowercased setting name.
SETTING_NAMES = {
    "edificio_id": ("DEFAULT", "edificio"),
    "meter_entity": ("entities", "ent_prod_energia"),
    "biomass_col": ("entities", "ent_termica_primario_1"),
    "gas_col": ("entities", "ent_termica_primario_2"),
    "area_m2": ("edificio", "superficie"),
    "baseline_kwh_m2": ("edificio", "coeficiente_consumo"),
    "refill_date": ("kpi_03", "fecha_recarga"),
    "silo_capacity_kg": ("kpi_03", "capacidad_silo"),
    "fuel_kwh_per_kg": ("kpi_03", "poder_calorifico_astilla"),
    "temp_min_summer": ("kpi_06", "temperatura_limite_inferior_verano"),
    "temp_max_summer": ("kpi_06", "temperatura_limite_superior_verano"),
    "temp_min_winter": ("kpi_06", "temperatura_limite_inferior_invierno"),
    "temp_max_winter": ("kpi_06", "temperatura_limite_superior_invierno"),
    "rh_min_summer": ("kpi_06", "humedad_relativa_limite_inferior_verano"),
    "rh_max_summer": ("kpi_06", "humedad_relativa_limite_superior_verano"),
    "rh_min_winter": ("kpi_06", "humedad_relativa_limite_inferior_invierno"),
    "rh_max_winter": ("kpi_06", "humedad_relativa_limite_superior_invierno"),
    "co2_max": ("kpi_06", "nivel_co2_limite_superior"),
    "summer_after_doy": ("kpi_06", "doy_verano"),
    "winter_from_doy": ("kpi_06", "doy_invierno"),
    "price_eur_kwh": ("kpi_19", "coste_energia"),
}
_SENSOR_PATTERN_SETTING = ("kpi_06", "entity_vent")

# Validation regex for each column type. Decimal commas and signs are rejected.
_VALUE_PATTERNS = {
    "double": "[0-9]+([.][0-9]+)?",
    "int": "[0-9]+",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": "(?s).+",
}

_TRIM_CHARS_SQL = r"' \t'"


def scan_config_folder(
    spark: SparkSession, folder: str, name_pattern: str = "*.cfg"
) -> DataFrame:
    """Read the config files under a folder as rows of ``config_id``, ``saved_at`` and ``body``."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=name_pattern, recursiveFileLookup=True)
    return files.selectExpr(
        "xxhash64(path) AS config_id",
        "modificationTime AS saved_at",
        "make_valid_utf8(string(content)) AS body",
    )


def _lower_sql(expr: str) -> str:
    # ASCII fast path: the first lower() call in a JVM spends seconds loading Unicode tables.
    ascii_lower = f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(octet_length({expr}) = length({expr}), {ascii_lower}, lower({expr}))"


def parse_config_lines(files: DataFrame) -> DataFrame:
    """Parse each file into one row per section header (with a null ``setting``) and per setting.

    Blank lines and those starting with '#' or ';' are skipped. A setting is split at its first '='
    or ':'. Every row of an invalid file has the file's first parse error in ``fault``.
    """
    is_header = "length(line) > 2 AND startswith(line, '[') AND endswith(line, ']')"
    file_window = "PARTITION BY config_id"
    error_expr = f"""
        CASE WHEN setting IS NOT NULL AND setting_value IS NULL THEN 'no delimiter'
             WHEN setting = '' THEN 'no name'
             WHEN section IS NULL THEN 'setting before any section'
             WHEN row_number() OVER ({file_window}, section, setting ORDER BY line_no) > 1
             THEN if(setting IS NULL, 'repeated section', 'repeated setting') END"""
    return (
        files.selectExpr(
            "config_id", r"posexplode(split(body, '\r?\n')) AS (place, line)"
        )
        .selectExpr(
            "config_id",
            "place + 1 AS line_no",
            f"btrim(line, {_TRIM_CHARS_SQL}) AS line",
        )
        .filter("left(line, 1) NOT IN ('', '#', ';')")
        .selectExpr(
            "config_id",
            "line_no",
            f"if({is_header}, substring(line, 2, length(line) - 2), NULL) AS header",
            f"if({is_header}, NULL, split(line, '[=:]', 2)) AS parts",
        )
        .selectExpr(
            "config_id",
            "line_no",
            f"last(header, true) OVER ({file_window} ORDER BY line_no) AS section",
            f"{_lower_sql(f'btrim(parts[0], {_TRIM_CHARS_SQL})')} AS setting",
            f"btrim(get(parts, 1), {_TRIM_CHARS_SQL}) AS setting_value",
        )
        .selectExpr("*", f"concat('line ', line_no, ': ', {error_expr}) AS own_fault")
        .selectExpr(
            "config_id",
            "section",
            "setting",
            "setting_value",
            f"min_by(own_fault, nvl2(own_fault, line_no, NULL)) OVER ({file_window}) AS fault",
        )
    )


def find_invalid_files(lines: DataFrame) -> DataFrame:
    """Return the ``config_id`` and failure ``reason`` of every invalid file."""
    return (
        lines.filter("fault IS NOT NULL")
        .selectExpr("config_id", "fault AS reason")
        .distinct()
    )


def resolve_config_settings(lines: DataFrame) -> DataFrame:
    """Return the settings of valid files, with fallbacks from DEFAULT flagged as ``inherited``."""
    valid = lines.filter("fault IS NULL").drop("fault")
    explicit = valid.filter("setting IS NOT NULL")
    headers = valid.filter("setting IS NULL AND section != 'DEFAULT'")
    defaults = explicit.filter("section = 'DEFAULT'").drop("section")
    inherited = headers.select("config_id", "section").join(defaults, "config_id")
    return (
        explicit.selectExpr("*", "false AS inherited")
        .unionByName(inherited.selectExpr("*", "true AS inherited"))
        .groupBy("config_id", "section", "setting")
        .agg(
            *named_exprs(
                setting_value="min_by(setting_value, inherited)",
                inherited="min(inherited)",
            )
        )
    )


def _setting_and_default_sql(section: str, setting: str) -> list[str]:
    return [
        f"max(setting_value) FILTER (WHERE section = '{name}' AND setting = '{setting}')"
        for name in (section, "DEFAULT")
    ]


def parse_typed_settings(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``edificio_id`` and the given parameter columns to each file, with null where absent.

    ``reason`` says why a file is rejected: it fails to parse, has no building id, or has a
    malformed value for one of these settings. It is null for a usable file. The file's
    ``sensor_pattern`` is passed through without validation and does not affect ``reason``.
    """
    raw_exprs = {
        SENSOR_PATTERN_COLUMN: f"coalesce({', '.join(_setting_and_default_sql(*_SENSOR_PATTERN_SETTING))})"
    }
    typed_exprs, error_exprs = [], []
    for column in ("edificio_id", *columns):
        section, setting = SETTING_NAMES[column]
        explicit, default = _setting_and_default_sql(section, setting)
        dtype = BUILDING_PARAMS[column].dataType.simpleString()
        raw_col = f"{column}_text"
        raw_exprs[raw_col] = (
            f"coalesce({explicit}, if(bool_or(section = '{section}'), {default}, NULL))"
        )
        is_valid = rf"{raw_col} RLIKE r'\A{_VALUE_PATTERNS[dtype]}\z'"
        typed_exprs.append(
            f"if({is_valid}, try_cast({raw_col} AS {dtype}), NULL) AS {column}"
        )
        error_exprs.append(
            f"if({raw_col} IS NOT NULL AND {column} IS NULL, 'bad {setting}', NULL)"
        )
    reasons = ["fault", "if(edificio_id IS NULL, 'no building', NULL)", *error_exprs]
    raw_settings = (
        parse_config_lines(files)
        .groupBy("config_id")
        .agg(*named_exprs(fault="max(fault)", **raw_exprs))
    )
    return (
        files.join(raw_settings, "config_id", "left")
        .selectExpr("*", *typed_exprs)
        .withColumn("reason", F.expr(f"coalesce({', '.join(reasons)})"))
        .drop("fault", *(raw_exprs.keys() - {SENSOR_PATTERN_COLUMN}))
    )

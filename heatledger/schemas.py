"""Column names and schemas for the library's input and output tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Telemetry columns, keyed by the aliases used in derived column names.
BIOMASS = "termica_primario_1"
GAS = "termica_primario_2"
COUNTERS = {"biomass": BIOMASS, "gas": GAS}
GAUGES = {"temp": "temperatura_ambiente", "rh": "humedad_relativa", "co2": "nivel_co2"}
MEASURES = (*COUNTERS.values(), *GAUGES.values())

# Composite keys. Entity IDs and dwelling codes are unique only within a building.
DEVICE_KEY = ("edificio_id", "entity_id")
DWELLING_KEY = ("edificio_id", "v")
BUILDING_KPI_KEY = ("edificio_id", "kpi_id")

# KPI IDs, as stored in the output tables.
SILO_AUTONOMY = "KPI_03"
DISCOMFORT_HOURS = "KPI_06"
ENERGY_SAVINGS = "KPI_19"
CO2_REDUCTION = "KPI_20"
INDICATORS = (SILO_AUTONOMY, DISCOMFORT_HOURS, ENERGY_SAVINGS, CO2_REDUCTION)
MONTHLY_INDICATORS = (ENERGY_SAVINGS, CO2_REDUCTION)
BUILDING_INDICATORS = (SILO_AUTONOMY, *MONTHLY_INDICATORS)

SILO_SETTINGS = ("refill_date", "silo_capacity_kg", "fuel_kwh_per_kg")
COMFORT_LIMITS = (
    "temp_min_summer",
    "temp_max_summer",
    "temp_min_winter",
    "temp_max_winter",
    "rh_min_summer",
    "rh_max_summer",
    "rh_min_winter",
    "rh_max_winter",
    "co2_max",
)
SEASON_LIMITS = ("summer_after_doy", "winter_from_doy")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


TELEMETRY = build_schema(
    edificio_id=STRING,
    entity_id=STRING,
    time_index=TIMESTAMP,
    **dict.fromkeys(MEASURES, DOUBLE),
    received_at=TIMESTAMP,
)

BUILDING_PARAMS = build_schema(
    edificio_id=STRING,
    meter_entity=STRING,
    biomass_col=STRING,
    gas_col=STRING,
    area_m2=DOUBLE,
    baseline_kwh_m2=DOUBLE,
    refill_date=DATE,
    silo_capacity_kg=DOUBLE,
    fuel_kwh_per_kg=DOUBLE,
    **dict.fromkeys(COMFORT_LIMITS, DOUBLE),
    **dict.fromkeys(SEASON_LIMITS, INT),
    price_eur_kwh=DOUBLE,
    gas_scale=DOUBLE,
    gas_kg_per_kwh=DOUBLE,
    baseline_kg_per_kwh=DOUBLE,
)

# Optional per-building regex for matching room sensors with non-standard IDs.
SENSOR_PATTERN_COLUMN = "sensor_pattern"
BUILDING_PARAMS_WITH_PATTERN = extend_schema(BUILDING_PARAMS, sensor_pattern=STRING)

OUTDOOR_TEMPERATURE = build_schema(edificio_id=STRING, day=DATE, temp_c=DOUBLE)

MONTH_PROFILES = build_schema(profile=STRING, month=INT, weight=DOUBLE)

GATEWAY_MESSAGES = build_schema(
    message_id=LONG, edificio_id=STRING, received_at=TIMESTAMP, payload=STRING
)

CONFIG_FILES = build_schema(config_id=LONG, saved_at=TIMESTAMP, body=STRING)

SILO_REFILLS = build_schema(
    refill_id=LONG, edificio_id=STRING, refill_date=DATE, entered_at=TIMESTAMP
)

RUN_REQUESTS = build_schema(
    request_id=LONG, edificio_id=STRING, kpi_id=STRING, as_of=DATE
)

KPI_EDI = build_schema(
    edificio_id=STRING,
    kpi_id=STRING,
    fecha=STRING,
    v_01=FLOAT,
    v_02=FLOAT,
    v_03=FLOAT,
    time=TIMESTAMP,
)

KPI_VIV = build_schema(
    edificio_id=STRING, kpi_id=STRING, v=STRING, fecha=STRING, v_01=LONG, time=TIMESTAMP
)

DAILY_EXTREMES = build_schema(
    edificio_id=STRING,
    day=DATE,
    biomass_min=DOUBLE,
    biomass_max=DOUBLE,
    gas_min=DOUBLE,
    gas_max=DOUBLE,
)

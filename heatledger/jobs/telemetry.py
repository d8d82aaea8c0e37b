"""Batch jobs that ingest, merge, validate and aggregate telemetry."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger import schemas
from heatledger.functions.columns import named_exprs
from heatledger.operators.counters import (
    daily_extremes,
    merged_extremes,
    use_from_extremes,
)
from heatledger.operators.filters import filter_half_open
from heatledger.operators.validation import (
    PLAUSIBLE_RANGES,
    validate_readings,
    validation_report,
)
from heatledger.schemas import (
    DEVICE_KEY,
    INT,
    LONG,
    MEASURES,
    STRING,
    TELEMETRY,
    extend_schema,
)
from heatledger.session import checkpointed, run_concurrently, estimate_source_bytes
from heatledger.sources.files import Folder
from heatledger.sources.gateway import parse_gateway_messages
from heatledger.sources.inputs import (
    TELEMETRY_LAYOUT,
    read_validated_params,
    read_table,
    scan_telemetry,
)
from heatledger.sources.tables import (
    Layout,
    VersionedTable,
    conform_to_schema,
    range_partition,
    overwrite_table,
)

MERGED_LAYOUT = Layout.by_month(extend_schema(TELEMETRY, message_id=LONG), "time_index")

_READING_KEY = (*DEVICE_KEY, "time_index")

_REJECTED_READINGS_LAYOUT = Layout.by_month(
    extend_schema(TELEMETRY, verdict=STRING), "time_index"
)
_REJECTED_MESSAGES_LAYOUT = Layout(
    extend_schema(schemas.GATEWAY_MESSAGES, status=STRING)
)
_DAILY_COUNTERS_LAYOUT = Layout.by_month(
    extend_schema(schemas.DAILY_EXTREMES, n_rows=LONG, first_load=INT, last_load=INT),
    "day",
)


def parse_and_quarantine_messages(
    messages: DataFrame, settings: DataFrame, quarantine: str
) -> DataFrame:
    """Parse messages once, upsert rejected ones into quarantine and remove accepted ones from it."""
    parsed = checkpointed(parse_gateway_messages(messages, settings))
    quarantine_table = VersionedTable(
        messages.sparkSession, quarantine, _REJECTED_MESSAGES_LAYOUT
    )
    quarantine_table.replace(
        parsed.filter("status != 'ok'"), keys=parsed.select("message_id")
    )
    return parsed


def _read_and_parse_messages(
    spark: SparkSession, messages: str, params: str, quarantine: str
) -> DataFrame:
    raw_messages = read_table(spark, messages, schemas.GATEWAY_MESSAGES)
    return parse_and_quarantine_messages(
        raw_messages, read_validated_params(spark, params), quarantine
    )


def write_to_landing(valid_messages: DataFrame, landing: str) -> None:
    """Write valid messages to the streaming landing directory, idempotently per message set."""
    message_count, id_checksum = valid_messages.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("message_id")))
    ).first()
    landing_dir = Folder(valid_messages.sparkSession, landing)
    landing_dir.deliver(
        f"messages-{message_count}-{id_checksum}",
        conform_to_schema(valid_messages, TELEMETRY),
    )


def ingest_messages(
    spark: SparkSession,
    *,
    messages: str,
    params: str,
    target: str,
    quarantine: str,
    landing: str | None = None,
) -> DataFrame:
    """Parse raw gateway messages into a telemetry table and quarantine the invalid ones.

    Overwrites ``target`` with the parsed readings; use `merge_messages` to upsert instead. If
    ``landing`` is set, the readings are also written there for streaming consumers. Returns every
    message's status and reading.
    """
    parsed = _read_and_parse_messages(spark, messages, params, quarantine)
    valid_messages = parsed.filter("status = 'ok'")
    VersionedTable(spark, target, TELEMETRY_LAYOUT).overwrite(valid_messages)
    if landing:
        write_to_landing(valid_messages, landing)
    return parsed.drop("received_at", "payload")


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    # Structs compare field by field with nulls lowest, so max() selects the highest-precedence row.
    precedence = ", ".join(("received_at", "message_id", *MEASURES))
    latest = readings.groupBy(*_READING_KEY).agg(
        *named_exprs(row=f"max(struct({precedence}))")
    )
    return latest.select(*_READING_KEY, "row.*")


def merge_readings(table: VersionedTable, *readings: DataFrame) -> None:
    """Upsert readings into a `MERGED_LAYOUT` table. See `merge_messages` for precedence rules."""
    incoming = reduce(
        DataFrame.union, (conform_to_schema(df, table.layout.schema) for df in readings)
    )
    if table.version:
        table.merge(
            _deduplicate_readings(incoming), _READING_KEY, _deduplicate_readings
        )
    else:
        partitioned = range_partition(
            incoming, estimate_source_bytes(incoming), "time_index", *DEVICE_KEY
        )
        table.append(_deduplicate_readings(partitioned), in_order=True)


def merge_messages(
    spark: SparkSession,
    *,
    messages: str,
    params: str,
    target: str,
    quarantine: str,
    start_from: str | None = None,
) -> DataFrame:
    """Upsert gateway messages into a telemetry table keyed by device and timestamp.

    The most recently received row is kept in full. Ties prefer a message over a stored row, then
    the higher message ID, then the higher measures, so merges are idempotent and order-independent.
    Only the affected month partitions are rewritten. A new table is seeded with the telemetry at
    ``start_from``. Returns the full table.
    """
    table = VersionedTable(spark, target, MERGED_LAYOUT)
    history = (
        [scan_telemetry(spark, start_from)] if start_from and not table.version else []
    )
    parsed = _read_and_parse_messages(spark, messages, params, quarantine)
    merge_readings(table, parsed.filter("status = 'ok'"), *history)
    return table.read()


def split_telemetry(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    quarantine: str,
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Split stored telemetry into a table of valid rows and a quarantine with rejection reasons.

    ``ranges`` overrides the plausible range of any measure. Returns row and device counts per
    building, month and verdict, computed from the two output tables.
    """
    raw_readings = read_table(spark, telemetry, TELEMETRY)
    valid_ranges = {**PLAUSIBLE_RANGES, **(ranges or {})}
    validated = validate_readings(
        raw_readings, read_validated_params(spark, params), valid_ranges
    )
    valid_readings, rejected_readings = run_concurrently(
        spark,
        lambda: overwrite_table(
            validated.filter("verdict = 'ok'"), target, TELEMETRY_LAYOUT
        ),
        lambda: overwrite_table(
            validated.filter("verdict != 'ok'"), quarantine, _REJECTED_READINGS_LAYOUT
        ),
    )
    return validation_report(
        rejected_readings.unionByName(valid_readings.withColumn("verdict", F.lit("ok")))
    )


def _merge_daily_extremes(days: DataFrame) -> DataFrame:
    return days.groupBy("edificio_id", "day").agg(
        *merged_extremes(),
        *named_exprs(
            n_rows="sum(n_rows)",
            first_load="min(first_load)",
            last_load="max(last_load)",
        ),
    )


def apply_counter_load(
    readings: DataFrame, settings: DataFrame, target: str, load: int
) -> DataFrame:
    """Merge a load of readings into the daily heat consumption table, at most once per load number.

    The table stores each day's min and max rather than their difference, so late readings can be
    merged without rereading earlier ones. Returns daily consumption for the full updated table.
    """
    table = VersionedTable(readings.sparkSession, target, _DAILY_COUNTERS_LAYOUT)
    load_columns = dict.fromkeys(("first_load", "last_load"), F.lit(load))
    extremes = daily_extremes(readings, settings).withColumns(load_columns)
    table.merge(
        extremes,
        ["edificio_id", "day"],
        _merge_daily_extremes,
        mark=(f"load {load}", 0),
    )
    return use_from_extremes(table.read()).select(
        "edificio_id",
        "day",
        "biomass_kwh",
        "gas_kwh",
        "n_rows",
        "first_load",
        "last_load",
    )


def update_daily_counters(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    target: str,
    load: int,
    received_since: datetime | None = None,
    received_before: datetime | None = None,
) -> DataFrame:
    """Incrementally update daily heat consumption from one load of new and late readings.

    The load is the telemetry received in ``[received_since, received_before)``, unbounded by
    default. Load numbers already applied are skipped. Returns daily consumption for the full table.
    """
    readings = scan_telemetry(spark, telemetry)
    incoming = filter_half_open(
        readings, received_since, received_before, "received_at"
    )
    return apply_counter_load(
        incoming, read_validated_params(spark, params), target, load
    )

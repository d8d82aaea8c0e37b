"""Streams over all devices: the telemetry archive and the device registry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.periods import micros, utc_month
from heatledger.schemas import (
    DATE,
    DEVICE_KEY,
    DOUBLE,
    LONG,
    MEASURES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from heatledger.session import estimated_bytes, fits_broadcast
from heatledger.sources.tables import (
    Layout,
    BatchMarker,
    VersionedTable,
    range_partition,
)
from heatledger.streaming.feed import ParquetStreamSource

_DEVICE_COLUMNS = dict.fromkeys(DEVICE_KEY, STRING)
_MEASURE_COLUMNS = dict.fromkeys(MEASURES, DOUBLE)

_ARCHIVE_LAYOUT = Layout(
    build_schema(
        **_DEVICE_COLUMNS, time_index=TIMESTAMP, **_MEASURE_COLUMNS, month_start=DATE
    ),
    partition="trunc(month_start, 'month')",
    sorted_by="time_index",
)
_REGISTRY_LAYOUT = Layout(
    build_schema(
        **_DEVICE_COLUMNS,
        first_time=TIMESTAMP,
        last_time=TIMESTAMP,
        n_rows=LONG,
        **_MEASURE_COLUMNS,
        last_received=TIMESTAMP,
    )
)


def archive_telemetry(
    spark: SparkSession, *, telemetry: str, output: str, every: str | None = None
) -> DataFrame:
    """Deduplicate incoming readings and archive them by month in ``<output>/archive``.

    Readings are duplicates if they match on everything but arrival time. Duplicates can arrive at
    any time, so each batch is checked against the archived months rather than expiring state.
    Returns the archive.
    """
    archive = VersionedTable(spark, f"{output}/archive", _ARCHIVE_LAYOUT)

    def append_new_readings(batch_df: DataFrame, mark: BatchMarker) -> None:
        existing_df = archive.read(archive.stored_partitions_of(batch_df))
        key_hashes = batch_df.select(
            F.xxhash64(*DEVICE_KEY, "time_index").alias("hash")
        )
        size_bytes = estimated_bytes(batch_df)
        if fits_broadcast(key_hashes):
            # For a small batch, shuffle only the candidate duplicates instead of whole months.
            is_candidate_duplicate = F.xxhash64(*DEVICE_KEY, "time_index") == F.col(
                "hash"
            )
            existing_df = existing_df.join(
                F.broadcast(key_hashes), is_candidate_duplicate, "left_semi"
            )
        else:
            size_bytes += estimated_bytes(existing_df)
        archived_df = existing_df.withColumn("archived", F.lit(True))
        combined_df = batch_df.withColumn("archived", F.lit(False)).unionByName(
            archived_df
        )
        new_readings = (
            range_partition(combined_df, size_bytes, "time_index", *DEVICE_KEY)
            .groupBy(*_ARCHIVE_LAYOUT.schema.names)
            .agg(*named_exprs(archived="bool_or(archived)"))
            .filter("NOT archived")
        )
        archive.append(new_readings, mark, in_order=True)

    def prepare_readings(readings: DataFrame) -> DataFrame:
        return readings.drop("received_at").withColumn(
            "month_start", utc_month("time_index")
        )

    ParquetStreamSource(spark, telemetry).run(
        "archive", append_new_readings, output, every, prepare_readings
    )
    return archive.read()


def with_device_status(registry_df: DataFrame, silent_hours: float = 24) -> DataFrame:
    """Flag devices as ``silent`` if they have no reading in the last ``silent_hours``.

    The window ends at the latest arrival across all devices. Other devices' readings can therefore
    change the flag, so it is computed at read time rather than stored.
    """
    latest_arrival = registry_df.selectExpr("unix_micros(max(last_received))").scalar()
    is_silent = latest_arrival - F.unix_micros("last_time") > micros(
        timedelta(hours=silent_hours)
    )
    return registry_df.withColumn("silent", is_silent).drop("last_received")


def track_devices(
    spark: SparkSession,
    *,
    telemetry: str,
    output: str,
    silent_hours: float = 24,
    every: str | None = None,
) -> DataFrame:
    """Maintain a registry of all devices and their last known values in ``<output>/devices``.

    Each measure keeps its latest non-null value, ordered by event time, arrival time, then value,
    so late data never overwrites newer data. Returns the registry after `with_device_status`.
    """
    registry = VersionedTable(spark, f"{output}/devices", _REGISTRY_LAYOUT)
    latest_value_exprs = {
        name: f"max(nvl2({name}, struct(time_index, received_at, {name}), NULL)).{name}"
        for name in MEASURES
    }
    agg_exprs = named_exprs(
        first_time="min(time_index)",
        last_time="max(time_index)",
        n_rows="count(*)",
        **latest_value_exprs,
        last_received="max(received_at)",
    )
    ParquetStreamSource(spark, telemetry).run(
        "devices",
        lambda batch_df, _: registry.upsert(batch_df, DEVICE_KEY),
        output,
        every,
        prepare=lambda readings: readings.groupBy(*DEVICE_KEY).agg(*agg_exprs),
    )
    return with_device_status(registry.read(), silent_hours)

"""Ingestion of gateway messages, telemetry batches and config files."""

import itertools
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heatledger.jobs import settings, telemetry
from heatledger.operators.filters import filter_half_open
from heatledger.plans.folder import DataFolder
from heatledger.schemas import SENSOR_PATTERN_COLUMN

LOAD_CUTOFFS = (datetime(2022, 3, 15, 12), datetime(2022, 8, 15, 12))


def ingest_gateway_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway messages, and return each message's status and typed reading."""
    data = DataFolder(spark, data_dir)
    return telemetry.ingest_messages(
        spark,
        **data.locations("messages", "params"),
        **data.outputs("target", "quarantine"),
    )


def merge_gateway_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the gateway messages into a copy of the telemetry, and return the merged table."""
    data = DataFolder(spark, data_dir)
    return telemetry.merge_messages(
        spark,
        **data.locations("messages", "params"),
        **data.outputs("target", "quarantine"),
        start_from=data.location("etbuilding"),
    )


def incremental_daily_counters(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Build the daily heat use table incrementally, in batches split at UTC arrival ``cutoffs``."""
    data = DataFolder(spark, data_dir)
    bounds = itertools.pairwise([None, *sorted(cutoffs), None])
    for load_no, (start, end) in enumerate(bounds, start=1):
        batch_df = filter_half_open(data.readings, start, end, "received_at")
        daily_df = telemetry.apply_counter_load(
            batch_df, data.params, data.output("daily_use"), load_no
        )
    return daily_df


def read_config_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings from every valid INI file, including inherited defaults."""
    data = DataFolder(spark, data_dir)
    return settings.load_settings(
        spark, **data.locations("configs"), **data.outputs("quarantine")
    )


def upsert_building_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each building's latest valid config into a copy of the parameter table."""
    data = DataFolder(spark, data_dir)
    return settings.update_params(
        spark,
        **data.locations("configs", "params"),
        **data.outputs("target", "quarantine"),
    )


def import_building_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a parameter table from the config files alone, and return its standard columns."""
    data = DataFolder(spark, data_dir)
    params_df = settings.import_params(
        spark, **data.locations("configs"), **data.outputs("target", "quarantine")
    )
    return params_df.drop(SENSOR_PATTERN_COLUMN)

"""Spark session utilities for configuration, checkpointing and size estimation."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_UNKNOWN_SIZE = 2**63 - 1

# Readings expand to about 30x their on-disk size in memory when grouped and sorted.
_STORED_BYTES_PER_TASK = 8 << 20

RECOMMENDED_SETTINGS = {
    # Results are independent of this setting; UTC only aligns displayed times with KPI periods.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint every micro-batch to truncate lineage; without cleanup the directory fills.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing a Python call site for every column expression makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "heatledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or existing_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="heatledger-")
    if not existing_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs, avoiding ambiguous columns in joins with upstream DataFrames.
    return df.toDF(*df.columns).checkpoint()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` without triggering a job.

    Only the plan's leaf nodes are counted, so joins do not inflate the estimate. Sources of unknown
    size, such as databases and checkpoints, are excluded.
    """
    sizes = (
        int(leaf.stats().sizeInBytes())
        for leaf in _get_plan_leaves(df)
        if leaf.nodeName() != "LogicalRDD"
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def get_max_checkpoint_partitions(df: DataFrame) -> int:
    """Return the maximum partition count of the checkpoints ``df`` reads, or 0 if there are none.

    Does not trigger a job.
    """
    checkpoints = (
        leaf for leaf in _get_plan_leaves(df) if leaf.nodeName() == "LogicalRDD"
    )
    return max((leaf.rdd().getNumPartitions() for leaf in checkpoints), default=0)


def estimate_sort_tasks(spark: SparkSession, stored_bytes: int) -> int | None:
    """Estimate the task count to sort ``stored_bytes`` of input, or return None for small inputs.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and never adds tasks, so
    the data per task would otherwise keep growing with the input.
    """
    num_tasks = stored_bytes // _STORED_BYTES_PER_TASK + 1
    parallelism = spark.sparkContext.defaultParallelism
    return math.ceil(num_tasks / parallelism) * parallelism if num_tasks > 2 else None


def measured_bytes(df: DataFrame) -> int:
    """Scan ``df`` and return the total size in bytes of its rows cast to strings.

    Useful after joins, where the optimizer greatly overestimates the size.
    """
    (size,) = df.selectExpr("coalesce(sum(octet_length(string(struct(*)))), 0)").first()
    return size


def fits_broadcast(
    df: DataFrame, size_fn: Callable[[DataFrame], int] = estimated_bytes
) -> bool:
    """Whether the size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_fn(df) <= threshold


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent actions in a thread pool to improve core utilization.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

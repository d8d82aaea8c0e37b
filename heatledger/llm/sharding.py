"""Pack documents into shards using best-fit decreasing, co-locating identical texts.

Groups of identical texts are hash-partitioned into partitions of bounded size (*lanes*), and each
partition is bin-packed by one task. This leaves at most one underfilled bin per partition. For a
fixed number of shards, groups are first packed into small bins, which are then packed into shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.best_fit import best_fit_decreasing, pack_into_bins
from heatledger.llm.running import with_exclusive_prefix_sums
from heatledger.session import checkpointed

# With a fixed shard count, build each shard from many small bins to keep shard sizes balanced.
_BINS_PER_SHARD = 256


def plan_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both contiguous and zero-based.

    A row's ``size`` is the UTF-8 length of its text plus one byte for a separator. Pass either
    ``capacity`` in bytes, to pack tightly into shards of that size, or ``n_shards``, to get that
    many shards of nearly equal size; with fewer groups than shards, the trailing shards are empty.
    Identical texts always share a shard, with null treated as empty, and an oversized group gets a
    dedicated shard. Duplicate rows each get their own slot.

    The result also includes ``doc_id``, ``row_key`` and the ``text_crc32`` checksum, but no text.
    With ``n_shards``, a final packing step of at most 768 bins per shard runs on the driver, so
    use ``capacity`` for thousands of shards.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    if lane_groups < 10:
        raise ValueError("A lane must hold at least ten groups.")
    text = rows.text_or_empty()
    doc_metadata = checkpointed(
        docs.select(
            rows.row_key(),
            "doc_id",
            rows.text_digest(),
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
    )
    n_rows, total_bytes = doc_metadata.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    bin_bytes = capacity or math.ceil(total_bytes / (n_shards * _BINS_PER_SHARD))
    groups = doc_metadata.groupBy("digest").agg(F.sum("size").alias("size"))
    assigned = doc_metadata.join(
        _assign_shards(groups, n_rows, bin_bytes, n_shards, lane_groups), "digest"
    )
    slots = with_exclusive_prefix_sums(
        assigned, ["shard"], ["digest", "doc_id", "row_key"], slot=F.lit(1)
    )
    return slots.drop("digest").withColumn("shard", F.col("shard").cast("int"))


def _assign_shards(
    items: DataFrame,
    max_items: int,
    bin_bytes: int,
    n_shards: int | None,
    items_per_partition: int,
) -> DataFrame:
    """Assign a ``shard`` to each of at most ``max_items`` (``digest``, ``size``) items."""
    n_partitions = max_items // items_per_partition + 1
    packed = checkpointed(
        items.groupBy(F.pmod(F.xxhash64("digest"), F.lit(n_partitions))).applyInArrow(
            lambda partition: _pack_partition(partition, bin_bytes),
            "digest binary, size bigint, bin binary",
        )
    )
    bins = packed.groupBy(F.col("bin").alias("digest")).agg(F.sum("size").alias("size"))
    if n_shards is None:
        shards = with_exclusive_prefix_sums(bins, [], ["digest"], shard=F.lit(1))
    elif n_partitions > n_shards * _BINS_PER_SHARD:
        shards = _assign_shards(
            bins, bins.count(), bin_bytes, n_shards, items_per_partition
        )
    else:
        # All but one bin per partition are over half full, so this collects at most
        # 3 * _BINS_PER_SHARD bins per shard.
        bins_table = bins.toArrow().sort_by("digest")
        shard_ids = pa.array(
            pack_into_bins(bins_table["size"].to_pylist(), n_shards), pa.int64()
        )
        shards = bins.sparkSession.createDataFrame(
            bins_table.append_column("shard", shard_ids)
        )
    return packed.join(shards.selectExpr("digest AS bin", "shard"), "bin").select(
        "digest", "shard"
    )


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Assign each item a ``bin``, identified by the smallest digest in that bin."""
    items = items.sort_by("digest")
    bin_ids = best_fit_decreasing(items["size"].to_pylist(), capacity)
    _, first_idx = np.unique(bin_ids, return_index=True)
    return items.append_column("bin", items["digest"].take(first_idx[bin_ids]))


def shard_documents(
    docs: DataFrame, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Return ``docs`` with the ``shard`` and ``slot`` assigned by `plan_shards`."""
    plan = plan_shards(docs, capacity, n_shards)
    return rows.fetch_rows(plan.select("row_key", "shard", "slot"), docs)


def write_shards(sharded_docs: DataFrame, output_path: str) -> None:
    """Write the result of `shard_documents` to a new path as Parquet, partitioned by shard.

    A large shard is written by multiple tasks; reading its files in name order gives slot order.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_path)

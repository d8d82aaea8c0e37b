"""Blocked similarity comparison for finding connected components in groups of any size.

Each group is split into blocks of bounded size. A *tile* is one or two blocks that a task compares
in memory. It emits at most one edge per member rather than every similar pair.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm.components import connected_components, find_component_roots
from heatledger.session import checkpointed

# Maps the contents of a tile's members to a square adjacency matrix marking the similar pairs.
Comparison = Callable[[pa.Array], np.ndarray]

_BLOCK_BYTES = 1 << 20

# Tiling may replicate a member once per block in its group. Groups above this limit are oversized.
_MAX_BLOCKS = 8

# Try another centre as long as the previous one matched this fraction of the remaining members.
_MIN_GATHERED = 1 / 32


def find_spanning_edges(
    members: DataFrame,
    compare: Comparison,
    block_rows: int,
    link_oversized: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning each component of a group's similarity graph.

    ``members`` has ``group``, ``node``, the ``content`` to compare, and a ``centrality`` that is
    highest for the member most likely to match the others. It is scanned several times.

    The first pass compares each block with itself and with its group's centre, which resolves one
    near-duplicate cluster of any size. Each additional large cluster takes one more pass. Only
    the unmatched members, those still not connected to the centre, are then compared with the
    other blocks. If ``link_oversized`` is given, it handles oversized groups instead: it receives
    their members, with a ``centre`` column, and returns their edges.
    """
    groups = checkpointed(
        members.groupBy("group").agg(*_block_count_and_centre(block_rows))
    )
    is_oversized = (F.col("n_blocks") > _MAX_BLOCKS) & F.lit(link_oversized is not None)
    is_split = (F.col("n_blocks") > 1) & ~is_oversized
    split_block_count = F.when(is_split, F.col("n_blocks"))
    has_oversized, max_block_count = groups.agg(
        F.max(is_oversized), F.max(split_block_count)
    ).first()

    group_edges = _link_within_blocks(
        members.join(groups.filter(~is_oversized), "group"), compare
    )
    if max_block_count:
        group_edges = checkpointed(group_edges)
        split_members = _flag_unmatched_members(
            members.join(groups.filter(is_split), "group"), group_edges
        )
        if max_block_count > _MAX_BLOCKS and (
            extra_edges := _link_to_additional_centres(
                split_members, compare, block_rows
            )
        ):
            group_edges = reduce(DataFrame.union, extra_edges, group_edges)
            split_members = _flag_unreachable_members(split_members, group_edges)
        group_edges = group_edges.union(
            _compare_tiles(_build_unmatched_tiles(split_members, block_rows), compare)
        )
    edges = group_edges.select("node", "root")
    if has_oversized:
        edges = edges.union(
            link_oversized(members.join(groups.filter(is_oversized), "group"))
        )
    return edges.distinct()


def _block_count_and_centre(block_rows: int) -> tuple[Column, Column]:
    centre = F.max(F.struct("centrality", "node"))["node"]
    return _count_blocks(F.lit(True), block_rows).alias("n_blocks"), centre.alias(
        "centre"
    )


def _link_within_blocks(members: DataFrame, compare: Comparison) -> DataFrame:
    """Replicate each group's ``centre`` to all its blocks and return the edges within each."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.expr("node = centre"), all_blocks).otherwise(
        F.array(_assign_block("n_blocks"))
    )
    return _compare_tiles(members.withColumn("tile", F.explode(blocks)), compare)


def _flag_unmatched_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag members as ``stray`` if `_link_within_blocks` did not connect them to their centre."""
    matched = edges.selectExpr("group", "node", "root AS centre", "false AS stray")
    flagged = members.drop("stray").join(matched, ["group", "node", "centre"], "left")
    return checkpointed(
        flagged.withColumn("stray", F.expr("coalesce(stray, node != centre)"))
    )


def _link_to_additional_centres(
    members: DataFrame, compare: Comparison, block_rows: int
) -> list[DataFrame]:
    """Try successive centres in groups with many unmatched members and return each pass's edges."""
    unmatched = members.filter("stray")
    edges_per_pass = []
    while True:
        centres = checkpointed(
            unmatched.groupBy("group", F.col("n_blocks").alias("n_before"))
            .agg(*_block_count_and_centre(block_rows))
            .filter(
                f"n_blocks > {_MAX_BLOCKS} AND n_blocks <= n_before * {1 - _MIN_GATHERED}"
            )
            .drop("n_before")
        )
        if centres.isEmpty():
            return edges_per_pass
        recentred = members.drop("centre").join(centres.drop("n_blocks"), "group")
        edges_per_pass.append(checkpointed(_link_within_blocks(recentred, compare)))
        unmatched = unmatched.drop("centre", "n_blocks").join(centres, "group")
        unmatched = _flag_unmatched_members(unmatched, edges_per_pass[-1]).filter(
            "stray"
        )


def _flag_unreachable_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag members as ``stray`` if no path through ``edges`` connects them to their centre."""
    roots = connected_components(edges.select("node", "root"))
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    centre_roots = checkpointed(
        with_roots.filter("node = centre").selectExpr("group", "root AS home")
    )
    return checkpointed(
        with_roots.join(centre_roots, "group").withColumn(
            "stray", F.expr("root != home")
        )
    )


def _count_blocks(condition: Column, block_rows: int) -> Column:
    row_bytes = F.greatest(F.octet_length("content"), F.lit(_BLOCK_BYTES // block_rows))
    return F.ceil(
        F.sum(F.when(condition, F.least(row_bytes, F.lit(_BLOCK_BYTES)))) / _BLOCK_BYTES
    )


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks_col)


def _build_unmatched_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles pairing each unmatched block with itself, each later one and each matched one."""
    is_unmatched = F.col("stray")
    block_counts = members.groupBy("group").agg(
        _count_blocks(is_unmatched, block_rows).alias("n_stray"),
        F.zeroifnull(_count_blocks(~is_unmatched, block_rows)).alias("n_settled"),
    )
    total_blocks = F.col("n_stray") + F.col("n_settled")
    block_id = F.when(is_unmatched, _assign_block("n_stray")).otherwise(
        F.col("n_stray") + _assign_block("n_settled")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_unmatched, total_blocks).otherwise(F.col("n_stray")) - 1
    )
    return (
        members.join(checkpointed(block_counts.filter("n_stray > 0")), "group")
        .withColumn("other", F.explode(paired_blocks))
        .withColumn(
            "tile",
            F.least(block_id, "other") * total_blocks + F.greatest(block_id, "other"),
        )
    )


def _compare_tiles(tiled: DataFrame, compare: Comparison) -> DataFrame:
    """Link each non-root ``node`` to its ``root``, the first node of its component in the tile."""
    return (
        tiled.selectExpr("group", "tile", "node != centre AS later", "node", "content")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "later", "node")
        .mapInArrow(
            partial(_emit_star_edges, compare=compare),
            "group bigint, node bigint, root bigint",
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rechunk sorted batches so that no tile is split, yielding each with its tile boundaries."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_changes = np.diff(batch["group"].to_numpy()) | np.diff(
            batch["tile"].to_numpy()
        )
        bounds = [0, *(np.flatnonzero(key_changes) + 1).tolist()]
        yield batch[: bounds[-1]], bounds
        pending = [batch[bounds[-1] :]]
    yield from ((batch, [0, len(batch)]) for batch in pending)


def _emit_star_edges(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in _align_batches_to_tiles(batches):
        contents = batch["content"]
        root_idx = np.arange(len(batch))
        for start, stop in pairwise(bounds):
            adjacency = compare(contents[start:stop])
            root_idx[start:stop] = start + find_component_roots(
                stop - start, *adjacency.nonzero()
            )
        edges = batch.select(["group", "node"]).append_column(
            "root", batch["node"].take(root_idx)
        )
        yield edges.filter(root_idx != np.arange(len(batch)))

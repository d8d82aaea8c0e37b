"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences yield every
residue. Whatever the offset between two occurrences of a passage, both reach a cover position at
the same word within one period. An *anchor* is the n-gram of ``window - period + 1`` words at a
cover position, so any two identical windows contain an identical anchor at the same offset.

Only anchors are counted across the whole corpus. Duplicate anchors are expanded to the windows
that contain them, which are then counted. Occurrences are never compared pairwise.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.words import (
    SECOND_BASE,
    SPANS_SCHEMA,
    Words,
    combine_hashes,
    expand_counts,
    merge_spans,
    mix64,
    slice_batches,
    to_struct_array,
    make_text_udf,
    window_hashes,
)
from heatledger.session import checkpointed

_MAX_PERIOD = 31

# Hash bits left as zero, which compress away in the shuffle. Anchors only generate candidate
# windows, so anchor hash collisions are harmless.
_ANCHOR_SPARE_BITS, _WINDOW_SPARE_BITS = 16, 32

_RESULT_SCHEMA = f"struct<text: string, n_words: bigint, n_removed: bigint, removed_spans: {SPANS_SCHEMA}>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in range(period)
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are runs of non-whitespace characters, compared without normalisation. All occurrences
    are removed, including the first, repeats within a document and duplicate rows. ``text`` is
    replaced by the remaining text, preserving whitespace and nulls. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``, all measured in words of the input. Texts shorter than
    the window are unchanged. Windows are considered equal if their 96-bit hashes match.

    ``period`` does not affect the result: a larger value gives fewer but less selective anchors.
    """
    if window < 1 or not 1 <= period <= _MAX_PERIOD:
        raise ValueError(
            f"The window must be positive and the period from 1 to {_MAX_PERIOD}."
        )
    period = min(period, window)
    anchor = window - period + 1

    fingerprints = checkpointed(
        docs.filter(F.octet_length("text") >= 2 * window - 1).select(
            "doc_id",
            rows.text_hash(),
            rows.text_digest(),
            F.octet_length("text").alias("n_bytes"),
        )
    )
    texts, stride = _distinct_texts(fingerprints)
    text_keys = texts.select("doc_id", "text_hash", "origin")

    anchors = rows.fetch_texts(text_keys, docs).mapInArrow(
        partial(
            _emit_anchors, cover=difference_cover(period), period=period, anchor=anchor
        ),
        "hash bigint, place bigint, known boolean",
    )
    repeated_anchors = _find_repeated_positions(anchors, stride).join(
        text_keys, "origin"
    )
    windows = rows.fetch_texts(repeated_anchors, docs).mapInArrow(
        partial(_emit_anchor_windows, anchor=anchor, window=window),
        "hash bigint, second_hash bigint, place bigint, known boolean",
    )
    partial_duplicates = _find_repeated_positions(windows, stride).join(
        texts.filter("NOT copied"), "origin"
    )
    full_duplicates = fingerprints.join(
        texts.filter("copied").select("digest", "copied"), "digest"
    ).distinct()
    removals = partial_duplicates.unionByName(full_duplicates, allowMissingColumns=True)

    joined, removal_col = rows.join_annotations(
        docs, removals.select("doc_id", "text_hash", "positions", "copied")
    )
    remove_udf = make_text_udf(partial(_remove_windows, window=window), _RESULT_SCHEMA)
    return rows.expand_struct(
        joined, remove_udf("text", f"{removal_col}.positions", f"{removal_col}.copied")
    ).drop(removal_col)


def _distinct_texts(fingerprints: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate texts and assign each a unique ``origin``, a multiple of the returned stride.

    The stride exceeds any word position, so ``place`` (origin + position) is globally unique.
    """
    texts = checkpointed(
        fingerprints.groupBy("digest", "text_hash", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), (F.count("*") > 1).alias("copied"))
        .withColumn("task", F.spark_partition_id())
        .withColumn("row_in_task", F.monotonically_increasing_id() % (1 << 33))
    )
    max_partition_id, max_bytes = texts.agg(F.max("task"), F.max("n_bytes")).first()
    stride = (max_bytes or 0) // 2 + 1
    text_id = F.col("row_in_task") * ((max_partition_id or 0) + 1) + F.col("task")
    return texts.withColumn("origin", text_id * stride), stride


def _find_repeated_positions(occurrences: DataFrame, stride: int) -> DataFrame:
    """Collect the ``positions`` of occurrences with duplicate hashes for each ``origin``."""
    by_hash = Window.partitionBy(*occurrences.drop("place", "known").columns)
    position = F.col("place") % stride
    return (
        occurrences.withColumn("n", F.count("*").over(by_hash))
        .filter("known OR n > 1")
        .groupBy((F.col("place") - position).alias("origin"))
        .agg(F.collect_set(position.cast("int")).alias("positions"))
    )


def _preaggregate_occurrences(
    global_pos: np.ndarray, **hashes: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate rows for `_find_repeated_positions` so frequent passages do not cause skew.

    Hashes that repeat within the batch are flagged as ``known`` duplicates. One row per hash
    keeps it so that other batches can match it. The rest are salted to avoid a hot key.
    """
    order = np.argsort(hashes["hash"])
    global_pos, hashes = global_pos[order], {
        name: values[order] for name, values in hashes.items()
    }
    is_duplicate = np.zeros(len(global_pos), bool)
    is_duplicate[1:] = np.all(
        [values[1:] == values[:-1] for values in hashes.values()], axis=0
    )
    hashes["hash"][is_duplicate] = combine_hashes(
        mix64(global_pos[is_duplicate]), np.flatnonzero(is_duplicate)
    )
    signed_hashes = {name: values.view(np.int64) for name, values in hashes.items()}
    return pa.record_batch(
        {
            **signed_hashes,
            "place": global_pos,
            "known": is_duplicate | np.roll(is_duplicate, -1),
        }
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], cover: tuple[int, ...], period: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(period), cover)
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        text_idx, position = words.windows(anchor)
        is_anchor = in_cover[position % period]
        text_idx = text_idx[is_anchor]
        position = position[is_anchor]
        hashes = window_hashes(words.hashes(), words.first[text_idx] + position, anchor)
        global_pos = batch["origin"].to_numpy()[text_idx] + position
        yield _preaggregate_occurrences(global_pos, hash=hashes << _ANCHOR_SPARE_BITS)


def _emit_anchor_windows(
    batches: Iterator[pa.RecordBatch], anchor: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hashed windows that contain one of the anchors at ``positions``."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        text_idx, position = _flatten_positions(batch["positions"])
        anchor_prefix_sums = np.zeros(len(words.starts) + 1, np.int64)
        anchor_prefix_sums[words.first[text_idx] + position + 1] = 1
        anchor_prefix_sums = anchor_prefix_sums.cumsum()

        text_idx, position = words.windows(window)
        start = words.first[text_idx] + position
        has_anchor = (
            anchor_prefix_sums[start + window - anchor + 1] > anchor_prefix_sums[start]
        )
        hashes = words.hashes()
        yield _preaggregate_occurrences(
            batch["origin"].to_numpy()[text_idx[has_anchor]] + position[has_anchor],
            hash=window_hashes(hashes, start[has_anchor], window) << _WINDOW_SPARE_BITS,
            second_hash=window_hashes(hashes, start[has_anchor], window, SECOND_BASE),
        )


def _flatten_positions(positions: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text_idx, _ = expand_counts(positions.value_lengths().fill_null(0).to_numpy())
    return text_idx, positions.flatten().to_numpy()


def _remove_windows(
    texts: pa.Array, positions: pa.Array, copied: pa.Array, window: int
) -> pa.Array:
    """Remove the windows at ``positions``, and all windows from texts flagged as ``copied``."""
    words = Words(texts)
    text_idx, start = _flatten_positions(positions)
    duplicate_idx = np.flatnonzero(
        np.asarray(copied.fill_null(False)) & (words.counts >= window)
    )
    spans = merge_spans(
        len(texts),
        np.concatenate([text_idx, duplicate_idx]),
        np.concatenate([start, np.zeros_like(duplicate_idx)]),
        np.concatenate([start + window, words.counts[duplicate_idx]]),
    )
    cleaned_texts, n_removed = [], []
    for index, removed_spans in enumerate(spans.to_pylist()):
        first_word, bounds = words.first[index], [words.offsets[index]]
        for span in removed_spans:
            bounds += (
                words.starts[first_word + span["start"]],
                words.ends[first_word + span["end"] - 1],
            )
        bounds.append(words.offsets[index + 1] - 1)
        cleaned_texts.append(
            b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        n_removed.append(sum(span["end"] - span["start"] for span in removed_spans))
    return to_struct_array(
        text=pa.array(
            cleaned_texts, pa.binary(), mask=np.asarray(texts.is_null())
        ).view(pa.string()),
        n_words=words.counts,
        n_removed=pa.array(n_removed, pa.int64()),
        removed_spans=spans,
    )

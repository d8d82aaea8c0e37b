"""Detect benchmark contamination in training documents using winnowing.

Winnowing keeps the minimum k-gram hash of every window of words. Identical windows have the same
minimum, so a document containing a window of a benchmark item shares a fingerprint with that item.
Fingerprints are joined, and each match is expanded to the windows that produced it.

A small benchmark is broadcast as an index for a map-side join. A large one uses a shuffle join,
with a Bloom filter that discards most fingerprints before the shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.bloom import build_bloom_filter, maybe_among
from heatledger.llm.words import (
    ALPHANUMERIC,
    SECOND_BASE,
    SPANS_SCHEMA,
    Words,
    combine_hashes,
    expand_counts,
    to_list_array,
    lookup_sorted,
    merge_spans,
    slice_batches,
    to_struct_array,
    make_text_udf,
    window_hashes,
    word_count,
)
from heatledger.session import checkpointed

_HITS_SCHEMA = (
    f"struct<n_words: bigint, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)
_WINDOW_KEY = ["fingerprint", "window"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    index_bytes: int = 8 << 20,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the word spans that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of digits, letters and
    non-ASCII characters, with A to Z lowercased. A window is ``window`` consecutive words of an
    item, or the whole item if it is shorter; a text that is null or has no words has no windows.

    The result adds ``n_words``, ``hit_spans`` as word offsets, their total length ``n_hit``,
    ``contaminated``, and the distinct ``item_ids`` as sorted strings. Items with a null id still
    match but are not listed. Duplicate rows get the same result, and an empty benchmark matches
    nothing.

    The byte limits only affect the execution plan. A benchmark of up to ``index_bytes`` is
    broadcast, which avoids a shuffle. For a larger one, only a Bloom filter of up to
    ``filter_bytes`` is broadcast; it works best at one eighth of the benchmark's size or more.
    """
    if min(window, index_bytes, filter_bytes) < 1:
        raise ValueError("The window and both sizes must be positive.")
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").filter(
        "text != ''"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    (total_bytes,) = items.agg(F.zeroifnull(F.sum(item_bytes))).first()
    if total_bytes <= index_bytes:
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(items.toArrow(), window)
        )
        annotated = rows.expand_struct(
            docs,
            make_text_udf(partial(_search_index, index=index), _HITS_SCHEMA)("text"),
        )
    else:
        annotated = _with_hits_via_join(
            docs, items, window, min(filter_bytes, total_bytes)
        )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return annotated.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def winnow(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(fingerprints, bounds)`` for the windows of ``width`` words at ``starts``.

    Adjacent windows usually share their minimum k-gram, so consecutive duplicates are collapsed:
    fingerprint ``f`` belongs to the windows at ``starts[bounds[f]:bounds[f + 1]]``.
    """
    k = width // 2 + 1
    kgram_hashes = window_hashes(hashes, np.arange(len(hashes) - k + 1), k)
    min_hashes = reduce(
        np.minimum, (kgram_hashes[starts + shift] for shift in range(width - k + 1))
    )
    run_starts = np.flatnonzero(np.diff(min_hashes, prepend=~min_hashes[:1]))
    # Hash in the width: windows of different widths can share a k-gram but are never equal.
    return combine_hashes(min_hashes[run_starts], np.array([width])), np.append(
        run_starts, len(starts)
    )


class _Windows(NamedTuple):
    """Text indexes, start offsets, fingerprints and full hashes for windows of the same width."""

    text: np.ndarray
    start: np.ndarray
    fingerprint: np.ndarray
    window: np.ndarray

    def key(self) -> dict[str, np.ndarray]:
        """Return the join key columns."""
        return {name: getattr(self, name).view(np.int64) for name in _WINDOW_KEY}


class _TokenizedTexts:
    """A batch of benchmark items or documents, split into hashed words."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, ALPHANUMERIC, lower_ascii=True)
        self.hashes = self.words.hashes()

    def item_windows(self, window: int) -> Iterator[tuple[int, _Windows]]:
        """Yield ``(width, windows)`` for each distinct window width among these items."""
        counts = self.words.counts
        widths = np.minimum(counts, window)
        for width in np.unique(widths[widths > 0]).tolist():
            item_idx, position = expand_counts(
                np.where(widths == width, counts - width + 1, 0)
            )
            yield width, self._extended(
                item_idx,
                position,
                width,
                lambda fingerprints: np.arange(len(fingerprints)),
            )

    def candidates(
        self, width: int, selector: Callable[[np.ndarray], np.ndarray]
    ) -> _Windows:
        """Return the windows for the fingerprints whose indexes ``selector`` returns."""
        return self._extended(*self.words.windows(width), width, selector)

    def _extended(
        self, text_idx: np.ndarray, position: np.ndarray, width: int, selector: Callable
    ) -> _Windows:
        starts = self.words.first[text_idx] + position
        fingerprints, bounds = winnow(self.hashes, starts, width)
        selected = selector(fingerprints)
        group_idx, offset = expand_counts(bounds[selected + 1] - bounds[selected])
        window_idx = bounds[selected][group_idx] + offset
        full_hashes = window_hashes(self.hashes, starts[window_idx], width, SECOND_BASE)
        return _Windows(
            text_idx[window_idx],
            starts[window_idx],
            fingerprints[selected][group_idx],
            full_hashes,
        )


def _build_index(items: pa.Table, window: int) -> dict:
    """Index the items' word hashes and, per width, their sorted fingerprints and window hashes."""
    items = items.sort_by("item_id")
    ids = items["item_id"].combine_chunks().dictionary_encode()
    id_codes = ids.indices.fill_null(-1).to_numpy()
    texts = _TokenizedTexts(items["text"].combine_chunks())
    by_width = {}
    for width, (item_idx, starts, fingerprints, full_hashes) in texts.item_windows(
        window
    ):
        # Deduplicate by window and item id, so an item is listed only once per window.
        _, order = np.unique(
            combine_hashes(full_hashes, id_codes[item_idx]), return_index=True
        )
        order = order[np.argsort(full_hashes[order])]
        unique_hashes, first_idx = np.unique(full_hashes[order], return_index=True)
        by_width[width] = {
            "fingerprints": np.unique(fingerprints),
            "windows": unique_hashes,
            "starts": starts[order][first_idx],
            "id_bounds": np.append(first_idx, len(order)),
            "id_numbers": id_codes[item_idx[order]],
        }
    return {
        "ids": ids.dictionary.cast(pa.string()),
        "hashes": texts.hashes,
        "by_width": by_width,
    }


def _find_known_fingerprints(fingerprints: np.ndarray, known: np.ndarray) -> np.ndarray:
    return lookup_sorted(fingerprints, known)[0]


def _search_index(texts: pa.Array, index: Broadcast) -> pa.Array:
    """Return a `_HITS_SCHEMA` struct for each text, verifying index matches word by word."""
    docs = _TokenizedTexts(texts)
    hashes = docs.hashes
    item_hashes = index.value["hashes"]
    spans = [np.empty((3, 0), np.int64)]
    item_matches = [np.empty((2, 0), np.int64)]
    for width, known in index.value["by_width"].items():
        candidates = docs.candidates(
            width, partial(_find_known_fingerprints, known=known["fingerprints"])
        )
        match_idx, window_idx = lookup_sorted(candidates.window, known["windows"])
        doc_starts, item_starts = (
            candidates.start[match_idx],
            known["starts"][window_idx],
        )
        verified = np.all(
            [
                hashes[doc_starts + i] == item_hashes[item_starts + i]
                for i in range(width)
            ],
            axis=0,
        )
        text_idx = candidates.text[match_idx][verified]
        window_idx = window_idx[verified]
        position = doc_starts[verified] - docs.words.first[text_idx]
        spans.append([text_idx, position, position + width])

        doc_idx, window_idx = np.unique([text_idx, window_idx], axis=1)
        id_starts = known["id_bounds"][window_idx]
        group_idx, offset = expand_counts(
            known["id_bounds"][window_idx + 1] - id_starts
        )
        item_matches.append(
            [doc_idx[group_idx], known["id_numbers"][id_starts[group_idx] + offset]]
        )

    doc_idx, id_codes = np.unique(np.hstack(item_matches), axis=1)
    has_id = id_codes >= 0
    return to_struct_array(
        n_words=docs.words.counts,
        hit_spans=merge_spans(len(texts), *np.hstack(spans)),
        item_ids=to_list_array(
            len(texts), doc_idx[has_id], index.value["ids"].take(id_codes[has_id])
        ),
    )


def _with_hits_via_join(
    docs: DataFrame, items: DataFrame, window: int, filter_bytes: int
) -> DataFrame:
    """Add the `_HITS_SCHEMA` columns to ``docs``, joining on fingerprint and 64-bit window hash."""
    benchmark_windows = checkpointed(
        items.mapInArrow(
            partial(_emit_item_windows, window=window),
            "fingerprint bigint, window bigint, width bigint, item_id string",
        )
        .groupBy(*_WINDOW_KEY, "width")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    widths = sorted(
        width for (width,) in benchmark_windows.select("width").distinct().collect()
    )
    sc = docs.sparkSession.sparkContext
    cells = sc.broadcast(
        build_bloom_filter(benchmark_windows, "fingerprint", filter_bytes)
    )
    keyed_docs = docs.select("doc_id", rows.text_hash(), "text")
    candidates = keyed_docs.mapInArrow(
        partial(_emit_candidate_windows, widths=widths, cells=cells),
        "fingerprint bigint, window bigint, start bigint, "
        + keyed_docs.drop("text").schema.toDDL(),
    )
    span = F.struct("start", (F.col("start") + F.col("width")).alias("end"))
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    # Rebalancing adds a separate shuffle, so Spark can split a join skewed by very common passages.
    hits = (
        candidates.join(benchmark_windows.hint("rebalance"), _WINDOW_KEY)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.arrow_udf(_merge_hit_spans, SPANS_SCHEMA)(F.collect_set(span)).alias(
                "spans"
            ),
            item_ids.alias("ids"),
        )
    )
    docs_with_counts = docs.withColumn("n_words", word_count("text", ALPHANUMERIC))
    joined, annotation_col = rows.join_annotations(docs_with_counts, hits)
    spans, ids = (
        F.coalesce(F.col(annotation_col)[field], F.array())
        for field in ("spans", "ids")
    )
    return joined.withColumns({"hit_spans": spans, "item_ids": ids}).drop(
        annotation_col
    )


def _emit_item_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for width, windows in _TokenizedTexts(batch["text"]).item_windows(window):
            ids = batch["item_id"].take(windows.text)
            yield pa.record_batch(
                {**windows.key(), "width": np.full(len(ids), width), "item_id": ids}
            )


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: list[int], cells: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        docs = _TokenizedTexts(batch["text"])
        for width in widths:
            candidates = docs.candidates(width, partial(maybe_among, cells=cells.value))
            position = candidates.start - docs.words.first[candidates.text]
            doc_keys = {
                name: batch[name].take(candidates.text)
                for name in ("doc_id", "text_hash")
            }
            yield pa.record_batch({**candidates.key(), "start": position, **doc_keys})


def _merge_hit_spans(spans: pa.Array) -> pa.Array:
    text_idx, _ = expand_counts(spans.value_lengths().to_numpy())
    return merge_spans(
        len(spans), text_idx, *(bound.to_numpy() for bound in spans.flatten().flatten())
    )

"""Near-duplicate detection on multisets of word shingles, using BagMinHash.

1. Compute a sketch for each text and collapse exact duplicates into one node.
2. Assign nodes whose sketches match in a band to the same LSH bucket.
3. Within each bucket, connect nodes with similar sketches into *candidate clusters*.
4. Within each candidate cluster, compute the exact multiset overlap from the texts.

Step 3 lets each text be shuffled to one cluster rather than to each of its buckets or candidates.
Shared boilerplate can make a bucket too large for pairwise comparison. Such a bucket is merged
into a cluster as a whole, and that cluster is then split by rare shingles without losing any edges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.bag_minhash import compute_signatures
from heatledger.llm.components import connected_components
from heatledger.llm.tiles import find_spanning_edges
from heatledger.llm.words import (
    Words,
    combine_hashes,
    expand_counts,
    mix64,
    slice_batches,
    make_text_udf,
    window_hashes,
)
from heatledger.session import checkpointed

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_SKETCH_MARGIN_STD_ERRORS = 5

# Batch sizes: the number of sketches, and of shingles, compared against a whole tile at a time.
_SKETCH_ROWS, _MATRIX_COLUMNS = 32, 8192

# Floating-point tolerance, so that a similarity exactly at the threshold is not rejected.
_EPSILON = 1e-9


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    bands: int = 32,
    band_slots: int = 5,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``docs`` with each row's ``class_id``, ``class_size`` and ``kept`` flag.

    Two texts share an edge if the weighted Jaccard similarity of their shingles (sum of minimum
    counts over sum of maximum counts) is at least ``threshold``. A class is a connected component.
    Its id is its minimum ``doc_id`` (null only if all ids are null), and exactly one row with that
    id is kept. Words are runs of non-whitespace characters, with no normalization. A text with
    fewer than ``shingle`` words is a single shingle, so null and blank texts form one class.

    Every edge is verified with the exact similarity. With the defaults, the LSH false negative
    rate is 3 in a million for a pair exactly at the threshold, and 7 in a billion at 0.85.
    """
    if not 0 < threshold <= 1 or min(shingle, bands, band_slots, block_rows) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and all sizes must be positive."
        )
    n_slots = bands * band_slots
    sketch_udf = make_text_udf(
        partial(_compute_sketches, shingle=shingle, n_slots=n_slots), "binary"
    )
    sketched = checkpointed(
        docs.select(
            "doc_id",
            rows.text_hash(),
            rows.text_digest(),
            sketch_udf("text").alias("content"),
        )
    )
    nodes = checkpointed(
        sketched.groupBy("digest", "text_hash", "content")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    bucket_members = _get_lsh_bucket_members(nodes, bands, band_slots)
    min_similarity = threshold - _SKETCH_MARGIN_STD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / n_slots
    )
    match_sketches = partial(_compare_sketches, least=min_similarity)
    clusters = connected_components(
        find_spanning_edges(
            bucket_members, match_sketches, 4 * block_rows, _link_to_centre
        )
    )

    centrality = bucket_members.groupBy("node").agg(
        F.max("centrality").alias("centrality")
    )
    doc_keys = nodes.select("node", "doc_id", "text_hash")
    candidates = (
        _components_to_groups(clusters).join(centrality, "node").join(doc_keys, "node")
    )
    texts = (
        rows.fetch_texts(candidates, docs)
        .dropDuplicates(["node"])
        .withColumnRenamed("text", "content")
    )
    match_texts = partial(
        _meets_jaccard_threshold, shingle=shingle, threshold=threshold
    )
    edges = find_spanning_edges(
        checkpointed(texts.drop("doc_id", "text_hash")),
        match_texts,
        block_rows,
        lambda oversized: find_spanning_edges(
            _split_by_prefix_filter(oversized, shingle, threshold),
            match_texts,
            block_rows,
        ),
    )
    return _with_duplicate_classes(docs, sketched, nodes, connected_components(edges))


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_classes` class, keeping the schema of ``docs``."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return near_duplicate_classes(wrapped, **kwargs).filter("kept").select("row.*")


def _components_to_groups(components: DataFrame) -> DataFrame:
    return components.selectExpr(
        "explode(array(node, root)) AS node", "root AS group"
    ).distinct()


def _with_duplicate_classes(
    docs: DataFrame, sketched: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    node_roots = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    classes = node_roots.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first"),
        F.sum("n_rows").alias("class_size"),
    )
    is_canonical = F.expr("doc_id <=> first.doc_id AND text_hash = first.text_hash")
    annotations = checkpointed(
        sketched.groupBy("doc_id", "text_hash", "digest")
        .count()
        .join(
            node_roots.select("digest", "root").join(classes.hint("rebalance"), "root"),
            "digest",
        )
        .withColumns({"class_id": F.col("first.doc_id"), "kept": is_canonical})
        .select("doc_id", "text_hash", "count", "class_id", "class_size", "kept")
    )
    joined, annotation_col = rows.join_annotations(docs, annotations)
    if not annotations.filter("kept AND count > 1").isEmpty():
        joined = _break_duplicate_ties(joined, annotation_col)
    class_fields = F.col(annotation_col).dropFields("doc_id", "text_hash", "count")
    return rows.expand_struct(joined, class_fields).drop(annotation_col)


def _break_duplicate_ties(joined: DataFrame, annotation_col: str) -> DataFrame:
    """Leave ``kept`` set in ``annotation_col`` on only one row per kept id and text.

    Tiebreakers are generated within each partition, so a large set of duplicates does not have to
    be shuffled to a single task.
    """
    annotation = F.col(annotation_col)
    is_tied = annotation["kept"] & (annotation["count"] > 1)
    tiebreaker = F.struct(rows.row_key(), F.monotonically_increasing_id())
    tied_rows = checkpointed(
        joined.filter(is_tied).withColumn(
            annotation_col, annotation.withField("lot", tiebreaker)
        )
    )
    tie_groups = tied_rows.select(f"{annotation_col}.*").groupBy("doc_id", "text_hash")
    tied_rows, min_tiebreaker_col = rows.join_annotations(
        tied_rows, checkpointed(tie_groups.agg(F.min("lot").alias("lot")))
    )
    resolved = annotation.withField(
        "kept", annotation["lot"] == F.col(min_tiebreaker_col)["lot"]
    ).dropFields("lot")
    return joined.filter(~is_tied).union(
        tied_rows.withColumn(annotation_col, resolved).drop(min_tiebreaker_col)
    )


def _get_lsh_bucket_members(nodes: DataFrame, bands: int, band_slots: int) -> DataFrame:
    """Return the members of each multi-node bucket, deduplicating buckets with identical members.

    A node's ``centrality`` is the total size of all its buckets.
    """
    band_bytes = 2 * band_slots
    bucket_keys = (
        F.xxhash64(
            F.lit(band), F.substring("content", band * band_bytes + 1, band_bytes)
        )
        for band in range(bands)
    )
    entries = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("group"))
    buckets = (
        entries.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("nodes_hash"),
        )
        .filter("size > 1")
        .groupBy("size", "nodes_hash")
        .agg(F.min("group").alias("group"), F.sum("size").alias("centrality"))
    )
    return checkpointed(
        entries.join(buckets, "group")
        .groupBy("node")
        .agg(
            F.collect_list("group").alias("groups"),
            F.sum("centrality").alias("centrality"),
        )
        .join(nodes, "node")
        .select(F.explode("groups").alias("group"), "node", "centrality", "content")
    )


def shingle_counts(
    texts: pa.Array, shingle: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle in each text."""
    words = Words(texts)
    widths = np.minimum(words.counts, shingle)
    text_idx, position = expand_counts(words.counts - widths + 1)
    # Append a sentinel so the empty shingle of a trailing blank text has a valid start index.
    word_hashes = np.append(words.hashes(), np.uint64(0))
    shingles = window_hashes(
        word_hashes, words.first[text_idx] + position, widths[text_idx]
    )
    pair_keys = shingles + mix64(text_idx)
    order = np.argsort(pair_keys)
    pair_keys = pair_keys[order]
    run_starts = np.flatnonzero(np.diff(pair_keys, prepend=~pair_keys[:1]))
    return (
        text_idx[order[run_starts]],
        shingles[order[run_starts]],
        np.diff(run_starts, append=len(pair_keys)),
    )


def _hash_shingle_occurrences(
    texts: pa.Array, shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert shingle multisets to sets by hashing each (shingle, occurrence index) pair."""
    text_idx, shingles, counts = shingle_counts(texts, shingle)
    shingle_idx, occurrence_idx = expand_counts(counts)
    return text_idx[shingle_idx], combine_hashes(shingles[shingle_idx], occurrence_idx)


def _compute_sketches(texts: pa.Array, shingle: int, n_slots: int) -> pa.Array:
    """Compute each text's signature, with every slot hashed down to two bytes."""
    signatures = compute_signatures(
        *shingle_counts(texts, shingle), len(texts), n_slots
    )
    return pa.array(
        [slots.tobytes() for slots in mix64(signatures.view(np.uint64)).astype("<u2")]
    )


def _compare_sketches(sketches: pa.Array, least: float) -> np.ndarray:
    slots = np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(
        len(sketches), -1
    )
    matches = np.zeros((len(slots), len(slots)), bool)
    for start in range(0, len(slots), _SKETCH_ROWS):
        stop = start + _SKETCH_ROWS
        n_equal = (slots[start:stop, None] == slots[:stop]).sum(axis=2, dtype=np.uint32)
        matches[start:stop, :stop] = n_equal >= least * slots.shape[1]
    return matches


def _meets_jaccard_threshold(
    texts: pa.Array, shingle: int, threshold: float
) -> np.ndarray:
    text_idx, elements = _hash_shingle_occurrences(texts, shingle)
    sizes = np.bincount(text_idx)
    _, element_idx, doc_freq = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[element_idx] > 1
    text_idx = text_idx[is_shared]
    column_idx = (np.cumsum(doc_freq > 1) - 1)[element_idx[is_shared]]
    n_columns = int(np.sum(doc_freq > 1))

    overlap = np.zeros((len(texts), len(texts)))
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(texts), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        in_batch = (column_idx >= start) & (column_idx < start + _MATRIX_COLUMNS)
        incidence[text_idx[in_batch], column_idx[in_batch] - start] = 1
        overlap += incidence @ incidence.T
    return overlap >= (threshold - _EPSILON) * (sizes[:, None] + sizes - overlap)


def _link_to_centre(members: DataFrame) -> DataFrame:
    return members.selectExpr("node", "centre AS root")


def _emit_shingle_elements(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text_idx, elements = _hash_shingle_occurrences(batch["text"], shingle)
        yield batch.select(["node"]).take(text_idx).append_column(
            "element", elements.view(np.int64)
        )


def _split_by_prefix_filter(
    members: DataFrame, shingle: int, threshold: float
) -> DataFrame:
    """Split members into smaller groups without cutting any edge, dropping those that cannot match.

    Uses prefix filtering. At threshold t, texts of sizes a and b need an overlap of
    (a + b) * t / (1 + t), and therefore at least t * a. With each text's elements sorted by
    ascending document frequency, at least that many must remain from the first shared element
    onwards. Boilerplate sorts after the prefix, so texts that share nothing else are separated.
    """
    members = checkpointed(members.select("node", "centrality", "content"))
    elements = members.selectExpr("node", "content AS text").mapInArrow(
        partial(_emit_shingle_elements, shingle=shingle), "node bigint, element bigint"
    )
    node_window = Window.partitionBy("node")
    min_similarity = threshold - _EPSILON
    n_remaining = F.row_number().over(node_window.orderBy(F.desc("count"), "element"))
    prefixes = checkpointed(
        elements.join(elements.groupBy("element").count().hint("rebalance"), "element")
        .withColumns({"size": F.count("*").over(node_window), "n_left": n_remaining})
        .filter(
            (F.col("count") > 1) & (F.col("n_left") >= min_similarity * F.col("size"))
        )
    )
    smallest = prefixes.groupBy("element").agg(
        F.min(F.struct("size", "node")).alias("smallest")
    )
    edges = (
        prefixes.join(smallest.hint("rebalance"), "element")
        .filter(
            F.col("n_left")
            >= F.expr("size + smallest.size") * (min_similarity / (1 + min_similarity))
        )
        .selectExpr("node", "smallest.node AS root")
    )
    return checkpointed(
        members.join(
            _components_to_groups(connected_components(edges.distinct())), "node"
        )
    )

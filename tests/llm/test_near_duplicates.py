import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from heatledger.llm import tiles
from heatledger.llm.bag_minhash import compute_signatures
from heatledger.llm.components import EDGE_SCHEMA, connected_components
from heatledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from heatledger.llm.words import mix64
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text, words


def brute_force_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_duplicate_clusters(texts):
    token_lists = [(text or "").split() for text in texts]
    shingles = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        for tokens in token_lists
    ]
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * (shingles[a] & shingles[b]).total()
        >= 4 * (shingles[a] | shingles[b]).total()
    )
    return brute_force_connected_components(len(texts), similar_pairs)


def apply_random_edits(tokens, n_edits, seed):
    edited = list(tokens)
    rng = random.Random(str(seed))
    for word in words(n_edits, seed):
        edited[rng.randrange(len(edited))] = word
    return edited


@pytest.mark.parametrize("heaviest", [1, 7, 5000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(heaviest):
    n_pairs, n_elements, n_slots = 300, 12, 64
    weights = np.random.default_rng(heaviest).integers(0, heaviest + 1, (2, n_elements))
    bag_ids, element_ids = np.tile(weights, (n_pairs, 1)).nonzero()
    hashes = mix64(bag_ids // 2 * n_elements + element_ids + 1)
    signatures = compute_signatures(
        bag_ids, hashes, weights[bag_ids % 2, element_ids], 2 * n_pairs, n_slots
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert match_rates.mean() == pytest.approx(similarity, abs=0.012)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / n_slots, rel=0.3
    )


def test_bag_signature_is_slotwise_minimum_of_element_signatures():
    elements = mix64(np.arange(1, 400))
    weights = np.arange(399) % 9 + 1
    bag_signatures = compute_signatures(np.zeros(399, int), elements, weights, 1, 32)
    element_signatures = compute_signatures(np.arange(399), elements, weights, 399, 32)
    assert np.array_equal(bag_signatures[0], element_signatures.min(axis=0))


def test_connected_components_of_path_and_star_graphs_split_across_tasks(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(nodes[:25], nodes[1:26]),
        *((nodes[30], node) for node in nodes[30:55]),
    ]
    result = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=12
    )
    expected = [
        (node, label)
        for node, label in enumerate(brute_force_connected_components(60, edges))
        if node != label
    ]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("block_rows", [256, 12, 1])
def test_clusters_match_brute_force_for_any_block_size(spark, block_rows):
    variants = [apply_random_edits(words(100, "loose"), i % 5, i) for i in range(70)]
    chain = [words(120, "chain")]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, ("chain", step)))
    pairs = [
        apply_random_edits(words(20 + 9 * (i // 2), i // 2), 1, ("pair", i))
        for i in range(40)
    ]
    with_boilerplate = [
        words(90, "frame") + apply_random_edits(words(5 + i // 2, i // 2), 1, i)
        for i in range(90)
    ]
    texts = [" ".join(tokens) for tokens in variants + chain + pairs + with_boilerplate]
    texts += [None, "", " ", "a b", "a  b", "a"]
    random.Random(0).shuffle(texts)

    expected = brute_force_duplicate_clusters(texts)
    result = near_duplicate_classes(documents(spark, texts), block_rows=block_rows)
    assert collect_sorted_by_id(result, "class_id", "class_size", "kept") == [
        (label, expected.count(label), label == doc_id)
        for doc_id, label in enumerate(expected)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Spy on ``_compare_tiles`` and record the number of texts passed to each call."""
    original_compare = tiles._compare_tiles
    counts = []

    def compare_spy(tiled, comparison):
        counts.append(tiled.filter("typeof(content) = 'string'").count())
        return original_compare(tiled, comparison)

    monkeypatch.setattr(tiles, "_compare_tiles", compare_spy)
    return counts


def test_skips_comparison_of_texts_sharing_only_boilerplate(spark, compared):
    bodies = [generate_text(25, n) for n in range(400)]
    texts = [
        f"{generate_text(100, 'frame')} {body}"
        for body in (*bodies, bodies[0] + " more")
    ]
    cluster_ids = collect_sorted_by_id(
        near_duplicate_classes(documents(spark, texts), block_rows=2), "class_id"
    )
    assert cluster_ids == [*range(400), 0] and sum(compared) == 2


def test_cluster_takes_one_pass_per_large_subcluster(spark, compared):
    # Each version is a near-duplicate of its adjacent versions only.
    tokens = words(300, "story")
    versions = [" ".join(tokens[start : start + 200]) for start in range(0, 80, 16)]
    texts = versions + [
        f"{version} copy{n}" for version in versions[::2] for n in range(100)
    ]
    cluster_ids = collect_sorted_by_id(
        near_duplicate_classes(documents(spark, texts), block_rows=4), "class_id"
    )
    assert cluster_ids == [0] * len(texts)
    assert sum(compared) < 4 * len(texts)


def test_threshold_is_inclusive_and_similarity_uses_shingle_counts(spark):
    at_threshold = words(104, "at")
    below_threshold = words(104, "below")
    phrase = generate_text(10, "refrain") + " "
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    texts += [phrase * 5, phrase * 20, phrase * 22]
    cluster_ids = collect_sorted_by_id(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    )
    assert cluster_ids == [0, 0, 2, 3, 4, 5, 5]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark, ["a", "a", "a", "b", "c", "c"], doc_id=[4, 4, None, 4, None, None]
    )
    deduplicated = collect_sorted_by_id(drop_near_duplicates(docs), "text", "doc_id")
    assert sorted(deduplicated) == [("a", 4), ("b", 4), ("c", None)]

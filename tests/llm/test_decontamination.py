import random
import re
from functools import partial

import numpy as np
import pytest

from heatledger.llm.bloom import build_bloom_filter, maybe_among
from heatledger.llm.decontamination import find_contamination
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    make_df,
    words,
)

JOIN_STRATEGIES = {
    "broadcast": {},
    "joined": {"index_bytes": 1},
    "joined behind a full filter": {"index_bytes": 1, "filter_bytes": 1},
}


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text, items, window):
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items.items():
        item = split(item)
        ngram_size = min(window, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for start in range(len(tokens) - ngram_size + 1 if ngram_size else 0):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@pytest.fixture(params=JOIN_STRATEGIES)
def find(request):
    return partial(find_contamination, **JOIN_STRATEGIES[request.param])


def test_hits_match_brute_force(spark, find):
    rng = random.Random(0)

    def make_random_text(n_tokens):
        tokens = rng.choices(["a", "A", "é", "É", "b7"], k=n_tokens)
        return "".join(token + rng.choice([" ", ", ", "_", "\n"]) for token in tokens)

    items = {str(n): make_random_text(n) for n in range(3, 22)} | {
        "none": None,
        "marks": "?!",
        "one": "Rare",
    }
    texts = [make_random_text(rng.randrange(50)) for _ in range(150)] + [
        None,
        "",
        "a rare word",
        "rarely",
    ]
    benchmark = make_df(spark, item_id=items, text=items.values())
    result = find(documents(spark, texts), benchmark, 6)
    actual = collect_sorted_by_id(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == [brute_force_overlap(text, items, 6) for text in texts]


def test_matches_every_item_ngram_and_ignores_shorter_overlaps(spark, find):
    item = words(40, "item")
    texts = [
        f"{generate_text(start, 'lead')} {' '.join(item[start : start + n]).upper()} x"
        for n in (10, 9)
        for start in range(31)
    ]
    benchmark = make_df(spark, item_id=["q"], text=[" ".join(item)])
    spans = collect_sorted_by_id(find(documents(spark, texts), benchmark), "hit_spans")
    assert (
        spans
        == [[{"start": start, "end": start + 10}] for start in range(31)] + [[]] * 31
    )


def test_ngrams_do_not_cross_document_boundaries(spark, find):
    docs = make_df(spark, doc_id=[0, 1, 2], text=["x a", "b y", "b c"]).coalesce(1)
    benchmark = make_df(spark, item_id=["1", "2"], text=["a b", "c d"])
    assert collect_sorted_by_id(find(docs, benchmark), "n_hit") == [0, 0, 0]


def test_handles_duplicate_and_null_item_ids_and_empty_benchmark(spark, find):
    docs = documents(spark, ["a b c d", "e f"])
    benchmark = make_df(
        spark, item_id=["7", "7", "7", None], text=["a b", "a b", "c d", "e f"]
    )
    assert collect_sorted_by_id(find(docs, benchmark), "n_hit", "item_ids") == [
        (4, ["7"]),
        (2, []),
    ]
    assert collect_sorted_by_id(find(docs, benchmark.limit(0)), "n_hit") == [0, 0]


def test_handles_edge_case_rows_and_column_name_collisions(spark, find):
    colliding_cols = dict.fromkeys(
        ("found", "start", "window", "n_words", "item_ids"), ["x"] * 5
    )
    texts = ["a b", "a b", "c", None, "c a b"]
    docs = documents(spark, texts, doc_id=[1, 1, 1, 2, None], **colliding_cols)
    benchmark = make_df(spark, item_id=["q"], text=["a b"])
    actual = collect_sorted_by_id(
        find(docs, benchmark), "n_words", "n_hit", "item_ids", "start"
    )
    expected = [(0, 0, []), (1, 0, []), (2, 2, ["q"]), (2, 2, ["q"]), (3, 2, ["q"])]
    assert sorted(actual) == [(*row, "x") for row in expected]
    assert find(docs.limit(0), benchmark).isEmpty()
    punctuation_benchmark = make_df(spark, item_id=["q"], text=["?!"])
    assert collect_sorted_by_id(find(docs, punctuation_benchmark), "n_hit") == [0] * 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "xxhash64(id) AS key")
    bloom_filter = build_bloom_filter(keys.filter("id < 10000"), "key", n_bytes=20_000)
    matches = maybe_among(
        keys.toArrow().sort_by("id")["key"].to_numpy().view(np.uint64), bloom_filter
    )
    assert matches[:10_000].tolist() == list(range(10_000)) and len(matches) < 10_300

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import sharding
from heatledger.llm.best_fit import best_fit_decreasing, pack_into_bins
from heatledger.llm.sharding import plan_shards, shard_documents, write_shards
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text

TEXTS = [
    generate_text(random.Random(n).randint(1, 70), n) for n in [*range(500), *range(40)]
]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(1, 40))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = [
            (free, bin_id)
            for bin_id, free in enumerate(free_space)
            if free >= sizes[item]
        ]
        free, expected[item] = min(candidates, default=(capacity, len(free_space)))
        free_space[expected[item] : expected[item] + 1] = [free - sizes[item]]
    assert dict(enumerate(best_fit_decreasing(sizes, capacity))) == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([1, 10, 10, 10, 11, 500]), max_size=60), st.integers(1, 9)
)
def test_bin_exceeds_min_load_by_at_most_its_smallest_item(sizes, n_bins):
    bins = pack_into_bins(sizes, n_bins)
    loads = [
        sum(size for size, bin_id in zip(sizes, bins) if bin_id == n)
        for n in range(n_bins)
    ]
    assert set(bins) == set(range(min(n_bins, len(sizes))))
    assert all(loads[bin_id] - size <= min(loads) for size, bin_id in zip(sizes, bins))


def validate_and_measure_shards(plan, texts):
    """Check that slots are contiguous and duplicates co-located; return sorted shard byte sizes."""
    shards, shard_by_text = defaultdict(list), {}
    for row, text in zip(collect_sorted_by_id(plan), texts, strict=True):
        encoded = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
        )
        assert shard_by_text.setdefault(encoded, row["shard"]) == row["shard"]
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(r["slot"] for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return sorted(sum(row["size"] for row in rows) for rows in shards.values())


def test_fixed_shard_count_produces_balanced_shards(spark):
    texts = [*TEXTS, None, "", "é"]
    sizes = validate_and_measure_shards(
        plan_shards(documents(spark, texts), n_shards=8, lane_groups=100), texts
    )
    assert len(sizes) == 8 and sizes[-1] < 1.01 * sizes[0]


def test_bins_are_repacked_when_lane_count_is_high(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BINS_PER_SHARD", 8)
    sizes = validate_and_measure_shards(
        plan_shards(documents(spark, TEXTS), n_shards=2, lane_groups=10), TEXTS
    )
    assert len(sizes) == 2 and sizes[1] - sizes[0] <= sum(sizes) / 16


def test_skewed_group_gets_dedicated_shard_and_others_stay_balanced(spark):
    texts = TEXTS + [generate_text(40, "hot")] * 300
    *other_sizes, skewed_size = validate_and_measure_shards(
        plan_shards(documents(spark, texts), n_shards=8), texts
    )
    assert skewed_size == 300 * (len(texts[-1]) + 1)
    assert len(other_sizes) == 7 and other_sizes[-1] < 1.01 * other_sizes[0]


def test_respects_capacity_with_at_most_one_extra_shard_per_lane(spark):
    sizes = validate_and_measure_shards(
        plan_shards(documents(spark, TEXTS), capacity=5000, lane_groups=200), TEXTS
    )
    assert sizes[-1] <= 5000 and len(sizes) <= sum(sizes) // 5000 + 3


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    texts = [*TEXTS[:50], "twice", "twice", "twice"]
    ids = [*range(50), 50, 50, 50]
    docs = documents(spark, texts, doc_id=ids, source=["a"] * 52 + ["b"])
    write_shards(shard_documents(docs, n_shards=2), str(tmp_path / "shards"))
    written_rows = []
    for shard_dir in sorted((tmp_path / "shards").glob("shard=*")):
        shard = pq.read_table(sorted(shard_dir.glob("*.parquet")))
        assert shard["slot"].to_pylist() == list(range(len(shard)))
        written_rows += zip(*shard.select(docs.columns).to_pydict().values())
    assert sorted(written_rows) == sorted(map(tuple, docs.collect()))


@pytest.mark.parametrize("sizes", [{}, {"capacity": 9, "n_shards": 2}, {"n_shards": 0}])
def test_requires_exactly_one_positive_sizing_option(spark, sizes):
    with pytest.raises(ValueError):
        plan_shards(documents(spark, []), **sizes)

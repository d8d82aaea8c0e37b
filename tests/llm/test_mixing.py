import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatledger.llm.mixing import SourceMixture, cyclic_weights
from heatledger.llm.running import with_exclusive_prefix_sums
from tests.llm.corpus import collect_sorted_by_id, documents, make_df


def make_sized_documents(spark, **sizes_by_source):
    sources = [
        None if name == "null" else name
        for name, sizes in sizes_by_source.items()
        for _ in sizes
    ]
    return documents(
        spark,
        ["w " * n for sizes in sizes_by_source.values() for n in sizes],
        source=sources,
    )


def test_prefix_sums_carry_across_range_partitions_of_large_group(spark):
    df = spark.range(900).select(
        "id", F.when(F.col("id") % 9 == 0, "few").alias("kind")
    )
    result = with_exclusive_prefix_sums(df, ["kind"], ["id"], total=F.col("id"))
    assert {row.id: row.total for row in result.collect()} == {
        n: sum(m for m in range(n) if (m % 9 == 0) == (n % 9 == 0)) for n in range(900)
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(spark, source=["b", None, "\U0001f600", "B", "Ａ", "a", "b"])
    weights = dict(cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "Ａ": 5, "\U0001f600": 2, None: 1}


def test_unused_budget_of_small_sources_is_redistributed_iteratively(spark):
    docs = make_sized_documents(
        spark, a=[10], b=[10] * 6, c=[10] * 60 + [0], null=[10] * 33
    )
    usage = collect_sorted_by_id(
        SourceMixture(docs, cyclic_weights(docs, (5, 2, 1))).usage()
    )
    # Of the 1000-word budget, a is capped at 30. That raises b's share to 242.5, capped at 180.
    # The remaining 790 words are split 1:5 between c and the null source.
    targets = {row["source"]: row["target"] for row in usage}
    assert targets == pytest.approx(
        {"a": 30, "b": 180, "c": 790 / 6, None: 790 * 5 / 6}
    )
    sampled_words = Counter()
    for row in usage:
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == {"a": 30, "b": 180, "c": 130, None: 660}


def test_mixture_matches_sequential_weighted_fair_queueing(spark):
    rng = random.Random(0)
    weights = {"hot": 1.0, "mid": 2.5, "rare": 4.0}
    counts = {"hot": 200, "mid": 40, "rare": 25}
    docs = make_sized_documents(
        spark, **{s: [rng.randint(1, 60) for _ in range(n)] for s, n in counts.items()}
    )
    mixture = SourceMixture(
        docs, make_df(spark, source=weights, weight=weights.values()), share=0.8, seed=3
    )
    usage = collect_sorted_by_id(
        mixture.usage().withColumn("lot", F.xxhash64("doc_id", F.lit(3)))
    )

    shuffled = sorted(usage, key=lambda row: row["lot"])
    queues = {
        name: [row for row in shuffled if row["source"] == name] * 3 for name in weights
    }
    sampled_words = Counter()
    sampled_ids = []
    budget = 0.8 * sum(row["size"] for row in usage)

    def get_finish_time_key(row):
        return (sampled_words[row["source"]] + row["size"]) / weights[
            row["source"]
        ], row["lot"]

    while heads := [
        q[0]
        for source, q in queues.items()
        if q and sampled_words[source] < q[0]["target"]
    ]:
        row = queues[min(heads, key=get_finish_time_key)["source"]].pop(0)
        if sampled_words.total() + row["size"] > budget:
            break
        sampled_words[row["source"]] += row["size"]
        sampled_ids.append(row["doc_id"])

    assert sorted(collect_sorted_by_id(mixture.documents(), "turn", "doc_id")) == list(
        enumerate(sampled_ids)
    )
    assert all(
        row["taken"] == sampled_ids.count(row["doc_id"]) * row["size"] for row in usage
    )
    assert all(abs(sampled_words[row["source"]] - row["target"]) < 60 for row in usage)


def test_excludes_sources_without_positive_weight(spark):
    docs = make_sized_documents(spark, a=[5], b=[5], c=[5], d=[5], e=[0])
    weights = make_df(spark, source="aabcez", weight=[1, 1, 0, float("nan"), 9, 9])
    assert (
        collect_sorted_by_id(SourceMixture(docs, weights).usage(), "target", "taken")
        == [(15, 15)] + [(0, 0)] * 4
    )

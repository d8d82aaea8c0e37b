import math
import random

import numpy as np
import pytest

from heatledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    make_df,
    words,
)

# Nonsense words used as placeholder insults in the tests.
INSULTS = ["zorgnat", "grumpf", "snarfle", "snarfish", "snarfy"]


def made_up(doc_id):
    """Return a synthetic text and the index of its toxic sentence (None if it has none)."""
    rng = random.Random(doc_id)
    sentences = [words(7, (doc_id, n)) for n in range(rng.randint(2, 14))]
    toxic_index = rng.randrange(len(sentences)) if doc_id % 4 == 0 else None
    if toxic_index is not None:
        sentences[toxic_index][rng.randrange(7)] = rng.choice(INSULTS)
    return (
        ". ".join(" ".join(sentence).capitalize() for sentence in sentences) + ".",
        toxic_index,
    )


TEXTS, OFFENDING = zip(*map(made_up, range(600)))


def make_labels(spark, ids):
    return make_df(
        spark, doc_id=ids, toxic=[int(OFFENDING[i] is not None) for i in ids]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(documents(spark, TEXTS), make_labels(spark, range(400)))


def test_detects_toxic_documents_and_sentences_in_held_out_set(spark, model):
    scored = collect_sorted_by_id(score_toxicity(documents(spark, TEXTS[400:]), model))
    assert [row["is_toxic"] for row in scored] == [
        n is not None for n in OFFENDING[400:]
    ]
    flagged = [
        [sentence["number"] for sentence in row["toxic_sentences"]] for row in scored
    ]
    assert flagged == [[] if n is None else [n] for n in OFFENDING[400:]]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = [None, "Bala grumpf", "Kilo zorgnat", "Bala grumpf!\nKilo zorgnat?"]
    scored = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    leak, first, second, both = (math.log1p(-row["toxicity"]) for row in scored)
    assert both == pytest.approx(first + second - leak)
    assert [entry["sentence"] for entry in scored[3]["toxic_sentences"]] == texts[1:3]


def test_long_texts_are_not_truncated_and_stems_match_unseen_words(spark, model):
    long_text = ". ".join(generate_text(7, ("long", n)) for n in range(3000))
    docs = documents(spark, [long_text, long_text + ". Grumpf", "Bala snarfoid lime"])
    assert collect_sorted_by_id(score_toxicity(docs, model), "is_toxic") == [
        False,
        True,
        True,
    ]


def test_training_is_invariant_to_partitioning_and_duplicate_or_null_labels(
    spark, model
):
    labels = make_labels(spark, [*range(400), *range(50)]).union(
        make_df(spark, doc_id=[500, None, 9999], toxic=[None, 1, 1])
    )
    retrained = train_toxicity(documents(spark, TEXTS).repartition(7), labels)
    assert all(
        np.array_equal(actual, expected) for actual, expected in zip(retrained, model)
    )


@pytest.mark.parametrize("bound", [{"max_docs": 3}, {"max_bytes": 10}])
def test_insufficient_training_sample_yields_no_features(spark, bound):
    model = train_toxicity(
        documents(spark, TEXTS), make_labels(spark, range(400)), **bound
    )
    assert len(model.cues) == 0


def test_model_trained_without_labels_scores_near_zero(spark):
    docs = documents(spark, TEXTS[:20])
    model = train_toxicity(docs, make_labels(spark, []))
    assert max(collect_sorted_by_id(score_toxicity(docs, model), "toxicity")) < 0.01

"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A sentence's toxicity probability is a logistic function of the weights of its features ("cues"),
which are words and word stems. A document's probability is a noisy-OR over its sentences with a
small leak term. Fitting this to document labels yields weights that identify the toxic sentences.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.words import (
    ALPHANUMERIC,
    FIRST_BASE,
    Words,
    combine_hashes,
    expand_counts,
    to_list_array,
    lookup_sorted,
    slice_batches,
    to_struct_array,
    make_text_udf,
)
from heatledger.session import checkpointed

_STEM_BYTES = (4, 5, 6, 7, 8)
_SENTENCE_DELIMITERS = b".!?\n"
_TOTALS_FEATURE = 0

# Feature selection threshold; about 1 in 2,000 features reaches it by chance.
_MIN_LIKELIHOOD_RATIO_STATISTIC = 12.0

# Minimum effect size. In a large sample, a common word's weak association with toxicity can be
# statistically significant without helping to identify toxic sentences.
_MIN_ODDS_RATIO = 2.0

# Training starts from a near-zero base probability and applies an L1 penalty to the weights.
_START_LOGIT, _START_WEIGHT = -10.0, 4.0
_WEIGHT_PENALTY = 0.1
_STEPS, _STEP_SIZE = 400, 0.15

# Cap sentence probabilities to avoid saturation. Otherwise a feature that always co-occurs with
# others in the sampled documents would not improve the fit and would be dropped.
_MAX_PROBABILITY = 0.55

_BAG_SCHEMA = (
    "toxic boolean, n_sentences bigint, cues array<struct<sentence: int, cue: int>>"
)
_RESULT_SCHEMA = (
    "struct<toxicity: double,"
    " toxic_sentences: array<struct<number: bigint, sentence: string, score: double>>>"
)


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, the sentence bias logit and the leak logit."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 64 << 20,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train a model on the documents with a non-null ``toxic`` value (0 or 1) in ``labels``.

    Samples up to ``max_docs`` complete texts by hash, totalling at most ``max_bytes``. Identical
    texts are deduplicated and treated as toxic if any copy is labelled toxic. Spark counts all
    words and stems to select the top ``max_features``, and only their occurrences are collected
    to the driver for fitting. Without toxic examples, the model scores everything near 0.
    """
    sample = _sample_training_docs(docs, labels, max_docs, max_bytes)
    features = _select_features(sample, max_features)
    bags = sample.mapInArrow(
        partial(_build_feature_bags, cues=features), f"text_hash bigint, {_BAG_SCHEMA}"
    )
    return _fit_model(bags.toArrow().sort_by("text_hash"), features)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and an ``is_toxic`` flag for scores >= ``threshold``.

    ``toxic_sentences`` lists the sentences that individually reach the threshold, with their
    zero-based indices and scores. Sentences end at ``.``, ``!``, ``?`` and line feeds. A text
    without words scores the leak probability. Uses only the text column and requires no shuffle.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model=model, threshold=threshold), _RESULT_SCHEMA
    )
    scored = rows.expand_struct(docs, score_udf("text"))
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)


class _Sentences:
    """Sentences and their word features for a batch of texts, indexed across the whole batch."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, ALPHANUMERIC, lower_ascii=True)
        is_delimiter = words.data.translate(
            bytes(byte in _SENTENCE_DELIMITERS for byte in range(256))
        )
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[
            np.searchsorted(
                words.starts, np.flatnonzero(np.frombuffer(is_delimiter, bool))
            )
        ] = True
        is_start[[0, -1]] = True
        self.first_word = np.flatnonzero(is_start)
        self.of_word = np.cumsum(is_start[:-1]) - 1
        self.counts = np.diff(np.searchsorted(self.first_word, words.first))
        self.text, self.number = expand_counts(self.counts)

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature hashes) for whole words, then for each stem length."""
        starts = self.words.starts
        lengths = self.words.ends - self.words.starts
        yield np.arange(len(starts)), self.words.hashes()
        for length in _STEM_BYTES:
            word_idx = np.flatnonzero(lengths >= length)
            yield word_idx, self.words.load(starts[word_idx], length) * FIRST_BASE

    def holding(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) pairs matching ``known``."""
        # Most features are unknown, so prefilter on the top hash bits to avoid searching for them.
        prefix_mask = np.zeros(1 << 16, bool)
        prefix_mask[known >> 48] = True
        pairs = []
        for word_idx, hashes in self.cues():
            candidates = np.flatnonzero(prefix_mask[hashes >> 48])
            matches, feature_idx = lookup_sorted(hashes[candidates], known)
            pairs.append(
                self.of_word[word_idx[candidates[matches]]] * len(known) + feature_idx
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(known), 1))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    sizes = docs.select(
        "doc_id", rows.text_hash(), F.octet_length("text").alias("size")
    )
    sample = (
        sizes.filter(F.col("size") <= max_bytes)
        .join(labels.select("doc_id", "toxic").dropna(), "doc_id")
        .groupBy("text_hash", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max(F.col("toxic").cast("boolean")).alias("toxic"),
        )
        .orderBy("text_hash")
        .limit(max_docs)
        .toArrow()
    )
    sample = sample.slice(
        0, int(np.sum(np.cumsum(sample["size"].to_numpy()) <= max_bytes))
    )
    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    return checkpointed(
        rows.fetch_texts(sample_df, docs)
        .select("text_hash", "toxic", "text")
        .distinct()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words with each feature per batch, both overall and in toxic texts.

    Each word counts once per text. The `_TOTALS_FEATURE` sentinel holds the totals.
    """
    for batch in slice_batches(batches):
        sentences = _Sentences(batch["text"])
        doc_idx = sentences.text[sentences.of_word]
        is_toxic = np.asarray(batch["toxic"])[doc_idx]
        (words, hashes), *stems = sentences.cues()
        is_first = np.zeros(len(words), bool)
        is_first[np.unique(combine_hashes(hashes, doc_idx), return_index=True)[1]] = (
            True
        )
        for word_idx, feature_hashes in (
            (words, hashes),
            (words, np.full_like(hashes, _TOTALS_FEATURE)),
            *stems,
        ):
            word_idx, feature_hashes = (
                word_idx[is_first[word_idx]],
                feature_hashes[is_first[word_idx]],
            )
            features, feature_idx, n = np.unique(
                feature_hashes.view(np.int64), return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                feature_idx[is_toxic[word_idx]], minlength=len(features)
            )
            yield pa.record_batch({"cue": features, "n": n, "n_toxic": n_toxic})


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxic texts, using a likelihood-ratio test."""
    n, n_toxic = F.col("n"), F.col("n_toxic")
    counts = checkpointed(
        sample.mapInArrow(_count_features, "cue bigint, n bigint, n_toxic bigint")
        .groupBy("cue")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
        .filter(n_toxic > 0)
    )
    _, total_words, total_toxic = counts.filter(
        F.col("cue") == _TOTALS_FEATURE
    ).first() or (0, 0, 0)

    def log_likelihood(successes, trials):
        terms = (
            count * F.log(F.try_divide(count, trials))
            for count in (successes, trials - successes)
        )
        return sum(F.zeroifnull(term) for term in terms)

    lr_statistic = 2 * (
        log_likelihood(n_toxic, n)
        + log_likelihood(total_toxic - n_toxic, total_words - n)
        - log_likelihood(F.lit(total_toxic), F.lit(total_words))
    )
    selected = (
        counts.withColumn("evidence", lr_statistic)
        .filter(
            n_toxic * (total_words - total_toxic)
            > _MIN_ODDS_RATIO * (n - n_toxic) * total_toxic
        )
        .filter(F.col("evidence") >= _MIN_LIKELIHOOD_RATIO_STATISTIC)
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_features)
    )
    return np.sort(selected.toArrow()["cue"].to_numpy().view(np.uint64))


def _build_feature_bags(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sentences = _Sentences(batch["text"])
        sentence_idx, feature_idx = sentences.holding(cues)
        occurrences = to_struct_array(
            sentence=np.int32(sentences.number[sentence_idx]), cue=np.int32(feature_idx)
        )
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"],
                "toxic": batch["toxic"],
                "n_sentences": sentences.counts,
                "cues": to_list_array(
                    len(batch), sentences.text[sentence_idx], occurrences
                ),
            }
        )


def _hazard(logit: np.ndarray | float) -> np.ndarray:
    """Return the hazard, ``-log(P(non-toxic))``. Hazards are additive under a noisy-OR."""
    return -np.log1p(-_MAX_PROBABILITY / (1 + np.exp(-logit)))


def _hazard_gradient(logit: np.ndarray | float) -> np.ndarray:
    odds_against = np.exp(-logit)
    return (
        _MAX_PROBABILITY
        * odds_against
        / (1 + odds_against)
        / (1 + odds_against - _MAX_PROBABILITY)
    )


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _fit_model(bags: pa.Table, cues: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of the labels using RMSprop, with sparse, non-negative weights."""
    is_toxic = np.asarray(bags["toxic"], bool)
    occurrences = bags["cues"].combine_chunks()
    sentence_number, feature_idx = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    doc_idx, _ = expand_counts(occurrences.value_lengths().to_numpy())
    sentence_keys, sentence_idx = np.unique(
        doc_idx << 32 | sentence_number, return_inverse=True
    )
    bag_idx = sentence_keys >> 32
    n_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(is_toxic)
    )

    params = np.concatenate([[_START_LOGIT] * 2, np.full(len(cues), _START_WEIGHT)])
    mean_square = np.zeros_like(params)
    for step in range(_STEPS):
        (bias, leak), weights = params[:2], params[2:]
        logits = bias + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        total_hazard = np.bincount(
            bag_idx, _hazard(logits), len(is_toxic)
        ) + n_featureless * _hazard(bias)
        grad_hazard = 1 - is_toxic / _hazard_to_probability(
            total_hazard + _hazard(leak)
        )
        grad_logits = grad_hazard[bag_idx] * _hazard_gradient(logits)
        grad_bias = grad_logits.sum() + grad_hazard @ n_featureless * _hazard_gradient(
            bias
        )
        # A higher bias would let every weight shrink, so offset the L1 penalty that would save.
        grad_bias += _WEIGHT_PENALTY * np.count_nonzero(weights)
        grad_leak = grad_hazard.sum() * _hazard_gradient(leak)
        grad_weights = (
            np.bincount(feature_idx, grad_logits[sentence_idx], len(cues))
            + _WEIGHT_PENALTY
        )
        gradient = np.concatenate([[grad_bias, grad_leak], grad_weights])
        mean_square += (gradient**2 - mean_square) / min(step + 1, 10)
        params -= (
            _STEP_SIZE * (1 - step / _STEPS) * gradient / (np.sqrt(mean_square) + 1e-6)
        )
        params[2:] = np.maximum(params[2:], 0)
    is_active = params[2:] > 0
    return ToxicityModel(cues[is_active], params[2:][is_active], *params[:2].tolist())


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.holding(model.cues)
    hazards = _hazard(
        model.bias
        + np.bincount(sentence_idx, model.weights[feature_idx], len(sentences.text))
    )
    total_hazard = _hazard(model.leak) + np.bincount(
        sentences.text, hazards, len(texts)
    )

    toxic_idx = np.flatnonzero(_hazard_to_probability(hazards) >= threshold)
    words = sentences.words
    doc_idx = sentences.text[toxic_idx]
    starts = words.starts[sentences.first_word[toxic_idx]] - words.offsets[doc_idx]
    ends = words.ends[sentences.first_word[toxic_idx + 1] - 1] - words.offsets[doc_idx]
    buffers = {index: texts[index].as_buffer() for index in np.unique(doc_idx).tolist()}
    sentence_texts = [
        buffers[index][start:end].to_pybytes().decode(errors="replace")
        for index, start, end in zip(doc_idx.tolist(), starts.tolist(), ends.tolist())
    ]
    toxic_sentences = to_struct_array(
        number=sentences.number[toxic_idx],
        sentence=pa.array(sentence_texts, pa.string()),
        score=_hazard_to_probability(hazards[toxic_idx]),
    )
    return to_struct_array(
        toxicity=_hazard_to_probability(total_hazard),
        toxic_sentences=to_list_array(len(texts), doc_idx, toxic_sentences),
    )

import random
import re
from collections import Counter

import pytest

from heatledger.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_remove_passages(texts, window):
    tokenized = [WORD_PATTERN.findall(text or "") for text in texts]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(tokenized, doc_ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def assert_matches_brute_force(spark, texts, window=35, **options):
    result = remove_repeated_passages(documents(spark, texts), window, **options)
    rows = collect_sorted_by_id(result, "text", "n_words", "n_removed")
    assert [(WORD_PATTERN.findall(t or ""), *n) for t, *n in rows] == list(
        brute_force_remove_passages(texts, window)
    )
    return [n_removed for *_, n_removed in rows]


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_is_minimal_and_complete(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_window_length_passages_at_any_offset_and_keeps_shorter_ones(spark):
    texts = [
        f"{generate_text(offset, (a, b, n, side))} {generate_text(n, (a, b, n))} end{side}"
        for n in (35, 34)
        for a in range(21)
        for b in range(0, 21, 4)
        for side, offset in enumerate((a, b))
    ]
    removed_counts = assert_matches_brute_force(spark, texts)
    assert removed_counts == [35] * (len(texts) // 2) + [0] * (len(texts) // 2)


@pytest.mark.parametrize(("window", "period"), [(9, 7), (4, 21)])
def test_small_vocabulary_texts_match_brute_force(spark, window, period):
    rng = random.Random(window)
    vocabulary = [
        "a",
        "A",
        "ñ b",
        "longer-than-eight-1",
        "longer-than-eight-2",
        "\0",
        "\0\0",
    ]
    texts = [
        "".join(
            rng.choice(vocabulary[: 28 // window]) + rng.choice([" ", "\n", " \t\r"])
            for _ in range(rng.randrange(60))
        )
        for _ in range(80)
    ]
    assert any(assert_matches_brute_force(spark, texts, window, period=period))


def test_handles_exact_duplicates_frequent_passages_and_intra_document_repeats(spark):
    shared = generate_text(50, "shared")
    texts = [
        f"{generate_text(i % 30, i)} {shared} {generate_text(9, -i)}"
        for i in range(1, 200)
    ]
    texts += (
        [generate_text(40, "copied")] * 100
        + [generate_text(34, "short")] * 2
        + ["x " * 36, "y " * 35]
    )
    assert assert_matches_brute_force(spark, texts)[-5:] == [40, 0, 0, 36, 0]


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = documents(spark, ["one\ttwo a b c\nthree  a b c", None, " "])
    assert collect_sorted_by_id(
        remove_repeated_passages(docs, window=3), "text", "removed_spans"
    ) == [
        ("one\ttwo \nthree  ", [{"start": 2, "end": 5}, {"start": 6, "end": 9}]),
        (None, []),
        (" ", []),
    ]


def test_documents_with_duplicate_or_null_ids_are_not_merged(spark):
    docs = documents(
        spark, ["a b c d", "e f g h", "x a b c", "i j k"], doc_id=[1, 1, None, None]
    )
    cleaned_texts = collect_sorted_by_id(
        remove_repeated_passages(docs, window=3), "text"
    )
    assert sorted(cleaned_texts) == [" d", "e f g h", "i j k", "x "]

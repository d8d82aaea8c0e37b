import pytest

from heatledger.llm.language import identify_language, train_dictionaries
from tests.llm.corpus import SYLLABLES, collect_sorted_by_id, documents, generate_text

# Synthetic test languages; the first two share most of their syllables.
LANGUAGES = {
    "aa": SYLLABLES[:14],
    "bb": SYLLABLES[5:19],
    "cc": "да не по ру ск ий ов".split(),
}


def make_labelled_documents(spark, seeds):
    langs = [lang for _ in seeds for lang in LANGUAGES]
    texts = [
        generate_text(60, seed, syllables)
        for seed in seeds
        for syllables in LANGUAGES.values()
    ]
    return documents(spark, texts, lang=langs)


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_docs = documents(
        spark, ["no language", None, "123"], lang=[None, "dd", "ee"]
    )
    return train_dictionaries(
        make_labelled_documents(spark, range(40)).union(invalid_docs), passages=30
    )


def test_dictionaries_are_bounded_and_do_not_depend_on_partitioning(
    spark, dictionaries
):
    assert dictionaries.keys() == LANGUAGES.keys()
    assert all(len(content.decode()) <= 30 * 514 for content in dictionaries.values())
    docs = make_labelled_documents(spark, range(40)).repartition(5)
    assert train_dictionaries(docs, passages=30) == dictionaries
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(docs, passages=30, max_languages=2)


def test_identifies_language_of_held_out_texts_case_insensitively(spark, dictionaries):
    docs = make_labelled_documents(spark, range(40, 100))
    with_uppercase = docs.union(docs.selectExpr("doc_id", "upper(text)", "lang"))
    actual = collect_sorted_by_id(identify_language(with_uppercase, dictionaries))
    assert all(
        row["language"] == row["lang"] and 0.9 < row["lang_score"] <= 1
        for row in actual
    )


def test_identifies_language_from_full_text(spark, dictionaries):
    text = f"{generate_text(3000, 1, LANGUAGES['aa'])} {generate_text(30_000, 2, LANGUAGES['bb'])}"
    assert collect_sorted_by_id(
        identify_language(documents(spark, [text]), dictionaries), "language"
    ) == ["bb"]


def test_returns_undetermined_for_low_confidence_or_non_alphabetic_text(
    spark, dictionaries
):
    docs = documents(spark, ["日本語の文章", None, "", "12 + 3 = ½ €"])
    actual = collect_sorted_by_id(
        identify_language(docs, dictionaries), "best_lang", "language", "lang_score"
    )
    assert actual == [("aa", "und", pytest.approx(1 / 3))] + [("und", "und", 0)] * 3


def test_handles_single_or_no_dictionary(spark, dictionaries):
    docs = documents(spark, ["anything"])
    assert collect_sorted_by_id(
        identify_language(docs, {"cc": dictionaries["cc"]}), "language"
    ) == ["cc"]
    assert collect_sorted_by_id(identify_language(docs, {}), "language") == ["und"]

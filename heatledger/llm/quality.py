"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.words import NON_BLANK


class QualityRule(NamedTuple):
    """Inclusive lower (``least``) and upper (``most``) bounds on a metric. None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_share", least=0.03),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be at by this are from or have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    *"de la le et les un une du en que est pour qui dans au pas sur".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_SYMBOL = "[#*$%&|<>]"
_BULLET = r"\A\s*[-*•‣◦]\s"


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``docs`` with per-text counts, ``failed_rules`` and a ``kept`` flag.

    ``failed_rules`` lists the metric of each violated rule, and ``kept`` is true if it is empty.
    Words are runs of non-whitespace characters, and blank lines are ignored. The counts are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_repeat_words`` (words covered
    by a repeated trigram), ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line),
    ``n_bullet_lines`` and ``n_ellipsis_lines``. A rule refers to a count or one of the `RATIOS`.
    All counts and ratios are 0 for null or blank text. No shuffle is required.
    """
    tokens_col = rows.unused_column_name(docs)
    text = rows.text_or_empty()
    tokens = F.col(tokens_col)
    tokens_expr = F.struct(
        F.regexp_extract_all(text, F.lit(f"{NON_BLANK}+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_BLANK)).alias(
            "lines"
        ),
    )
    counts = _build_count_columns(text, tokens["words"], tokens["lines"], stop_words)
    metrics = {name: F.col(name) for name in counts} | {
        ratio: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for ratio, operands in RATIOS.items()
    }
    if unknown := {rule.measure for rule in rules} - metrics.keys():
        raise ValueError(f"There are no measures named {sorted(unknown)}.")
    failures = (
        F.when(_violates_rule(rule, metrics[rule.measure]), rule.measure)
        for rule in rules
    )
    return (
        docs.withColumn(tokens_col, tokens_expr)
        .withColumns({name: value.cast("bigint") for name, value in counts.items()})
        .withColumn(
            "failed_rules", F.array_compact(F.array(*failures).cast("array<string>"))
        )
        .withColumn("kept", F.size("failed_rules") == 0)
        .drop(tokens_col)
    )


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _build_count_columns(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    stop_word_variants = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        line = F.rtrim(line, F.lit(" \t\r"))
        return line.endswith("...") | line.endswith("…")

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes duplicate trigrams adjacent, so the cost per word grows slowly with text length.
    """

    def drop_first(values: Column, n: int) -> Column:
        return F.slice(values, n + 1, F.size(values))

    def get_matched_positions(left: Column, right: Column) -> Column:
        is_match = (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )
        positions = (
            trigram["start"] + offset
            for trigram in (left, right)
            for offset in range(3)
        )
        return F.when(is_match, F.array(*positions))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        positions = F.zip_with(
            sorted_trigrams, drop_first(sorted_trigrams, 1), get_matched_positions
        )
        return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))

    # The trailing incomplete trigrams are padded with nulls, so they never match.
    trigrams = F.arrays_zip(
        words.alias("a"),
        drop_first(words, 1).alias("b"),
        drop_first(words, 2).alias("c"),
        F.sequence(F.lit(0), F.size(words)).alias("start"),
    )
    return rows.let(F.sort_array(trigrams), count_covered_words)

"""Brute-force DuckDB reference SQL for the queries whose results can be specified exactly."""

from heatledger.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _explode_words_sql(
    words_expr: str, table: str = "documents", key_col: str = "doc_id"
) -> str:
    return f"""
    SELECT {key_col}, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM (SELECT {key_col}, {words_expr} AS words FROM {table})"""


def _passages_sql(width: int, table: str = "words", key_col: str = "doc_id") -> str:
    """Build SQL that adds the ``passage`` starting at each word (null if too few words remain)."""
    return f"""
    SELECT *, CASE WHEN i + {width - 1} <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY {key_col} ORDER BY i ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) END AS passage
    FROM {table}"""


def _repeat_coverage_sql(width: int, partition_by: str) -> str:
    """Build SQL that flags words ``covered`` by a passage repeated within ``partition_by``."""
    return f"""
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY i ROWS {width - 1} PRECEDING) AS covered
    FROM (
        SELECT *, count(passage) OVER (PARTITION BY {partition_by}) > 1 AS repeats
        FROM ({_passages_sql(width)}))"""


REPEATED_PASSAGES = f"""
WITH words AS ({_explode_words_sql(_WORDS)})
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT covered), '')) AS kept_sha256
FROM documents LEFT JOIN ({_repeat_coverage_sql(35, "passage")}) USING (doc_id)
GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
WITH words AS ({_explode_words_sql(_LOWERED_WORDS)}),
item_words AS ({_explode_words_sql(_LOWERED_WORDS, "benchmark", "item_id")}),
windows AS (
    SELECT item_id, least(n, 10) AS width, list(word) OVER (
        PARTITION BY item_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM item_words QUALIFY i + width - 1 <= n),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM words),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS hit
    FROM (SELECT *, next_ten[:width] AS passage FROM ahead, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width, passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len({_LOWERED_WORDS}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

_STOP_WORD_VARIANTS = (*STOP_WORDS, *(word.capitalize() for word in STOP_WORDS))

QUALITY_VERDICTS = rf"""
WITH words AS ({_explode_words_sql(_WORDS)}),
by_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (covered) AS n_repeat_words,
        count(*) FILTER (word IN {_STOP_WORD_VARIANTS}) AS n_stop_words
    FROM documents LEFT JOIN ({_repeat_coverage_sql(3, "doc_id, passage")}) USING (doc_id)
    GROUP BY doc_id),
lines AS (
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
by_lines AS (
    SELECT doc_id, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
        coalesce(sum(len(regexp_extract_all(line, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')) AS n_bullet_lines,
        count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')) AS n_ellipsis_lines
    FROM documents LEFT JOIN lines USING (doc_id)
    GROUP BY doc_id),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
            THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
        CASE WHEN n_words = 0 OR 100 * n_stop_words < 3 * n_words THEN 'stop_word_share' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_share' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'dup_line_share' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_line_share' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'ellipsis_line_share' END
    ) AS failed_rules
    FROM by_words JOIN by_lines USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged"""

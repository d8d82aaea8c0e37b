"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is simply a sample of its text. A text
is compressed with each dictionary and assigned the language with the smallest compressed size.
"""

import string
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.words import to_struct_array, make_text_udf

UNDETERMINED = "und"

_PASSAGE_CHARS = 512
_BUCKETS_PER_PASSAGE = 4

# Use short matches and a deep search, since single words and syllables distinguish languages.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 4,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
}

# Compress in chunks so that long texts match against the dictionary rather than themselves.
_CHUNK_BYTES = 1024

_IGNORED_CHARS = (string.digits + string.punctuation).encode()
_RESULT_SCHEMA = "struct<best_lang: string, margin: double, lang_score: double>"


def train_dictionaries(
    docs: DataFrame, passages: int = 256, max_languages: int = 512
) -> dict[str, bytes]:
    """Build a compression dictionary for each non-null ``lang`` with a text containing a letter.

    Each dictionary holds up to ``passages`` passages of 512 characters, drawn evenly from up to
    that many distinct texts, sampled by hash. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """

    def limit_per_language(df: DataFrame, *order_by: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= passages)

    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Pre-aggregate by hash bucket to bound the number of texts to rank, even for common languages.
    bucket = F.pmod(rows.text_hash(), F.lit(_BUCKETS_PER_PASSAGE * passages))
    min_key = F.min(F.struct(rows.text_hash(), "doc_id")).alias("winner")
    candidates = (
        labelled.groupBy("lang", bucket).agg(min_key).select("lang", "winner.*")
    )
    sampled_keys = (
        limit_per_language(candidates, "text_hash")
        .limit(passages * max_languages + 1)
        .toArrow()
    )
    if len(sampled_keys["lang"].unique()) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")

    broadcast_keys = F.broadcast(docs.sparkSession.createDataFrame(sampled_keys))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(_PASSAGE_CHARS))
    candidate_passages = (
        rows.fetch_texts(broadcast_keys, docs)
        .dropDuplicates(["lang", "text_hash"])
        .select("*", F.explode(F.slice(starts, 1, passages)).alias("start"))
        .withColumn(
            "text", F.make_valid_utf8(F.substring("text", "start", _PASSAGE_CHARS))
        )
    )
    sample = (
        limit_per_language(candidate_passages, "start", "text_hash")
        .toArrow()
        .sort_by("rank")
    )
    dictionaries = {}
    for lang, passage in zip(
        sample["lang"].to_pylist(), _normalise_texts(sample["text"])
    ):
        dictionaries[lang] = dictionaries.get(lang, b"") + passage
    return dictionaries


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add each text's top prediction, ``best_lang``, and its accepted ``language`` to ``docs``.

    ``margin`` is the best language's relative reduction in compressed size over the second best.
    ``language`` is ``und`` if the margin is below ``min_margin``. ``lang_score`` is the probability
    of the best language, assuming each byte saved doubles the odds. Ties go to the first language
    by name, and the margin is 1 if there is only one language. If the text has no letters or there
    are no dictionaries, both language columns are ``und`` and both metrics are 0.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    classify_udf = make_text_udf(
        partial(_classify, dictionaries=broadcast_dicts), _RESULT_SCHEMA
    )
    language = F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    classified = rows.expand_struct(
        docs, classify_udf(F.make_valid_utf8(rows.text_or_empty()))
    )
    return classified.withColumn("language", language)


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    whitespace_table = bytes.maketrans(b"\t\n\r", b"   ")
    return [
        b" %b " % text.translate(whitespace_table, _IGNORED_CHARS)
        for text in lowercased
    ]


def _compressed_sizes(texts: list[bytes], dict_content: bytes) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [
        sum(
            len(compress(text[i : i + _CHUNK_BYTES]))
            for i in range(0, len(text), _CHUNK_BYTES)
        )
        for text in texts
    ]


def _classify(texts: pa.Array, dictionaries: Broadcast) -> pa.Array:
    languages = pa.array([*dictionaries.value, UNDETERMINED])
    best_idx = np.full(len(texts), len(languages) - 1)
    margin = np.zeros(len(texts))
    score = np.zeros(len(texts))
    if dictionaries.value:
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        normalised = _normalise_texts(texts.take(valid_idx))
        sizes = np.array(
            [
                _compressed_sizes(normalised, content)
                for content in dictionaries.value.values()
            ]
        )
        best_idx[valid_idx] = sizes.argmin(axis=0)
        sizes.sort(axis=0)
        margin[valid_idx] = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else 1
        score[valid_idx] = 1 / np.exp2(sizes[0] - sizes).sum(axis=0)
    return to_struct_array(
        best_lang=languages.take(best_idx), margin=margin, lang_score=score
    )

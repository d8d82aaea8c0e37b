"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro ta te ti to".split()
)


def words(
    n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(
    n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(n_words, seed, syllables))


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Build a DataFrame with integer ids and labels, double weights and strings otherwise."""
    column_types = {"doc_id": pa.int64(), "toxic": pa.int32(), "weight": pa.float64()}
    schema = pa.schema((name, column_types.get(name, pa.string())) for name in columns)
    return spark.createDataFrame(
        pa.table(list(map(list, columns.values())), schema=schema)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    """Build a multi-partition DataFrame of texts, with ``doc_id`` counting from 0 by default."""
    return make_df(
        spark, **{"doc_id": range(len(texts)), "text": texts} | columns
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted by ``doc_id``.

    Return scalars if one column is given, tuples if several are, and full-row dicts if none is.
    """
    rows = df.toArrow().sort_by("doc_id").to_pylist()
    if len(columns) == 1:
        return [row[columns[0]] for row in rows]
    return [tuple(row[name] for name in columns) for row in rows] if columns else rows

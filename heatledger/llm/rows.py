"""Compact document keys and join helpers that let operators avoid shuffling full texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used as the grouping key for exact duplicates."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def text_hash() -> Column:
    """Return a cheap hash of the text, used to distinguish documents with null or duplicate ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), func)[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    name = "found"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``docs`` to ``annotations``, which must be unique on ``doc_id`` and `text_hash`.

    Returns the joined DataFrame and the name of the struct column holding the annotations. Within
    a query, all such joins that need the same columns of ``docs`` reuse one shuffle, and the text
    column is pruned from it unless it is needed downstream.
    """
    hash_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(hash_col, text_hash())
    annotation_col = unused_column_name(keyed_docs)
    join_condition = F.expr(
        f"doc_id <=> {annotation_col}.doc_id AND {hash_col} = {annotation_col}.text_hash"
    )
    return (
        keyed_docs.join(
            annotations.select(F.struct("*").alias(annotation_col)), join_condition, how
        ).drop(hash_col),
        annotation_col,
    )


def fetch_texts(annotations: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``text`` of each matching row to ``annotations``, keyed as in `join_annotations`."""
    joined, annotation_col = join_annotations(
        docs.select("doc_id", "text"), annotations, "inner"
    )
    return joined.select(f"{annotation_col}.*", "text")


def expand_struct(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` to ``docs`` as a top-level column."""
    temp_col = unused_column_name(docs)
    docs = docs.withColumn(temp_col, struct_expr)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def row_key() -> Column:
    """Return a digest of all columns in a row. Rows with the same key are interchangeable."""
    row = F.struct("*").withField("text", F.sha2("text", 256))
    return F.unhex(F.md5(F.to_json(row))).alias("row_key")


def fetch_rows(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the document for each ``plan`` row by `row_key` and add the plan's other columns."""
    key_col = unused_column_name(docs)
    unique_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    plan_col = unused_column_name(unique_docs)
    plan_structs = plan.select(F.struct("*").alias(plan_col))
    joined = unique_docs.join(
        plan_structs, F.col(key_col) == F.col(plan_col)["row_key"]
    )
    return expand_struct(joined, F.col(plan_col).dropFields("row_key")).drop(
        key_col, plan_col
    )

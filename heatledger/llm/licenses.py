"""Detect licences by normalising text, hashing it and looking up the digest."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.license_texts import iter_license_texts
from heatledger.session import checkpointed, fits_broadcast, measured_bytes

# Spelling variants mapped to their canonical form. Entries have no spaces or hyphens, because
# those are stripped before matching.
EQUIVALENTS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright notice, but not prose that happens to start with "copyright".
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:copyright[ :]*+(?:\(c\)|[©\d<\[{])|©|\(c\) *+\d).*?"
    r"(?=all rights reserved|$)"
)
_LIST_MARKER = r"(?md)^[^\p{L}\p{N}\n]*+(?:\d{1,2}[.)]|[a-z]\))[ \t]"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]+"


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in reference texts as ``license_id`` and ``text`` columns."""
    ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license_id": ids, "text": texts}))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``licenses``, the sorted ids of the licences detected in each text, to ``docs``.

    ``known`` maps each reference ``text`` to a ``license_id`` and defaults to `standard_licenses`.
    ``is_license`` is true if the whole document matches a reference text. Otherwise, whole
    paragraphs and lines are matched to find notices, as are consecutive paragraphs that make up a
    full reference text, such as a source file header. A mention within a line does not match.

    Matching ignores case, whitespace, punctuation, list markers, copyright lines and the spelling
    variants in `EQUIVALENTS`, but is otherwise exact. Null or empty texts match no licence.
    Reference texts with a null id or no alphanumeric characters are ignored.
    """
    digests = _build_license_digests(
        standard_licenses(docs.sparkSession) if known is None else known
    )
    if fits_broadcast(digests, measured_bytes):
        digests = F.broadcast(digests)

    segments = rows.let(_normalise_lines("text"), _split_segments)
    matches = (
        docs.select("doc_id", rows.text_hash(), segments.alias("units"))
        .select(
            "doc_id", "text_hash", F.posexplode_outer("units").alias("number", "unit")
        )
        .select(
            "doc_id",
            "text_hash",
            "number",
            _hash_segment(F.col("unit")).alias("digest"),
        )
        .join(digests, "digest")
        .withColumn("start", F.col("number") - F.col("part"))
        .groupBy("doc_id", "text_hash", "license_id", "wording", "n_parts", "start")
        .agg(F.collect_set("part").alias("parts"))
        .filter("size(parts) = n_parts")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.when(F.col("start") == 0, F.col("license_id"))).alias(
                "entire"
            ),
            F.collect_set("license_id").alias("anywhere"),
        )
    )
    joined, annotation_col = rows.join_annotations(docs, matches)
    is_license = F.get(f"{annotation_col}.entire", 0).isNotNull()
    ids = F.coalesce(
        F.when(is_license, F.col(annotation_col)["entire"]),
        f"{annotation_col}.anywhere",
        F.array(),
    )
    return joined.withColumns(
        {"licenses": F.sort_array(ids), "is_license": is_license}
    ).drop(annotation_col)


def _build_license_digests(known: DataFrame) -> DataFrame:
    """Build the digest lookup table, hashing each reference text both whole and per paragraph."""
    normalised = F.col("bare")
    return checkpointed(
        known.filter("license_id IS NOT NULL")
        .select(
            F.col("license_id").cast("string"), _normalise_lines("text").alias("bare")
        )
        .filter(normalised.rlike("[^\n]"))
        .select(
            "license_id",
            F.explode(
                F.array(F.array(normalised), _split_paragraphs(normalised))
            ).alias("parts"),
        )
        .withColumn("parts", F.transform("parts", _hash_segment))
        .selectExpr(
            "license_id",
            "xxhash64(parts) AS wording",
            "size(parts) AS n_parts",
            "posexplode(parts) AS (part, digest)",
        )
        .distinct()
    )


def _normalise_lines(text_col: str) -> Column:
    """Strip copyright notices and list markers, and reduce lines to lowercase alphanumerics."""
    stripped = F.regexp_replace(
        F.lower(text_col), f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", ""
    )
    return F.regexp_replace(
        F.replace(stripped, F.lit(" & "), F.lit("and")), _NON_ALPHANUMERIC, ""
    )


def _split_paragraphs(bare: Column) -> Column:
    return F.array_remove(F.split(F.trim(bare, F.lit("\n")), "\n\n+"), "")


def _split_segments(bare: Column) -> Column:
    """Return the full text, then its paragraphs in order if it has several, then other lines."""

    def build_segments(paragraphs: Column) -> Column:
        paragraph_segments = F.when(F.size(paragraphs) > 1, paragraphs).otherwise(
            F.array()
        )
        return F.concat(
            F.array(bare),
            paragraph_segments,
            F.array_except(F.split(bare, "\n"), paragraphs),
        )

    return rows.let(_split_paragraphs(bare), build_segments)


def _hash_segment(unit: Column) -> Column:
    text = F.replace(unit, F.lit("\n"))
    for variant, canonical in EQUIVALENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # Treat "All rights reserved" as part of the copyright notice when it precedes licence text.
    text = F.regexp_replace(text, "allrightsreserved(?=.)", "")
    # Make the join key non-nullable so Spark does not evaluate it again just to filter out nulls.
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))

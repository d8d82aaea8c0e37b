"""Dropping boilerplate lines through a log-template tree, in built-in functions only.

As in the Drain log parser (He et al., 2017), tokens that look like values are masked, and a tree
of fixed depth sorts lines into *leaves* by their number of tokens and their leading tokens. Drain
then grows a leaf's templates line by line. Here they come from counts, so that no order of lines
matters: a line keeps those tokens that are commonest at their positions in its leaf, and the
others are its variable fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.words import NON_BLANK
from heatledger.session import checkpointed

_WILDCARD = "<*>"

# Numbers, dates, identifiers, mail addresses and links.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


def drop_template_lines(
    docs: DataFrame, min_docs: int = 5, depth: int = 2, similarity: float = 0.6
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_docs`` different texts.

    ``depth`` leading tokens choose the leaf, and at least the share ``similarity`` of a line's
    tokens stays in its template. Tokens are runs of non-blank characters; those with a digit,
    ``@`` or ``://`` all count as one token, unless the line has no others. Copies of a text and
    repeated rows count once, so a much-copied document is not taken for boilerplate.

    Lines end at line feeds, and blank ones are never dropped. ``text`` becomes the other lines,
    and stays null if it was. The result also has ``n_lines``, which is 0 for a null or empty
    text, ``n_dropped``, and the numbers of the ``dropped_lines``, counted from 0.
    """
    if min_docs < 2 or depth < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "Needs min_docs of 2 or more, no negative depth, similarity in (0, 1]."
        )
    n_tokens = F.size("tokens")
    leaf = F.when(n_tokens > 0, F.xxhash64(n_tokens, F.slice("tokens", 1, depth)))
    lines = checkpointed(
        docs.select("doc_id", rows.text_hash(), F.split("text", "\n").alias("lines"))
        .select("doc_id", "text_hash", F.posexplode("lines").alias("number", "line"))
        .withColumn("tokens", _mask_tokens(F.col("line")))
        .withColumns({"leaf": leaf, "shape": F.xxhash64("tokens")})
        .drop("line", "tokens")
    )
    busy_leaves = lines.groupBy("leaf").count().filter(F.col("count") >= min_docs)
    lines = checkpointed(lines.join(busy_leaves.hint("rebalance"), "leaf", "left_semi"))

    templates = _assign_templates(
        _extract_line_patterns(lines, docs), min_docs, similarity
    )
    labelled = lines.join(templates.hint("rebalance"), "shape")
    recurring = (
        labelled.groupBy("template")
        .agg(F.count_distinct("text_hash").alias("n_texts"))
        .filter(F.col("n_texts") >= min_docs)
    )
    drops = (
        labelled.join(recurring.hint("rebalance"), "template", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )
    return _remove_lines(*rows.join_annotations(docs, drops))


def _mask_tokens(line: Column) -> Column:
    tokens = F.regexp_extract_all(line, F.lit(f"{NON_BLANK}+"), 0)
    masked = F.transform(
        tokens,
        lambda t: F.when(t.rlike(_VARIABLE_TOKEN_PATTERN), _WILDCARD).otherwise(t),
    )
    has_both = line.rlike(_VARIABLE_TOKEN_PATTERN) & F.exists(
        tokens, lambda token: ~token.rlike(_VARIABLE_TOKEN_PATTERN)
    )
    return F.when(has_both, masked).otherwise(tokens)


def _extract_line_patterns(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct masked line with its ``tokens``, read from one document, and ``n_texts``."""
    shapes = checkpointed(
        lines.groupBy("leaf", "shape").agg(
            F.count_distinct("text_hash").alias("n_texts"),
            F.min(F.struct("doc_id", "text_hash", "number")).alias("example"),
        )
    )
    wanted = shapes.groupBy("example.doc_id", "example.text_hash").agg(
        F.collect_list(F.struct("example.number", "leaf", "shape", "n_texts")).alias(
            "shapes"
        )
    )

    def with_lines(texts_lines: Column) -> Column:
        return F.transform(
            "shapes", lambda s: s.withField("line", texts_lines[s["number"]])
        )

    return (
        rows.fetch_texts(wanted, docs)
        .select(F.inline(rows.let(F.split("text", "\n"), with_lines)))
        .dropDuplicates(["shape", "leaf", "n_texts", "line"])
        .withColumn("tokens", _mask_tokens(F.col("line")))
    )


def _assign_templates(shapes: DataFrame, min_docs: int, similarity: float) -> DataFrame:
    """The hash of the ``template`` of each shape that has enough common tokens to recur."""
    n_fixed = F.ceil(F.round(F.size("tokens") * similarity, 6)).cast("int")
    fields = (
        shapes.select("leaf", "shape", "n_texts", n_fixed.alias("n_fixed"), "tokens")
        .select("*", F.posexplode("tokens").alias("position", "token"))
        .selectExpr(
            "shape", "n_texts", "n_fixed", "xxhash64(leaf, position, token) AS field"
        )
    )
    support = fields.groupBy("field").agg(F.sum("n_texts").alias("support"))
    common = fields.join(
        support.filter(F.col("support") >= min_docs).hint("rebalance"), "field"
    )
    ranked = (
        common.groupBy("shape", "n_fixed")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "field")), asc=False).alias(
                "ranked"
            )
        )
        .filter("size(ranked) >= n_fixed")
    )
    fixed = F.expr(
        "filter(ranked, each -> each.support >= ranked[n_fixed - 1].support)"
    )
    return ranked.select("shape", F.xxhash64(fixed).alias("template"))


def _remove_lines(joined: DataFrame, drops: str) -> DataFrame:
    numbers = F.coalesce(F.col(drops)["numbers"], F.array().cast("array<int>"))

    def result(lines: Column) -> Column:
        others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        left = F.array_join(F.transform(others, lambda number: lines[number]), "\n")
        return F.struct(
            F.when(F.size(numbers) > 0, left).otherwise(F.col("text")).alias("text"),
            F.when(F.col("text") != "", F.size(lines))
            .otherwise(0)
            .cast("bigint")
            .alias("n_lines"),
            F.size(numbers).cast("bigint").alias("n_dropped"),
            numbers.alias("dropped_lines"),
        )

    return rows.expand_struct(joined, rows.let(F.split("text", "\n"), result)).drop(
        drops
    )

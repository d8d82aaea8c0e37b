"""Mix sources to target weights with weighted fair queueing, using only built-in functions.

Each source is a shuffled queue of documents that restarts when exhausted. Each occurrence of a
document gets a virtual finish time: the cumulative word count of its source divided by the source
weight. The mixture is all occurrences sorted by finish time and truncated at the budget, so any
contiguous range contains the non-exhausted sources in proportion to their weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm import rows
from heatledger.llm.running import with_exclusive_prefix_sums
from heatledger.llm.words import word_count
from heatledger.session import checkpointed


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = checkpointed(
        docs.select("source", F.isnull("source").alias("last")).distinct()
    )
    ranked = with_exclusive_prefix_sums(sources, [], ["last", "source"], rank=F.lit(1))
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


class SourceMixture:
    """A weighted mixture of ``docs``, using the per-``source`` ``weight`` in ``weights``.

    Document size is measured in words, and the budget is ``share`` times the total size. The budget
    is allocated to sources by weight, capped at ``max_epochs`` passes over each source; any excess
    is redistributed to the other sources. Documents are never split: the mixture never exceeds the
    budget, and each source ends within one of its own documents of its target.

    Null is treated as a regular source. Duplicate weights for a source are summed. Sources without
    a positive weight and documents without words are never sampled. Duplicate rows are queued once
    per occurrence. The result is deterministic for the same rows and ``seed``, regardless of
    storage layout.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "The share cannot be negative, and there must be at least one epoch."
            )
        self._docs = docs
        size = word_count("text").alias("size")
        doc_sizes = checkpointed(docs.select(rows.row_key(), "doc_id", "source", size))
        budget = share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
        # Wrap the source in a struct to get a null-safe join key.
        doc_sizes = doc_sizes.withColumn("queue", F.struct("source"))
        shuffled = doc_sizes.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
        order_cols = ["lot", "size", "row_key"]
        queued = with_exclusive_prefix_sums(
            shuffled, ["source"], order_cols, before=F.col("size")
        )
        queued = queued.join(
            _allocate_targets(doc_sizes, weights, budget, max_epochs), "queue"
        )

        # Stop sampling a source once it reaches its target.
        n_epochs = F.ceil(
            F.try_divide(F.col("target") - F.col("before"), "source_size")
        )
        self._queued = checkpointed(
            queued.withColumn(
                "n_turns", F.when(F.col("size") > 0, n_epochs).otherwise(0)
            )
        )
        occurrences = (
            self._queued.filter("n_turns > 0")
            .selectExpr("*", "explode(sequence(0, int(n_turns) - 1)) AS epoch")
            .selectExpr("*", "(epoch * source_size + before + size) / weight AS finish")
        )
        ordered = with_exclusive_prefix_sums(
            occurrences, [], ["finish", *order_cols], spent=F.col("size"), turn=F.lit(1)
        )
        self._turns = ordered.withColumn(
            "served", F.col("spent") + F.col("size") <= budget
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size`` and ``taken`` for each input row.

        ``taken`` is the number of words sampled across all epochs. The ``source_size`` and
        ``target`` columns describe the row's source.
        """
        # Only a document's last occurrence can exceed the budget.
        last_occurrences = self._turns.filter("epoch = n_turns - 1")
        columns = ("doc_id", "source", "size", "source_size", "target")
        return last_occurrences.selectExpr(
            *columns, "(epoch + int(served)) * size AS taken"
        ).union(self._queued.filter("n_turns <= 0").selectExpr(*columns, "0L AS taken"))

    def documents(self) -> DataFrame:
        """Return one row per sampled document occurrence, with its ``epoch`` and ``turn``.

        ``turn`` is a contiguous, zero-based index that gives the read order of the mixture.
        """
        sampled = self._turns.filter("served").select("row_key", "epoch", "turn")
        return rows.fetch_rows(sampled, self._docs)


def _allocate_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each queue's ``source_size``, ``weight`` and ``target``, using water-filling."""
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)").select(
        F.struct("source").alias("queue"), F.col("weight").cast("double")
    )
    sources = checkpointed(
        doc_sizes.select("queue", "size")
        .unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("queue")
        .agg(
            F.sum("size").alias("source_size"),
            F.zeroifnull(F.sum("weight")).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    weighted = sources.filter("weight > 0").withColumn(
        "runs_dry", F.col("cap") / F.col("weight")
    )
    (total_weight,) = weighted.agg(F.zeroifnull(F.sum("weight"))).first()
    cumulative = with_exclusive_prefix_sums(
        weighted, [], ["runs_dry"], given=F.col("cap"), gone=F.col("weight")
    )
    # Take the max: assuming the wrong number of exhausted sources can only underestimate the level.
    remaining_weight = F.greatest(total_weight - F.col("gone"), "weight")
    (level,) = cumulative.agg(
        F.max((budget - F.col("given")) / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", F.least("cap", F.col("weight") * (level or 0.0))
    )

"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.session import checkpointed


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add a column for each named value, holding its sum over the preceding rows in the group.

    Rows are range-partitioned, so a large group is spread over many tasks; only its per-partition
    subtotals are combined across partitions. Null is treated as a regular group key, and ties in
    ``order_cols`` are broken arbitrarily. ``df`` is scanned twice, so it should be cheap to read.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned = checkpointed(partitioned).withColumn(
        "_piece", F.struct("_range", *group_cols)
    )

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    offset_window = Window.partitionBy(
        *(f"_piece.{name}" for name in group_cols)
    ).orderBy("_piece._range")
    offsets = (
        partitioned.groupBy("_piece")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_piece",
            *(sum_preceding(F.col(name), offset_window).alias(name) for name in values),
        )
    )
    local_window = Window.partitionBy("_piece").orderBy(*order_cols)
    totals = {
        name: F.col(name) + sum_preceding(value, local_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, "_piece").withColumns(totals).drop("_piece", "_range")
    )

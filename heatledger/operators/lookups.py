"""Lookup joins that add building parameters and monthly weights of the annual baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.session import fits_broadcast

N_SALT_BUCKETS = 64


def find_skewed_buildings(df: DataFrame) -> list[str]:
    """Return the ids of buildings with more rows in ``df`` than an average shuffle partition.

    There are always fewer such buildings than partitions. Only one column is read, and only counts
    are shuffled.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy("edificio_id").count()
    counts_with_total = counts.rollup("edificio_id").agg(F.sum("count").alias("n"))
    top_counts = counts_with_total.orderBy(F.desc("n"), "edificio_id").head(
        n_partitions + 1
    )
    return [
        building for building, n in top_counts[1:] if n * n_partitions > top_counts[0].n
    ]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed by building, to a lookup with one row per building.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise the join is salted: lookup
    rows for the keys from `find_skewed_buildings` are replicated once per salt, and ``df`` is
    salted by partition id. Unlike a row hash, this also distributes identical rows; unlike a random
    salt, it is stable across task retries. No downstream step reuses the join's partitioning, so
    adaptive query execution can split it further. With a shuffle hash join, each task holds only
    its partition of the lookup and streams any number of ``df`` rows without sorting them.

    ``how`` is 'inner' or 'left'. ``sized_like`` is a cheaper DataFrame with the same skewed
    buildings, used in place of ``df`` for skew detection.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), "edificio_id", how)
    is_skewed = F.col("edificio_id").isin(
        find_skewed_buildings(df if sized_like is None else sized_like)
    )
    n_salts = F.when(is_skewed, N_SALT_BUCKETS).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        salted_lookup.hint("shuffle_hash"), ["edificio_id", "_salt"], how
    ).drop("_salt")


def attach_building_params(
    df: DataFrame,
    params: DataFrame,
    *settings: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``settings`` columns for each building, dropping buildings missing from ``params``.

    A DataFrame with one row per building and day or month has no skewed keys. For a finer grain,
    pass it or its source as ``skewed_like`` so that a large building is not joined in a single task.
    """
    lookup = params.select("edificio_id", *settings)
    if skewed_like is None:
        return df.join(lookup, "edificio_id")
    return join_lookup(df, lookup, sized_like=skewed_like)


def attach_month_weight(
    df: DataFrame, profiles: DataFrame, names: Sequence[str] = ("energy", "co2")
) -> DataFrame:
    """Add ``<name>_weight``, each profile's fraction of the annual total for ``month_start``.

    Months missing from a profile get a null weight. The broadcast side has at most twelve rows.
    """
    weights = (
        profiles.filter("month >= 1 AND month <= 12")
        .groupBy("month")
        .agg(
            *(
                F.max(F.when(F.col("profile") == name, F.col("weight"))).alias(
                    f"{name}_weight"
                )
                for name in names
            )
        )
    )
    return df.join(
        F.broadcast(weights), F.expr("month(month_start) = month"), "left"
    ).drop("month")

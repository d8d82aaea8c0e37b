"""K-means clustering of indoor climates into types such as cold and damp or warm and stuffy."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs, stack_rows
from heatledger.operators.comfort import extract_dwelling
from heatledger.operators.filters import filter_entity_pattern
from heatledger.operators.ranks import exact_median
from heatledger.schemas import DWELLING_KEY, GAUGES
from heatledger.session import checkpointed

_MEDIANS = {f"median_{gauge}": column for gauge, column in GAUGES.items()}

# Restart k-means with another seed if the fraction of unexplained variance exceeds this.
_MAX_UNEXPLAINED_VARIANCE = 0.6
_MAX_INITIALISATIONS = 5


def dwelling_climates(readings: DataFrame) -> DataFrame:
    """Compute the exact all-time median of each gauge for dwellings that have all three gauges.

    Medians are robust to the fault codes that sensors send in place of values.
    """
    gauge_values = extract_dwelling(filter_entity_pattern(readings)).select(
        *DWELLING_KEY, stack_rows(("gauge", "value"), _MEDIANS)
    )
    return (
        exact_median(gauge_values, [*DWELLING_KEY, "gauge"], "value")
        .groupBy(*DWELLING_KEY)
        .agg(
            *named_exprs(
                **{
                    name: f"max(median) FILTER (WHERE gauge = '{name}')"
                    for name in _MEDIANS
                }
            )
        )
        .dropna()
    )


def _fit_best_kmeans(
    features_df: DataFrame, n_clusters: int, total_sum_squares: float, seed: int
) -> KMeansModel:
    candidates = []
    for attempt in range(_MAX_INITIALISATIONS):
        kmeans = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            maxIter=100,
            tol=0.02,
            predictionCol="cluster",
        )
        model = kmeans.fit(features_df)
        n_empty_clusters = n_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_variance = model.summary.trainingCost / total_sum_squares
        if not n_empty_clusters and unexplained_variance <= _MAX_UNEXPLAINED_VARIANCE:
            return model
        candidates.append((n_empty_clusters, unexplained_variance, attempt, model))
    return min(candidates)[-1]


def cluster_climates(
    climates: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``cluster`` to the `dwelling_climates` output using standardised medians."""
    climates = checkpointed(climates)
    stats_exprs = (f"struct(avg({name}), stddev_pop({name}))" for name in _MEDIANS)
    n_rows, n_distinct, *column_stats = climates.selectExpr(
        "count(*)", f"count(DISTINCT {', '.join(_MEDIANS)})", *stats_exprs
    ).first()
    n_clusters = min(n_clusters, n_distinct)
    if n_clusters < 2:
        return climates.withColumn("cluster", F.lit(0))
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEDIANS, column_stats, strict=True)
        if stddev > 0
    ]
    features_df = climates.withColumn("features", array_to_vector(F.array(*z_scores)))
    return (
        _fit_best_kmeans(features_df, n_clusters, n_rows * len(z_scores), seed)
        .transform(features_df)
        .drop("features")
    )

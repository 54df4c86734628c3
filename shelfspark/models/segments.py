"""Segment the SKUs in an assortment using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import map_concurrently
from shelfspark.operators.scoring import SKU_KEY

_FEATURES = ["ln(avg_price)", "ln(velocity)", "avg_review", "freight_ratio"]
_ELIGIBILITY_FILTER = "(avg_price > 0 AND velocity > 0 AND avg_review IS NOT NULL AND freight_ratio IS NOT NULL) IS TRUE"


def segment_skus(
    metrics: DataFrame, num_segments: int = 6, restarts: int = 4
) -> DataFrame:
    """Cluster one category's SKUs by standardised log price, log velocity, review score and freight ratio.

    Runs k-means ``restarts`` times and keeps the model with the lowest training cost. Segments are numbered by
    ascending price. A SKU with a missing feature isn't ``eligible`` and gets a null segment.
    """
    eligible_skus = metrics.filter(_ELIGIBILITY_FILTER)
    stats_sql = [
        f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), NULL))"
        for x in _FEATURES
    ]
    feature_stats = eligible_skus.selectExpr(*stats_sql).first()
    features = [
        (F.expr(x) - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]

    centroids = [[0.0] * len(features)]
    if any(stddev for _, stddev in feature_stats):
        training = eligible_skus.select(
            array_to_vector(F.array(*features)).alias("features")
        )

        def fit(seed: int) -> KMeansModel:
            # The default solver fails if there are fewer distinct points than clusters.
            return KMeans(
                k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row"
            ).fit(training)

        best_model = min(
            map_concurrently(metrics.sparkSession, fit, range(restarts)),
            key=lambda m: m.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    candidates = [
        F.struct(squared_distance(centroid), F.lit(i).alias("segment"))
        for i, centroid in enumerate(centroids, 1)
    ]
    segment = F.when(
        F.expr(_ELIGIBILITY_FILTER), F.array_min(F.array(*candidates)).segment
    )
    return metrics.select(
        *SKU_KEY,
        F.expr(_ELIGIBILITY_FILTER).alias("eligible"),
        segment.alias("segment"),
    )

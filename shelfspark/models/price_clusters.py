"""Derive price bands by clustering each category's sale prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import (
    broadcast_if_small,
    checkpointed,
    join_skewed_lookup,
    stored,
)
from shelfspark.functions.bands import band_for_price, band_rank
from shelfspark.functions.numbers import total
from shelfspark.policy import PriceBands

# Distances within this tolerance count as tied, to allow for floating-point error.
TIE_TOLERANCE = 1e-13


def _centroid(cluster_id: int) -> Column:
    cluster_filter = f"FILTER (WHERE cluster = {cluster_id})"
    return F.expr(
        f"sum(log_price * units) {cluster_filter} / sum(units) {cluster_filter} AS centre_{cluster_id}"
    )


def _nearest_centroid(cluster_ids: range) -> Column:
    """Return the ID of the centroid nearest to ``log_price``, the lowest on ties. Empty clusters have null centroids."""
    distances = {
        cluster_id: f"abs(log_price - centre_{cluster_id})"
        for cluster_id in cluster_ids
    }
    threshold = F.expr(f"least({', '.join(distances.values())})") + TIE_TOLERANCE
    return F.coalesce(
        *[
            F.when(F.expr(distance) <= threshold, cluster_id)
            for cluster_id, distance in distances.items()
        ]
    )


def cluster_price_bands(
    fact: DataFrame, initial_bands: PriceBands, iterations: int = 10
) -> DataFrame:
    """Run k-means on log price within each category, initialising the clusters from the fixed bands.

    Empty clusters are dropped. All categories are fitted together on pre-aggregated counts per price, so the
    cost of an iteration doesn't grow with sales volume.
    """
    sales = (
        fact.filter("price > 0")
        .groupBy("cat", "price", "product_id")
        .agg(F.count("*").alias("units"))
    )
    sales = checkpointed(sales).withColumn("log_price", F.log("price"))
    prices = stored(
        sales.groupBy("cat", "price", "log_price").agg(F.sum("units").alias("units"))
    )

    cluster_ids = range(1, len(initial_bands.names) + 1)
    centroids = [_centroid(cluster_id) for cluster_id in cluster_ids]
    nearest = _nearest_centroid(cluster_ids)
    assignments = prices.withColumn(
        "cluster", band_rank(band_for_price("price", initial_bands), initial_bands)
    )
    for _ in range(iterations - 1):
        assignments = join_skewed_lookup(
            prices, assignments.groupBy("cat").agg(*centroids), "cat"
        ).withColumn("cluster", nearest)

    clusters = (
        sales.join(
            broadcast_if_small(assignments.groupBy("cat").agg(*centroids)), "cat"
        )
        .groupBy("cat", nearest.alias("band_no"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("units").alias("items"),
            F.count_distinct("product_id").alias("skus"),
            total(F.col("price") * F.col("units")).alias("gmv"),
        )
    )
    return clusters.withColumn(
        "band_no", F.row_number().over(Window.partitionBy("cat").orderBy("band_no"))
    )

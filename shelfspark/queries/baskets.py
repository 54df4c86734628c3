"""Market basket queries across all categories."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.numbers import cast_to_double
from shelfspark.operators import baskets
from shelfspark.policy import DEFAULT_POLICY
from shelfspark.queries.inputs import full_fact


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_fact(spark, data_dir, DEFAULT_POLICY, reviews=False)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, for bundling and delisting impact analysis."""
    return baskets.find_product_pairs(_load_sales(spark, data_dir))


def copurchase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-purchased products so they can be retained or delisted as a group."""
    return cast_to_double(
        baskets.find_copurchase_clusters(_load_sales(spark, data_dir)), "cluster_gmv"
    )


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anchor (traffic-driving) products by PageRank on the co-purchase graph."""
    return baskets.rank_anchor_products(basket_product_pairs(spark, data_dir))

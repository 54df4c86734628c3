"""Approximate aggregations using mergeable sketches, whose size doesn't depend on the number of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import month_start

DISTINCT_COUNT_COLUMNS = {
    "skus": "product_id",
    "sellers": "seller_id",
    "orders": "order_id",
}

# 2^13 registers: 8 KiB per sketch and a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """Compute exact units and HyperLogLog sketches of products, sellers and orders per category, band and month."""
    return fact.groupBy("cat", "price_band", month_start("ts").alias("sale_month")).agg(
        F.count("*").alias("items"),
        *[
            F.hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
            for name, key in DISTINCT_COUNT_COLUMNS.items()
        ],
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_sketches`` rows into distinct counts per category and band, and per category as band ``ALL``."""
    with_subtotals = sketches.withColumn(
        "price_band", F.explode(F.array("price_band", F.lit("ALL")))
    )
    return with_subtotals.groupBy("cat", "price_band").agg(
        F.sum("items").alias("items"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in DISTINCT_COUNT_COLUMNS
        ],
    )


def estimate_price_quantiles(
    fact: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate price percentiles per category. Each is an observed price within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("price").cast("double"), probabilities, math.ceil(1 / rank_error)
    )
    summary = (
        fact.filter("price IS NOT NULL")
        .groupBy("cat")
        .agg(F.count("*").alias("items"), quantiles.alias("prices"))
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "prices")
    ).alias("pct", "approx_price")
    return summary.select("cat", "items", by_percentile).select(
        "cat", "pct", "items", "approx_price"
    )


def find_frequent_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product with at least ``min_share`` of its category's units, and none with under half that share.

    A frequent-items sketch per category is merged map-side, which avoids a shuffle by product. Its error
    is well under a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    max_products = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(max_products),
        F.lit(10 * max_products),
    )
    return (
        fact.groupBy("cat")
        .agg(F.count("*").alias("cat_items"), top_k.alias("frequent"))
        .select(
            "cat", "cat_items", F.inline("frequent").alias("product_id", "approx_items")
        )
        .filter(F.col("approx_items") >= F.col("cat_items") * threshold)
        .select("cat", "product_id", "cat_items", "approx_items")
    )

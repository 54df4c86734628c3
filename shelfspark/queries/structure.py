"""Category structure queries: price bands, supply gaps and sales concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import new_output_path, stored
from shelfspark.functions.numbers import cast_to_double
from shelfspark.operators import concentration, sketches, structure
from shelfspark.plans.decisions import band_structure, build_fact
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.inputs import full_fact, policy_fact
from shelfspark.queries.publishing import published
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.tables import replace_table


def price_band_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the matrix of under- and oversupplied price bands for the main and benchmark categories."""
    matrix_df = band_structure(policy_fact(spark, data_dir, policy), policy)
    return published(matrix_df, "price_band_matrix", policy, output_dir)


def benchmark_band_gap(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the main category's SKU share, GMV share and GMV per product with each benchmark's, per price band."""
    matrix_df = band_structure(
        policy_fact(spark, data_dir, policy, reviews=False), policy
    )
    return structure.compute_benchmark_gaps(matrix_df, policy)


def regional_band_matrix(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the main category's price band matrix for each customer state."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    fact_df = build_fact(marketplace, policy.price_bands, [policy.main_category])
    with_state_df = structure.add_customer_state(
        fact_df, marketplace.orders, marketplace.customers
    )
    metrics_df = structure.compute_band_metrics(
        with_state_df, ["customer_state", "price_band"]
    )
    return cast_to_double(
        structure.band_matrix(
            metrics_df, policy.thresholds.gap_ratio, ["customer_state"]
        ),
        "gmv",
    )


def quantile_band_matrix(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each category's band matrix using its own price quartiles instead of the fixed bands."""
    sales_df = stored(
        full_fact(spark, data_dir, policy).select(
            "cat", "product_id", "price", "review_score"
        )
    )
    quartiles_df = structure.add_price_tiles(sales_df, 4).withColumnRenamed(
        "tile", "quartile"
    )
    price_range_aggs = [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    metrics_df = structure.compute_band_metrics(
        quartiles_df, ["cat", "quartile"], *price_range_aggs
    )
    return cast_to_double(
        structure.band_matrix(metrics_df, policy.thresholds.gap_ratio), "gmv"
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign ABC classes to each category's products by cumulative GMV share."""
    return cast_to_double(
        concentration.assign_abc_classes(
            full_fact(spark, data_dir, policy, reviews=False)
        ),
        "gmv",
    )


def seller_concentration(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute seller concentration (top-seller shares and HHI) per category and price band."""
    return cast_to_double(
        concentration.seller_concentration(
            full_fact(spark, data_dir, policy, reviews=False)
        ),
        "gmv",
    )


def approx_band_distincts(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write monthly sketches, then estimate each band's distinct products, sellers and orders from them alone."""
    sketches_df = sketches.monthly_sketches(
        full_fact(spark, data_dir, policy, reviews=False)
    )
    path = f"{output_dir or new_output_path(spark, 'sketches')}/monthly_sketches"
    return sketches.estimate_distinct_counts(replace_table(sketches_df, path))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each category's price percentiles in one pass, as candidate band boundaries."""
    return sketches.estimate_price_quantiles(
        full_fact(spark, data_dir, policy, reviews=False)
    )


def approx_heavy_products(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find heavy hitters: products that account for at least 1% of their category's units sold."""
    return sketches.find_frequent_products(
        full_fact(spark, data_dir, policy, reviews=False)
    )

"""Statistical and ML queries: price elasticity, price bands, review risk, categories, demand and freight."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfspark.execution import checkpointed
from shelfspark.functions.numbers import cast_to_double
from shelfspark.models import freight, review_risk, segments
from shelfspark.models.categories import predict_categories
from shelfspark.models.elasticity import fit_elasticities
from shelfspark.models.forecast import forecast_daily_units
from shelfspark.models.price_clusters import cluster_price_bands
from shelfspark.models.review_effects import fit_review_effects
from shelfspark.operators import pricing
from shelfspark.operators.scoring import compute_sku_metrics
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.inputs import full_fact, main_fact
from shelfspark.sources.marketplace import Marketplace


def _estimate_elasticities(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    return fit_elasticities(
        full_fact(spark, data_dir, policy, reviews=False), policy.price_bands
    )


def price_elasticity_fit(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate price elasticity per category and price band, for comparison with the assumed elasticities."""
    return _estimate_elasticities(spark, data_dir, policy).drop("standard_error")


def price_rise_headroom(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify a 5% price increase as profitable, unprofitable or inconclusive for each category and price band."""
    return pricing.assess_price_rise_headroom(
        _estimate_elasticities(spark, data_dir, policy), policy.price_bands
    )


def natural_price_bands(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive price bands for each category by clustering its sale prices."""
    return cast_to_double(
        cluster_price_bands(
            full_fact(spark, data_dir, policy, reviews=False), policy.price_bands
        ),
        "gmv",
    )


def product_seller_review_effects(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decompose the main category's review scores into product and seller effects, to decide which to delist."""
    return fit_review_effects(main_fact(spark, data_dir, policy))


def poor_review_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    as_of: date = date(2018, 4, 1)
) -> DataFrame:
    """Predict at delivery time which orders from ``as_of`` onward will receive a poor review."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    sales_df = full_fact(spark, data_dir, policy, reviews=False)
    review_threshold = policy.thresholds.hard_review_floor
    return review_risk.predict_poor_review_risk(
        sales_df, marketplace.orders, marketplace.reviews, as_of, review_threshold
    )


def missing_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, so uncategorized products can be included in the fact table."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    return predict_categories(marketplace.products, marketplace.translation)


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    as_of: date = date(2018, 6, 4)
) -> DataFrame:
    """Forecast daily units per category for the four weeks starting at ``as_of``, alongside actuals."""
    return forecast_daily_units(
        full_fact(spark, data_dir, policy, reviews=False), as_of
    )


def sku_segments(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster the main category's SKUs into six segments by price, sales velocity, review score and freight burden."""
    return segments.segment_skus(
        checkpointed(compute_sku_metrics(main_fact(spark, data_dir, policy)))
    )


def expected_freight(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    as_of: date = date(2018, 4, 1)
) -> DataFrame:
    """Compare actual freight from ``as_of`` onward with the freight predicted from product weight and size."""
    products_df = Marketplace.from_parquet(spark, data_dir).products
    return freight.expected_freight(
        full_fact(spark, data_dir, policy, reviews=False), products_df, as_of
    )

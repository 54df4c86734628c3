"""Promotion queries: sales lift, discount cost and customer acquisition."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.numbers import cast_to_double
from shelfspark.operators import campaigns, promotion, shoppers
from shelfspark.plans.decisions import build_fact, build_promotion_review
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.inputs import full_fact, main_fact, policy_fact
from shelfspark.queries.publishing import published
from shelfspark.sources.marketplace import Marketplace


def _load_promo_window_fact(
    fact: Callable[..., DataFrame], spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    return fact(
        spark, data_dir, policy, reviews=False, periods=policy.promotion_windows.both
    )


def promo_review(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the promotion's lift and incremental gross profit per price band, and its ROI on discount cost."""
    review_df = build_promotion_review(
        _load_promo_window_fact(main_fact, spark, data_dir, policy), policy
    )
    return published(review_df, "promo_review", policy, output_dir)


def promo_discount_cost(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the discount cost of each product that sold below its baseline price during the promotion."""
    sales_df = _load_promo_window_fact(main_fact, spark, data_dir, policy)
    return promotion.compute_promo_discount_cost(
        sales_df, policy.promotion_windows
    ).drop("cat")


def weekly_promo_scan(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute weekly lift per category to detect campaigns and post-promotion dips."""
    weekly_lifts_df = campaigns.compute_weekly_lifts(
        full_fact(spark, data_dir, policy, reviews=False)
    )
    return cast_to_double(weekly_lifts_df, "gmv", "baseline_gmv")


def promo_lift_decomposition(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decompose each category's incremental GMV into volume, price and assortment effects."""
    effects_df = campaigns.decompose_lift(
        _load_promo_window_fact(full_fact, spark, data_dir, policy),
        policy.promotion_windows,
    )
    return cast_to_double(effects_df, *effects_df.columns[1:])


def promo_net_of_benchmarks(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the main category's lift net of the general traffic growth seen in its benchmark categories."""
    net_lift_df = campaigns.compute_benchmark_adjusted_lift(
        _load_promo_window_fact(policy_fact, spark, data_dir, policy), policy
    )
    return cast_to_double(net_lift_df, *net_lift_df.columns[1:])


def promo_lift_interval(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a 95% confidence interval for each category's promotion lift."""
    return campaigns.compute_lift_intervals(
        _load_promo_window_fact(full_fact, spark, data_dir, policy),
        policy.promotion_windows,
    )


def entry_band_repurchase(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute cohort repurchase rates by first-purchase price band and whether the promotion acquired the shopper."""
    marketplace = Marketplace.from_parquet(spark, data_dir).without_reviews()
    cohorts_df = shoppers.build_entry_cohorts(
        build_fact(marketplace, policy.price_bands),
        marketplace.orders,
        marketplace.customers,
        policy,
    )
    return cast_to_double(cohorts_df, "later_gmv")

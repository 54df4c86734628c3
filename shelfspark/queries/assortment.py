"""Assortment queries: SKU scores, delisting candidates and sellers shortlisted for expansion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import (
    broadcast_bounded,
    broadcast_if_small,
    join_skewed_lookup,
)
from shelfspark.functions.numbers import cast_to_double
from shelfspark.operators import assortment, reporting, slots
from shelfspark.operators.fulfilment import compute_seller_fulfilment
from shelfspark.operators.scoring import METRIC_COLUMNS, SKU_KEY, compute_score_ranks
from shelfspark.plans.decisions import Assortment
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.inputs import full_fact, load_main_assortment
from shelfspark.queries.publishing import published
from shelfspark.sources.marketplace import Marketplace


def sku_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish each main-category SKU's score, based on GMV, sales velocity, reviews and freight ratio."""
    return published(
        load_main_assortment(spark, data_dir, policy).scorecard,
        "sku_scorecard",
        policy,
        output_dir,
    )


def sku_score_components(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the four normalised components of each score, along with the median-imputed inputs."""
    return load_main_assortment(spark, data_dir, policy).components.drop(
        "cat", "padding", *METRIC_COLUMNS
    )


def delist_list(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the SKUs to delist: those with the lowest scores or consistently poor reviews."""
    return published(
        load_main_assortment(spark, data_dir, policy).delist,
        "delist_list",
        policy,
        output_dir,
    )


def delist_impact(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of SKUs and GMV removed by delisting, grouped by reason."""
    return cast_to_double(
        assortment.delist_impact(load_main_assortment(spark, data_dir, policy).flagged),
        "gmv",
    )


def opportunity_skus(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List highly rated SKUs in undersupplied bands, flagging those whose seller is shortlisted."""
    plan = load_main_assortment(spark, data_dir, policy)
    opportunities_df = assortment.flag_shortlisted(
        plan.opportunities, broadcast_bounded(plan.shortlist)
    )
    return cast_to_double(opportunities_df.drop("cat"), "gmv")


def seller_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the sellers shortlisted for assortment expansion, ranked by GMV from opportunity SKUs."""
    return published(
        load_main_assortment(spark, data_dir, policy).shortlist,
        "seller_shortlist",
        policy,
        output_dir,
    )


def seller_delist_exposure(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the SKUs and GMV each seller would lose to delisting, flagging shortlisted sellers."""
    plan = load_main_assortment(spark, data_dir, policy)
    sellers_df = assortment.flag_shortlisted(
        assortment.compute_seller_exposure(plan.flagged), plan.shortlist
    )
    return cast_to_double(sellers_df.drop("cat"), "gmv", "delisted_gmv")


def seller_fulfilment_scorecard(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report failed orders, late handovers and late deliveries per seller, to vet candidates for expansion."""
    market = Marketplace.from_parquet(spark, data_dir)
    sellers_df = compute_seller_fulfilment(market.items, market.orders, market.reviews)
    shortlist_df = broadcast_bounded(
        load_main_assortment(spark, data_dir, policy).shortlist
    )
    return assortment.flag_shortlisted(
        sellers_df.withColumn("cat", F.lit(policy.main_category)), shortlist_df
    ).drop("cat")


def decision_preview(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top rows of the delist list and the seller shortlist for reporting."""
    plan = load_main_assortment(spark, data_dir, policy)
    return cast_to_double(
        reporting.decision_preview(plan.delist, plan.shortlist, policy.price_bands),
        "gmv",
    )


def all_category_scorecard(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score, rank and flag every SKU in the marketplace within its own category."""
    plan = Assortment(full_fact(spark, data_dir, policy), policy)
    ranked_df = join_skewed_lookup(
        plan.flagged,
        broadcast_if_small(compute_score_ranks(plan.scorecard)),
        ["cat", "score"],
        "left",
    )
    return cast_to_double(
        ranked_df.select(
            "cat", *SKU_KEY, "items", "gmv", "score", "score_rank", "reason"
        ),
        "gmv",
    )


def assortment_slot_plan(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate the slots freed by delisting to the highest-earning undersupplied bands and shortlisted sellers."""
    plan = load_main_assortment(spark, data_dir, policy)
    shortlist_df = broadcast_bounded(plan.shortlist)
    return slots.allocate_slots(
        plan.flagged, plan.supply, shortlist_df, policy.price_bands
    ).drop("cat")

"""Sensitivity, backtest and impact queries for the delist list."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, stored
from shelfspark.functions.dates import start_of_day
from shelfspark.functions.numbers import cast_to_double
from shelfspark.models import demand_transfer
from shelfspark.operators import delisting
from shelfspark.operators.assortment import flag_delisted
from shelfspark.operators.scoring import compute_sku_metrics, weighted_score
from shelfspark.operators.substitutes import find_nearest_substitutes
from shelfspark.plans.decisions import Assortment
from shelfspark.policy import DEFAULT_POLICY, Policy, ScoreWeights
from shelfspark.queries.inputs import full_fact, load_main_assortment, main_fact
from shelfspark.sources.tables import read_table

# Score weights that the sweep evaluates in addition to the policy's own, which are labeled "standard".
ALTERNATIVE_WEIGHTINGS = {
    "equal": ScoreWeights(0.25, 0.25, 0.25, 0.25),
    "sales_led": ScoreWeights(0.5, 0.3, 0.1, 0.1),
    "service_led": ScoreWeights(0.2, 0.1, 0.45, 0.25),
}


def delist_policy_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    alternatives: Mapping[str, ScoreWeights] = ALTERNATIVE_WEIGHTINGS,
    percents: Sequence[int] = (5, 10, 15, 25),
) -> DataFrame:
    """Show how the delist list would change under alternative score weights and percentile cutoffs."""
    assortment = load_main_assortment(spark, data_dir, policy)
    scored_df = assortment.components.withColumn(
        "score", weighted_score(policy.scoring_weights)
    )
    baseline_df = flag_delisted(scored_df, assortment.cutoffs, policy.thresholds)
    weightings = {"standard": policy.scoring_weights, **alternatives}
    sweep_df = delisting.sweep_policies(
        baseline_df, weightings, percents, policy.thresholds
    )
    return cast_to_double(sweep_df, "delisted_gmv")


def delist_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    gmv_budget: float = 0.25,
) -> DataFrame:
    """Delist SKUs iteratively, rescoring the rest each round, until the ``gmv_budget`` share of GMV is exhausted."""
    metrics_df = checkpointed(compute_sku_metrics(main_fact(spark, data_dir, policy)))
    return cast_to_double(
        delisting.delist_iteratively(metrics_df, policy, gmv_budget), "gmv"
    )


def delist_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    as_of: date = date(2018, 1, 1),
) -> DataFrame:
    """Backtest the delist decision: flag SKUs using data from before ``as_of``, then report their subsequent sales."""
    holdout_df = main_fact(spark, data_dir, policy).filter(
        F.col("ts") >= start_of_day(as_of)
    )
    outcomes_df = delisting.backtest(
        load_main_assortment(spark, data_dir, policy, as_of).flagged, holdout_df
    )
    return cast_to_double(outcomes_df.drop("cat"), "gmv_before", "gmv_after")


def delist_substitutes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match each delisted SKU to the closest-priced retained SKU in the same price band."""
    return find_nearest_substitutes(
        load_main_assortment(spark, data_dir, policy).flagged
    ).drop("cat")


def poor_review_causes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify the cause for each SKU delisted for poor reviews: late delivery or the product itself."""
    fact_df = main_fact(spark, data_dir, policy)
    orders_df = read_table(spark, data_dir, "order_headers")
    return delisting.poor_review_causes(fact_df, orders_df, policy.thresholds).drop(
        "cat"
    )


def delist_demand_transfer(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate how much of each delisted SKU's GMV transfers to retained SKUs, based on partner store delistings."""
    rates_df = demand_transfer.estimate_transfer_rates(
        read_table(spark, data_dir, "store_sales")
    )
    return demand_transfer.estimate_transferred_demand(
        load_main_assortment(spark, data_dir, policy).delist, rates_df
    ).drop("cat")


def delist_basket_exposure(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the retained-SKU sales that are at risk because they shared an order with each delisted SKU."""
    fact_df = stored(full_fact(spark, data_dir, policy))
    exposure_df = delisting.compute_basket_exposure(
        Assortment.of_main_category(fact_df, policy).delist, fact_df
    )
    return cast_to_double(exposure_df.drop("cat"), "gmv", "companion_gmv")

"""Fact table loaders for the three category scopes that queries use.

If the data directory contains a materialized ``fact_items`` table, it is read directly and no raw tables are needed.
Otherwise the fact table is built from the raw tables. ``periods`` filters it to the given purchase date ranges.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.decisions import Assortment, build_fact
from shelfspark.plans.stored_fact import StoredFact
from shelfspark.policy import Period, Policy
from shelfspark.sources.marketplace import Marketplace


def _load_fact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    categories: Sequence[str] | None,
    reviews: bool,
    periods: Sequence[Period],
) -> DataFrame:
    if (stored_fact := StoredFact.inside(spark, data_dir)).exists():
        return stored_fact.read(policy.price_bands, categories, periods)
    marketplace = Marketplace.from_parquet(spark, data_dir)
    return build_fact(
        marketplace if reviews else marketplace.without_reviews(),
        policy.price_bands,
        categories,
        periods,
    )


def main_fact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    *,
    reviews: bool = True,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Load the fact table for the main category."""
    return _load_fact(spark, data_dir, policy, [policy.main_category], reviews, periods)


def policy_fact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    *,
    reviews: bool = True,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Load the fact table for the main category and its benchmark categories."""
    return _load_fact(spark, data_dir, policy, policy.categories, reviews, periods)


def full_fact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    *,
    reviews: bool = True,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Load the fact table for all categories that have a translation."""
    return _load_fact(spark, data_dir, policy, None, reviews, periods)


def load_main_assortment(
    spark: SparkSession, data_dir: str, policy: Policy, as_of: date | None = None
) -> Assortment:
    """Load the main category's scored SKUs, using only raw data from before ``as_of`` if it is given."""
    if as_of is None:
        return Assortment.of_main_category(main_fact(spark, data_dir, policy), policy)
    snapshot = Marketplace.from_parquet(spark, data_dir).as_of(as_of)
    return Assortment.of_main_category(
        build_fact(snapshot, policy.price_bands, [policy.main_category]), policy
    )

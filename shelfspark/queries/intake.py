"""Fact table materialization and data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.execution import new_output_path
from shelfspark.functions.numbers import cast_to_double
from shelfspark.operators import integrity
from shelfspark.operators.fact import ITEM_KEY
from shelfspark.plans.decisions import build_fact
from shelfspark.plans.landing import quarantine_items
from shelfspark.plans.stored_fact import StoredFact
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.sources.marketplace import Marketplace


def fact_items(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Materialize and return delivered order items in the policy's categories, with review score and price band.

    ``output_dir`` can then be passed to other queries as their ``data_dir``.
    """
    table = StoredFact.inside(spark, output_dir or new_output_path(spark, "fact"))
    bands = policy.price_bands
    table.replace(
        build_fact(Marketplace.from_parquet(spark, data_dir), bands, policy.categories),
        policy.categories,
    )
    return table.read(bands, policy.categories)


def fact_scope_funnel(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Break down all order items by the filter that excludes them from the fact table, or as in scope."""
    return cast_to_double(
        integrity.build_scope_funnel(
            Marketplace.from_parquet(spark, data_dir), policy.categories
        ),
        "gmv",
    )


def transaction_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, referential integrity violations and missing values in the raw transaction tables."""
    return integrity.audit_integrity(Marketplace.from_parquet(spark, data_dir))


def order_items_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine duplicate, orphaned and invalidly priced order items, and return them with their failure reasons."""
    invalid_df = quarantine_items(
        Marketplace.from_parquet(spark, data_dir),
        output_dir or new_output_path(spark, "screening"),
    )
    return invalid_df.select(*ITEM_KEY, "copies", "reasons", "quarantined")

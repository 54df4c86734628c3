"""Queries for end-to-end decision runs, GMV reconciliation and run manifests."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import map_concurrently, new_output_path, stored
from shelfspark.functions.numbers import cast_to_double
from shelfspark.operators.reconciliation import assert_reconciled
from shelfspark.operators.reporting import build_kpi_summary
from shelfspark.plans.decision_run import (
    run_decisions_from_fact,
    run_all_categories,
    run_decisions,
)
from shelfspark.plans.decisions import (
    RECONCILED_TABLES,
    build_fact,
    build_decision_tables,
    reconcile_tables,
)
from shelfspark.plans.manifests import RUN_MANIFEST, read_manifest
from shelfspark.plans.outputs import publish_tables, read_published
from shelfspark.plans.stored_fact import StoredFact
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.inputs import main_fact, policy_fact
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.tables import union_all

DASHBOARD_TABLES = ("price_band_matrix", "delist_list", "promo_review")


def gmv_reconciliation(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile the decision tables' GMV against the fact table, raising with the check results on a mismatch."""
    fact_df = stored(main_fact(spark, data_dir, policy))
    tables = build_decision_tables(fact_df, policy, RECONCILED_TABLES)
    checks_df = reconcile_tables(fact_df, tables, policy, [policy.main_category])
    assert_reconciled(checks_df)
    return cast_to_double(
        checks_df.drop("cat"), "control_gmv", "output_gmv", "allowed_difference"
    )


def run_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the decision pipeline and flatten its manifest (inputs, outputs and reconciliation) into a single row."""
    output_dir = output_dir or new_output_path(spark, "decisions")
    run_decisions(spark, data_dir, policy, output_dir)
    return read_manifest(spark, output_dir, RUN_MANIFEST).selectExpr(
        "manifest_version",
        "policy_version",
        "main_category",
        "array_join(benchmark_categories, ';') AS benchmark_categories",
        "scope.orders AS scope_orders",
        "scope.fact_rows",
        "outputs.price_band_matrix AS matrix_rows",
        "outputs.sku_scorecard AS scorecard_rows",
        "outputs.delist_list AS delist_rows",
        "outputs.seller_shortlist AS shortlist_rows",
        "outputs.pricing_scenarios AS scenario_rows",
        "outputs.promo_review AS promo_rows",
        "double(reconciliation.scorecard.control_gmv) AS full_gmv",
        "double(reconciliation.promo_window.control_gmv) AS promo_gmv",
        "forall(map_values(reconciliation), outcome -> outcome.passed) AS reconciled",
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard tables and compute the KPIs from the published files."""
    output_dir = output_dir or new_output_path(spark, "decisions")
    fact_df = stored(policy_fact(spark, data_dir, policy))
    tables = build_decision_tables(fact_df, policy, DASHBOARD_TABLES)
    publish_tables(tables, output_dir, policy.price_bands)
    published_dfs = [
        read_published(spark, output_dir, name) for name in DASHBOARD_TABLES
    ]
    return cast_to_double(
        build_kpi_summary(*published_dfs, policy.main_category), "gmv"
    )


def all_category_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build, reconcile and write decision tables for all categories in one run, returning a per-category summary."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    summary_df = run_all_categories(
        marketplace, policy, output_dir or new_output_path(spark, "decisions")
    )
    return cast_to_double(summary_df, "gmv", "promo_gmv")


def stored_fact_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the fact table once, then use it as the only input to a decision run for each policy category."""
    output_dir = output_dir or new_output_path(spark, "decisions")
    stored_fact = StoredFact.inside(spark, output_dir)
    marketplace = Marketplace.from_parquet(spark, data_dir)
    stored_fact.replace(
        build_fact(marketplace, policy.price_bands, policy.categories),
        policy.categories,
    )

    def run_category(category: str) -> DataFrame:
        category_dir = f"{output_dir}/categories/{quote(category, safe='')}"
        outputs_df = run_decisions_from_fact(
            spark, stored_fact.path, policy.deciding_on(category), category_dir
        )
        return outputs_df.select(F.lit(category).alias("main_category"), "*")

    return cast_to_double(
        union_all(
            map_concurrently(spark, run_category, dict.fromkeys(policy.categories))
        ),
        "gmv",
    )

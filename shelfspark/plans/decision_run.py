"""End-to-end decision jobs: read the raw exports and publish six reconciled decision tables and a manifest."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import (
    broadcast_if_small,
    checkpointed,
    map_concurrently,
    stored,
    run_concurrently,
)
from shelfspark.operators import reconciliation
from shelfspark.operators.assortment import compute_score_cutoffs
from shelfspark.operators.scoring import SKU_KEY
from shelfspark.plans import manifests
from shelfspark.plans.decisions import (
    DECISION_TABLES,
    SCORECARD_EXTRACTS,
    build_fact,
    build_decision_tables,
    filter_main_category,
    reconcile_tables,
)
from shelfspark.plans.outputs import summarize_published, publish_tables
from shelfspark.plans.stored_fact import StoredFact
from shelfspark.policy import Policy
from shelfspark.sources.csv_files import csv_sink
from shelfspark.sources.fingerprints import compute_file_fingerprints
from shelfspark.sources.marketplace import Marketplace, locate_exports
from shelfspark.sources.storage import Folder, SmallFile, literal_path, read_small_file
from shelfspark.sources.tables import (
    create_empty_df,
    replace_table,
    union_all,
    write_table,
)

log = logging.getLogger(__name__)


def load_policy(
    spark: SparkSession, policy: Policy | str, margin_sheet: str | None = None
) -> tuple[Policy, list[SmallFile]]:
    """Load the policy if given a path, apply an optional CSV margin sheet, and return it with the files read."""
    files = []
    if not isinstance(policy, Policy):
        files.append(read_small_file(spark, policy))
        policy = Policy.from_json(files[-1].text)
    if margin_sheet:
        files.append(read_small_file(spark, margin_sheet))
        policy = replace(
            policy, price_bands=policy.price_bands.with_margin_sheet(files[-1].text)
        )
    return policy, files


def run_decisions(
    spark: SparkSession,
    input_dir: str,
    policy: Policy | str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
    margin_sheet: str | None = None,
) -> DataFrame:
    """Publish the decision tables for the policy's main category, and return each table's row count and GMV.

    ``policy`` may be the path of a policy file. The fact table is written to ``<output_dir>/fact_items``. If the
    decision tables don't reconcile with it, ``ReconciliationError`` is raised and ``output_dir`` is left
    untouched. A run interrupted while publishing leaves no manifest, and a rerun overwrites all outputs.
    """
    policy, policy_files = load_policy(spark, policy, margin_sheet)
    exports = locate_exports(spark, input_dir, file_names)
    # CSV files alongside the exports are fingerprinted too, even if the run doesn't use them.
    patterns = ["*.csv", *map(literal_path, exports.values())]

    def materialize_fact() -> DataFrame:
        market = Marketplace.from_exports(spark, input_dir, exports)
        return stored(build_fact(market, policy.price_bands, policy.categories))

    fact, fingerprints = run_concurrently(
        spark,
        materialize_fact,
        lambda: checkpointed(compute_file_fingerprints(spark, input_dir, *patterns)),
    )
    log.info(
        "built the fact of %s; deciding under policy %s",
        input_dir,
        policy.policy_version,
    )
    tables = build_decision_tables(fact, policy)
    checks = reconcile_tables(
        filter_main_category(fact, policy), tables, policy, [policy.main_category]
    )
    reconciliation.assert_reconciled(checks)

    def publish_and_summarize() -> DataFrame:
        publish_tables(tables, output_dir, policy.price_bands)
        return checkpointed(summarize_published(spark, output_dir))

    log.info("the decision tables reconcile; publishing them in %s", output_dir)
    manifests.invalidate_manifest(spark, output_dir, manifests.RUN_MANIFEST)
    fact_table = StoredFact.inside(spark, output_dir)
    input_folder = Folder(spark, input_dir)
    output_summary, _ = run_concurrently(
        spark,
        publish_and_summarize,
        lambda: fact_table.replace(fact, policy.categories),
    )
    relative_policy_files = [
        file._replace(path=input_folder.relative(file.path)) for file in policy_files
    ]
    manifest = manifests.run_manifest(
        policy,
        fact,
        manifests.RunSources(relative_policy_files, patterns, fingerprints),
        output_summary,
        checks,
    )
    manifests.write_manifest(manifest, output_dir, manifests.RUN_MANIFEST)
    return output_summary


def run_decisions_from_fact(
    spark: SparkSession,
    fact_path: str,
    policy: Policy,
    output_dir: str,
    analyses: Collection[str] = DECISION_TABLES,
) -> DataFrame:
    """Publish selected decision tables from a stored fact table, and return their main-category row counts and GMV.

    Each analysis reads only the categories and months that it needs. If the tables don't reconcile with the
    fact table, ``ReconciliationError`` is raised and nothing is published.
    """
    if not analyses or not set(analyses) <= set(DECISION_TABLES):
        raise ValueError(f"the analyses must be among {', '.join(DECISION_TABLES)}")
    fact_table = StoredFact(spark, fact_path)
    bands = policy.price_bands
    fact = fact_table.read(bands, policy.categories)
    promo_fact = fact_table.read(
        bands, [policy.main_category], policy.promotion_windows.both
    )
    required_names = {
        *analyses,
        *["sku_scorecard" for name in analyses if name in SCORECARD_EXTRACTS],
    }
    tables = build_decision_tables(fact, policy, required_names, windowed=promo_fact)
    control_fact = (
        promo_fact
        if required_names == {"promo_review"}
        else filter_main_category(fact, policy)
    )
    reconciliation.assert_reconciled(
        reconcile_tables(control_fact, tables, policy, [policy.main_category])
    )

    manifests.invalidate_manifest(spark, output_dir, manifests.RUN_MANIFEST)
    selected_tables = {name: tables[name] for name in analyses}
    publish_tables(selected_tables, output_dir, bands)
    return summarize_published(spark, output_dir, selected_tables, policy.main_category)


def run_all_categories(
    market: Marketplace, policy: Policy, output_dir: str
) -> DataFrame:
    """Build the decision tables for all categories at once, and return a summary with one row per category.

    The six tables are written as Parquet, partitioned by category. A category that fails reconciliation is
    excluded from them and flagged in the summary, which is truncated first and written last.
    """
    spark = market.spark
    if Folder(spark, output_dir).exists("summary"):
        write_table(
            create_empty_df(spark, "cat string, reconciled boolean"),
            f"{output_dir}/summary",
        )
    fact_table = StoredFact.inside(spark, output_dir)
    fact_table.replace(build_fact(market, policy.price_bands), categories=None)
    fact = fact_table.read(policy.price_bands)
    tables = build_decision_tables(fact, policy, every_category=True)
    summary = broadcast_if_small(
        _summarize_categories(tables, reconcile_tables(fact, tables, policy), policy)
    )

    def write_reconciled(name: str) -> None:
        reconciled = tables[name].join(summary.filter("reconciled"), "cat", "left_semi")
        # Rebalancing coalesces a small category into one file and splits a large one across several.
        write_table(
            reconciled.hint("rebalance", "cat"),
            f"{output_dir}/{name}",
            partition_by=["cat"],
        )

    map_concurrently(spark, write_reconciled, tables)
    return replace_table(summary, f"{output_dir}/summary")


def _summarize_categories(
    tables: Mapping[str, DataFrame], checks: DataFrame, policy: Policy
) -> DataFrame:
    summary_inputs = [
        checks,
        tables["price_band_matrix"].select("cat", "band_verdict"),
        tables["sku_scorecard"].selectExpr("cat", "1 AS scored"),
        tables["delist_list"].select("cat", "reason"),
        tables["seller_shortlist"].select("cat", "action"),
        tables["promo_review"].select("cat", "promo_roi_total"),
        compute_score_cutoffs(
            tables["sku_scorecard"], policy.thresholds.delist_percentile
        ),
    ]
    agg_exprs = [
        "max(control_gmv) FILTER (WHERE check_name = 'scorecard') AS gmv",
        "max(control_gmv) FILTER (WHERE check_name = 'promo_window') AS promo_gmv",
        "bool_and(passed) AS reconciled",
        "count_if(band_verdict = 'undersupplied') AS undersupplied_bands",
        "count(scored) AS scorecard_rows",
        "count(reason) AS delisted",
        "count(action) AS shortlisted",
        "max(cutoff) AS cutoff",
        "max(promo_roi_total) AS promo_roi",
    ]
    return (
        union_all(summary_inputs, fill_missing=True)
        .groupBy("cat")
        .agg(*map(F.expr, agg_exprs))
    )


def release_scorecard(
    scorecard: DataFrame, fact: DataFrame, policy: Policy, output_dir: str
) -> tuple[bool, DataFrame]:
    """Publish a precomputed scorecard only if its GMV still reconciles with the fact table.

    Returns whether it was published, and the SKUs with mismatched GMV, which are also written as a
    report to ``<output_dir>/breaks``. A release consists of ``sku_scorecard`` and its ``release.json``.
    """
    tolerance = policy.reconciliation_tolerance
    scorecard, control_gmv = map_concurrently(
        fact.sparkSession,
        checkpointed,
        [scorecard, reconciliation.compute_sku_gmv(fact)],
    )
    mismatches = checkpointed(
        reconciliation.find_scorecard_mismatches(control_gmv, scorecard, tolerance)
    )
    csv_sink(mismatches, f"{output_dir}/breaks", [F.abs("difference").desc(), *SKU_KEY])

    control_totals = control_gmv.withColumnRenamed("gmv", "full_gmv")
    checks = checkpointed(
        reconciliation.reconcile(control_totals, {"scorecard": scorecard}, tolerance)
    )
    passed = checks.filter("NOT passed").isEmpty()
    if passed:
        # Invalidate any previous release first, so that a partially written scorecard never appears released.
        checks.limit(0).write.mode("overwrite").json(f"{output_dir}/release.json")
        csv_sink(scorecard, f"{output_dir}/sku_scorecard")
        checks.write.mode("overwrite").json(f"{output_dir}/release.json")
    return passed, mismatches

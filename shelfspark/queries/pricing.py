"""Pricing and margin queries: scenarios, pricing policy, gross profit and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, new_output_path, run_concurrently
from shelfspark.functions.numbers import cast_to_double, total
from shelfspark.operators import price_history, pricing, whatif
from shelfspark.operators.assortment import delist_impact
from shelfspark.plans.decisions import (
    band_structure,
    build_pricing_scenarios,
    build_promotion_review,
)
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.inputs import (
    full_fact,
    load_main_assortment,
    main_fact,
    policy_fact,
)
from shelfspark.queries.publishing import published
from shelfspark.sources.csv_files import csv_sink
from shelfspark.sources.tables import read_table


def _load_pricing_scenarios(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    return build_pricing_scenarios(
        main_fact(spark, data_dir, policy, reviews=False), policy, amount="price"
    )


def pricing_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the projected GMV and gross profit impact of the policy's price changes for each price band."""
    return published(
        _load_pricing_scenarios(spark, data_dir, policy),
        "pricing_scenarios",
        policy,
        output_dir,
    )


def pricing_pivot(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot gross profit changes to one row per price band and one column per scenario."""
    return pricing.pivot_pricing_scenarios(
        _load_pricing_scenarios(spark, data_dir, policy), policy.pricing
    ).drop("cat")


def pricing_policy(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decide whether to raise or hold prices in each price band, based on its supply and pricing scenarios."""
    band_structure_df = checkpointed(
        band_structure(main_fact(spark, data_dir, policy, reviews=False), policy)
    )
    return pricing.pricing_policy(
        build_pricing_scenarios(band_structure_df, policy),
        band_structure_df,
        policy.price_bands,
    ).drop("cat")


def margin_waterfall(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a waterfall from current to planned gross profit, applying delisting first and then the pricing policy."""
    assortment = load_main_assortment(spark, data_dir, policy)
    band_policies_df = pricing.pricing_policy(
        build_pricing_scenarios(assortment.metrics, policy),
        assortment.supply,
        policy.price_bands,
    )
    return pricing.margin_waterfall(
        assortment.flagged, band_policies_df, policy.pricing, policy.price_bands
    ).drop("cat")


def gross_profit_rollup(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report GMV and assumed gross profit by category, price band and month, with subtotals."""
    rollup_df = pricing.gross_profit_rollup(
        full_fact(spark, data_dir, policy, reviews=False), policy.price_bands
    )
    return cast_to_double(rollup_df, "gmv", "gp")


def trailing_price_discounts(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each order item's discount relative to the product's trailing four-week average price."""
    return price_history.compute_trailing_discounts(
        policy_fact(spark, data_dir, policy, reviews=False)
    )


def whatif_validation(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fill in missing what-if scenario inputs and flag invalid scenarios with their validation errors."""
    baselines_df = (
        main_fact(spark, data_dir, policy, reviews=False)
        .groupBy("price_band")
        .agg(F.sum("price").alias("gmv"))
    )
    resolved_df = whatif.resolve_scenario_inputs(
        read_table(spark, data_dir, "whatif_scenarios"),
        baselines_df,
        policy.price_bands,
    )
    validated_df = whatif.validate_scenarios(resolved_df, policy.price_bands)
    return validated_df.select(
        "scenario_id", "price_band", *whatif.INPUT_COLUMNS, "is_valid", "errors"
    )


def whatif_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate valid scenarios and recommend an action for each; write invalid scenarios to a CSV report."""
    validated_df = checkpointed(whatif_validation(spark, data_dir, policy=policy))
    report_path = f"{output_dir or new_output_path(spark, 'whatif')}/invalid_scenarios"
    csv_sink(validated_df.filter("NOT is_valid"), report_path)
    return whatif.evaluate_valid_scenarios(validated_df, policy.price_bands).select(
        "scenario_id", "price_band", *whatif.OUTCOME_COLUMNS
    )


def whatif_by_seller(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate every scenario per seller, using the seller's GMV in the scenario's price band as the baseline."""
    sales_df = main_fact(spark, data_dir, policy, reviews=False)
    baselines_df = sales_df.groupBy("seller_id", "price_band").agg(
        total("price").alias("gmv")
    )
    scenarios_df = read_table(spark, data_dir, "whatif_scenarios")
    bands = policy.price_bands
    validated_df = whatif.validate_scenarios(
        whatif.resolve_scenario_inputs_per_entity(scenarios_df, baselines_df, bands),
        bands,
    )
    evaluated_df = whatif.evaluate_valid_scenarios(validated_df, bands)
    return evaluated_df.select(
        "seller_id", "scenario_id", "price_band", "base_gmv", *whatif.OUTCOME_COLUMNS
    )


def whatif_presets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate the premium, traffic and promotion presets using the current delist shares and promotion lift.

    Always returns three rows. A preset with out-of-range inputs has ``errors`` populated instead of outcomes.
    """
    promo_periods = policy.promotion_windows.both
    assortment, promo_df = run_concurrently(
        spark,
        lambda: load_main_assortment(spark, data_dir, policy),
        lambda: build_promotion_review(
            main_fact(spark, data_dir, policy, reviews=False, periods=promo_periods),
            policy,
        ),
    )
    bands = policy.price_bands
    baselines_df = assortment.metrics.groupBy("price_band").agg(
        F.sum("gmv").alias("gmv")
    )
    presets_df = whatif.build_preset_scenarios(
        delist_impact(assortment.flagged), promo_df, bands
    )
    evaluated_df = whatif.evaluate_all_scenarios(
        whatif.validate_scenarios(
            whatif.resolve_scenario_inputs(presets_df, baselines_df, bands), bands
        ),
        bands,
    )
    return evaluated_df.select(
        "scenario_name",
        "price_band",
        *whatif.INPUT_COLUMNS,
        "is_valid",
        "errors",
        *whatif.OUTCOME_COLUMNS,
    )

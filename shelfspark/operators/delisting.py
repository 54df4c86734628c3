"""Delist list evaluation: sensitivity analysis, backtesting and basket exposure."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup, stored
from shelfspark.functions.dates import date_of
from shelfspark.functions.numbers import safe_divide, total
from shelfspark.functions.rounding import half_away
from shelfspark.operators.assortment import (
    delist_reason,
    flag_delisted,
    is_poorly_reviewed,
    compute_score_cutoffs,
    score_quantile,
)
from shelfspark.operators.scoring import (
    SKU_KEY,
    add_score_components,
    count_skus_by_score,
    compute_score_statistics,
    sku_scorecard,
    weighted_score,
)
from shelfspark.policy import Policy, Thresholds, ScoreWeights
from shelfspark.sources.tables import build_parameter_grid, union_all


def sweep_policies(
    flagged_components: DataFrame,
    weightings: Mapping[str, ScoreWeights],
    percentiles: Sequence[int],
    thresholds: Thresholds,
) -> DataFrame:
    """Summarize one category's delist list for each weighting and percentile, and compare it with the current list.

    The input is the output of ``add_score_components`` plus the current delist ``reason``. All policies are
    evaluated in two passes over the data.
    """
    score_structs = [
        F.struct(F.lit(name).alias("weighting"), weighted_score(weights).alias("score"))
        for name, weights in weightings.items()
    ]
    scored = flagged_components.select(
        "items", "avg_review", "gmv", "reason", F.inline(F.array(*score_structs))
    )
    cutoff_structs = [
        F.struct(
            F.lit(percentile).alias("delist_pct"),
            score_quantile(percentile / 100).alias("cutoff"),
        )
        for percentile in percentiles
    ]
    # Safe to broadcast: one row per weighting.
    cutoffs = F.broadcast(
        count_skus_by_score(scored, "weighting")
        .groupBy("weighting")
        .agg(F.array(*cutoff_structs).alias("cuts"))
    )

    is_delisted = delist_reason("score", "cutoff", thresholds).isNotNull()
    is_currently_delisted = F.isnotnull("reason")
    outcomes = (
        scored.join(cutoffs, "weighting")
        .select("*", F.inline("cuts"))
        .groupBy("weighting", "delist_pct", "cutoff")
        .agg(
            F.count_if(is_delisted).alias("delisted"),
            total("gmv", is_delisted).alias("delisted_gmv"),
            F.count_if(is_delisted & ~is_currently_delisted).alias("added"),
            F.count_if(~is_delisted & is_currently_delisted).alias("spared"),
        )
    )
    policies = build_parameter_grid(
        scored.sparkSession, weighting=list(weightings), delist_pct=percentiles
    )
    return policies.join(outcomes, policies.columns, "left").fillna(
        0, ["delisted", "delisted_gmv", "added", "spared"]
    )


def delist_iteratively(
    metrics: DataFrame, policy: Policy, gmv_budget: float = 0.25
) -> DataFrame:
    """Delist SKUs from the main category in rounds, rescoring the remaining SKUs each round.

    Stops before a round that selects nothing or would push the removed GMV above the ``gmv_budget`` fraction
    of the initial total. Retained SKUs have a null ``removed_round``. Each round reads only the SKUs retained
    by the previous one, so the total cost is a small multiple of a single scoring pass.
    """
    remaining = metrics.filter(F.col("cat") == policy.main_category)
    remaining_budget = remaining.agg(total("gmv")).first()[0] * Decimal(str(gmv_budget))
    removals = []
    for round_number in count(1):
        # Safe to broadcast: with one category, the statistics and the cutoff are one row each.
        components = add_score_components(
            remaining, F.broadcast(compute_score_statistics(remaining))
        )
        scorecard = sku_scorecard(components, policy.scoring_weights)
        cutoff = F.broadcast(
            compute_score_cutoffs(scorecard, policy.thresholds.delist_percentile)
        )
        flagged = stored(
            flag_delisted(scorecard, cutoff, policy.thresholds).drop("score")
        )

        selected = flagged.filter("reason IS NOT NULL")
        sku_count, selected_gmv = selected.agg(F.count("*"), total("gmv")).first()
        if sku_count == 0 or selected_gmv > remaining_budget:
            break
        remaining_budget -= selected_gmv
        removals.append(
            selected.select(
                *SKU_KEY, "gmv", F.lit(round_number).alias("removed_round"), "reason"
            )
        )
        remaining = flagged.filter("reason IS NULL").drop("reason")
    retained = remaining.selectExpr(
        *SKU_KEY, "gmv", "int(NULL) AS removed_round", "string(NULL) AS reason"
    )
    return union_all([*removals, retained])


def backtest(flagged: DataFrame, later_sales: DataFrame) -> DataFrame:
    """Summarize SKU sales after a past delist decision, by category and ``outcome`` (the delist reason or ``kept``)."""
    later_metrics = later_sales.groupBy("cat", *SKU_KEY).agg(
        F.count("*").alias("later_items"),
        total("price").alias("later_gmv"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("reviewed"),
    )
    return (
        flagged.join(later_metrics, ["cat", *SKU_KEY], "left")
        .groupBy("cat", F.coalesce("reason", F.lit("kept")).alias("outcome"))
        .agg(
            F.count("*").alias("skus"),
            total("gmv").alias("gmv_before"),
            F.count("later_items").alias("skus_selling_after"),
            F.zeroifnull(F.sum("later_items")).alias("items_after"),
            total("later_gmv").alias("gmv_after"),
            safe_divide(F.sum("review_sum"), F.sum("reviewed")).alias("review_after"),
        )
    )


def poor_review_causes(
    fact: DataFrame, orders: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Classify SKUs that fail the hard review rule by cause: ``delivery`` if their on-time units would pass."""
    is_late = date_of("order_delivered_customer_date") > date_of(
        "order_estimated_delivery_date"
    )
    on_time_review = F.col("on_time_review")
    review_floor = thresholds.hard_review_floor
    cause = (
        F.when(on_time_review >= review_floor, "delivery")
        .when(on_time_review < review_floor, "product")
        .otherwise("unknown")
    )
    return (
        fact.join(orders.select("order_id", is_late.alias("late")), "order_id")
        .groupBy("cat", *SKU_KEY)
        .agg(
            F.count("*").alias("items"),
            half_away(F.avg("review_score"), 2).alias("avg_review"),
            F.expr("count_if(late) AS late_items"),
            F.expr("count_if(NOT late) AS on_time_items"),
            half_away(F.expr("avg(review_score) FILTER (WHERE late)"), 2).alias(
                "late_review"
            ),
            half_away(F.expr("avg(review_score) FILTER (WHERE NOT late)"), 2).alias(
                "on_time_review"
            ),
        )
        .filter(is_poorly_reviewed(thresholds))
        .drop("items", "avg_review")
        .withColumn("cause", cause)
    )


def compute_basket_exposure(delist: DataFrame, fact: DataFrame) -> DataFrame:
    """For each delisted SKU, compute the GMV of retained SKUs from any category bought in the same orders.

    ``companion_gmv`` is the full amount. ``attributed_gmv`` splits each order's amount evenly across its
    delisted SKUs, so it can be summed without double counting.
    """
    lines = fact.groupBy("order_id", "cat", *SKU_KEY).agg(total("price").alias("gmv"))
    lines = checkpointed(
        join_skewed_lookup(
            lines, delist.select("cat", *SKU_KEY, "reason"), ["cat", *SKU_KEY], "left"
        )
    )
    is_retained = F.isnull("reason")
    baskets = lines.groupBy("order_id").agg(
        F.count("reason").alias("delisted"),
        F.bool_or(is_retained).alias("mixed"),
        total("gmv", is_retained).alias("companions"),
    )
    return (
        join_skewed_lookup(
            lines.filter(~is_retained), baskets.filter("delisted > 0"), "order_id"
        )
        .groupBy("cat", *SKU_KEY, "reason")
        .agg(
            total("gmv").alias("gmv"),
            F.count("*").alias("orders"),
            F.count_if("mixed").alias("mixed_orders"),
            total("companions").alias("companion_gmv"),
            F.sum(safe_divide("companions", "delisted")).alias("attributed_gmv"),
        )
    )


def diff_delist_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the SKUs that were added, were removed or changed reason between two delist lists."""
    before = old.selectExpr(*SKU_KEY, "reason AS old_reason", "score AS old_score")
    after = new.selectExpr(*SKU_KEY, "reason AS new_reason", "score AS new_score")
    change_kind = (
        F.when(F.isnull("old_reason"), "added")
        .when(F.isnull("new_reason"), "removed")
        .otherwise("reason_changed")
    )
    changed = before.join(after, SKU_KEY, "full").filter(
        "old_reason IS DISTINCT FROM new_reason"
    )
    return changed.select(
        *SKU_KEY,
        change_kind.alias("change_kind"),
        "old_reason",
        "new_reason",
        "old_score",
        "new_score"
    )

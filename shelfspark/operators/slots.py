"""Reallocation of the assortment slots freed by delisting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed
from shelfspark.functions.bands import band_margin
from shelfspark.functions.numbers import safe_divide, total
from shelfspark.operators.assortment import flag_shortlisted
from shelfspark.operators.ordering import replicate_rows, add_running_totals
from shelfspark.policy import PriceBands


def allocate_slots(
    flagged_skus: DataFrame,
    supply: DataFrame,
    shortlist: DataFrame,
    bands: PriceBands,
    range_elasticity: float = 0.5,
    seller_growth: float = 1.0,
    profit_weight: float = 0.5,
) -> DataFrame:
    """Allocate each category's freed slots, one per delisted SKU, to the recipients with the highest marginal value.

    A recipient is a shortlisted seller in an undersupplied band, or that band's ``open_sourcing`` pool of
    all other sellers, which has a null ``seller_id``. Its GMV is assumed to scale with its retained SKU
    count to the power ``range_elasticity``, giving diminishing returns. A slot's value is a weighted average
    of incremental gross profit (``profit_weight``) and incremental GMV. A seller's SKU count in a band grows
    by at most ``seller_growth`` times its current size, and a band grows only until its share of SKUs reaches
    its share of GMV. These constraints are nested, so greedy allocation is optimal. Slots with no eligible
    recipient are reported as ``unassigned``, so a category's slots sum to its delisted SKU count.
    """
    if not 0 < range_elasticity <= 1:
        raise ValueError("range_elasticity must be above 0 and at most 1")
    holders = checkpointed(_aggregate_slot_holders(flagged_skus, shortlist))

    slots = replicate_rows(
        _find_eligible_recipients(holders, supply, seller_growth), "capacity", "slot"
    )
    size_ratio = F.expr("1 + slot / kept_skus")
    prev_size_ratio = F.expr("1 + (slot - 1) / kept_skus")
    marginal_growth = size_ratio**range_elasticity - prev_size_ratio**range_elasticity
    added_gmv = F.col("kept_gmv") * marginal_growth
    added_gp = added_gmv * band_margin("price_band", bands)
    value = added_gp * profit_weight + added_gmv * (1 - profit_weight)
    selected = slots.withColumns(
        {"added_gmv": added_gmv, "added_gp": added_gp, "value": value}
    )

    order_by = [F.desc("value"), "price_band", "seller_id", "slot"]
    for keys, limit in [(["cat", "price_band"], "band_room"), (["cat"], "freed_slots")]:
        selected = (
            add_running_totals(selected, keys, order_by, {"taken": F.lit(1)})
            .filter(f"taken <= {limit}")
            .drop("taken")
        )
    recipient = (
        F.when(F.isnull("seller_id"), "open_sourcing")
        .otherwise("shortlisted_seller")
        .alias("recipient")
    )
    plan = checkpointed(
        selected.groupBy(
            "cat", recipient, "price_band", "seller_id", "kept_skus", "kept_gmv"
        ).agg(
            F.count("*").alias("slots"),
            F.sum("added_gmv").alias("added_gmv"),
            F.sum("added_gp").alias("added_gp"),
        )
    )
    slot_deltas = holders.selectExpr("cat", "freed AS slots").unionByName(
        plan.selectExpr("cat", "-slots AS slots")
    )
    unassigned = slot_deltas.groupBy("cat").agg(
        F.lit("unassigned").alias("recipient"), F.sum("slots").alias("slots")
    )
    return plan.unionByName(
        unassigned.filter("slots > 0"), allowMissingColumns=True
    ).fillna(0)


def _aggregate_slot_holders(flagged_skus: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Aggregate retained SKUs, retained GMV and freed slots per band and shortlisted seller, pooling all others."""
    is_retained = F.isnull("reason")
    return (
        flag_shortlisted(flagged_skus, shortlist)
        .groupBy(
            "cat",
            "price_band",
            F.when(F.col("shortlisted"), F.col("seller_id")).alias("seller_id"),
        )
        .agg(
            F.count_if(is_retained).alias("kept_skus"),
            total("gmv", is_retained).cast("double").alias("kept_gmv"),
            F.count_if(~is_retained).alias("freed"),
        )
    )


def _find_eligible_recipients(
    holders: DataFrame, supply: DataFrame, seller_growth: float
) -> DataFrame:
    """Return the slot holders in undersupplied bands, with their recipient, band and category capacity limits."""
    by_cat = Window.partitionBy("cat")
    by_band = Window.partitionBy("cat", "price_band")
    total_skus = F.sum(F.col("kept_skus") + F.col("freed")).over(by_cat)
    target_skus = F.floor(
        total_skus
        * safe_divide(F.sum("kept_gmv").over(by_band), F.sum("kept_gmv").over(by_cat))
    )
    limits = {
        "freed_slots": F.sum("freed").over(by_cat),
        "band_room": target_skus - F.sum("kept_skus").over(by_band),
    }
    seller_limit = F.when(
        F.isnotnull("seller_id"), F.ceil(F.col("kept_skus") * seller_growth)
    )
    return (
        holders.withColumns(limits)
        .join(
            supply.filter("band_verdict = 'undersupplied'"),
            ["cat", "price_band"],
            "left_semi",
        )
        .withColumn("capacity", F.least("freed_slots", "band_room", seller_limit))
        .filter("kept_gmv > 0 AND capacity > 0")
        .drop("freed")
    )

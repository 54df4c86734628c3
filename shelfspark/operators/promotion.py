"""Promotion analysis: sales lift over the baseline, discount cost and ROI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import in_period, in_any_period
from shelfspark.functions.numbers import (
    INFINITY,
    decimal_literal,
    percent_change,
    safe_divide,
)
from shelfspark.functions.rounding import half_even
from shelfspark.operators.fact import with_band_margins
from shelfspark.policy import Period, PriceBands, PromotionWindows


def filter_promo_windows(fact: DataFrame, windows: PromotionWindows) -> DataFrame:
    """Filter sales to the event and baseline periods."""
    return fact.filter(in_any_period("ts", windows.both))


def promo_window(fact: DataFrame, period: Period) -> DataFrame:
    """Aggregate units, GMV and distinct orders per category and band within a period."""
    return (
        fact.filter(in_period("ts", period))
        .groupBy("cat", "price_band")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("gmv"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def compute_promo_baseline(fact: DataFrame, windows: PromotionWindows) -> DataFrame:
    """Compute weekly averages of the ``promo_window`` metrics over the baseline period."""
    return promo_window(fact, windows.baseline).select(
        "cat",
        "price_band",
        (F.col("items") / windows.baseline_weeks).alias("items_wk"),
        (F.col("gmv") / decimal_literal(windows.baseline_weeks)).alias("gmv_wk"),
        (F.col("orders") / windows.baseline_weeks).alias("orders_wk"),
    )


def product_windows(fact: DataFrame, windows: PromotionWindows) -> DataFrame:
    """Aggregate each product's event units, plus its priced units and GMV in both the event and the baseline."""
    in_event = in_period("ts", windows.event)
    price = F.col("price")
    event_price = F.when(in_event, price)
    baseline_price = F.when(in_period("ts", windows.baseline), price)
    return (
        filter_promo_windows(fact, windows)
        .groupBy("cat", "product_id")
        .agg(
            F.count_if(in_event).alias("event_items"),
            F.count(event_price).alias("event_priced"),
            F.sum(event_price).alias("event_gmv"),
            F.count(baseline_price).alias("baseline_priced"),
            F.sum(baseline_price).alias("baseline_gmv"),
        )
    )


def compute_promo_discount_cost(
    fact: DataFrame, windows: PromotionWindows
) -> DataFrame:
    """Compute each discounted product's cost: its mean price drop from baseline to event, times event units."""
    # Cross-multiply to compare the means exactly, so rounding error can't make equal means look like a discount.
    scaled_price_drop = F.expr(
        "baseline_gmv * event_priced - event_gmv * baseline_priced"
    )
    price_drop = safe_divide(
        safe_divide(scaled_price_drop, "event_priced"), "baseline_priced"
    )
    return (
        product_windows(fact, windows)
        .filter(scaled_price_drop > 0)
        .select(
            "cat",
            "product_id",
            safe_divide("baseline_gmv", "baseline_priced").alias("baseline_price"),
            safe_divide("event_gmv", "event_priced").alias("event_price"),
            "event_items",
            (price_drop * F.col("event_items")).alias("discount_cost"),
        )
    )


def compute_promo_lift(
    event: DataFrame, baseline: DataFrame, bands: PriceBands
) -> DataFrame:
    """Compute lift and incremental GMV and gross profit per band sold in the event; null without a baseline."""
    joined = with_band_margins(
        event.join(baseline, ["cat", "price_band"], "left"), bands
    )
    incremental_gmv = F.bround(F.col("gmv") - F.col("gmv_wk"), 2)
    return joined.withColumns(
        {
            "gmv_lift_pct": half_even(percent_change("gmv", "gmv_wk"), 1),
            "incr_gmv": incremental_gmv,
            "incr_gp": F.bround(incremental_gmv * F.col("assumed_margin_rate"), 2),
        }
    )


def promo_roi(lift: DataFrame, discounts: DataFrame) -> DataFrame:
    """Add each category's ROI (incremental gross profit / discount cost); infinite if nothing was discounted."""
    costs = discounts.groupBy("cat").agg(F.sum("discount_cost").alias("cost"))
    incremental_gp = F.zeroifnull(F.sum("incr_gp").over(Window.partitionBy("cat")))
    roi = F.coalesce(half_even(safe_divide(incremental_gp, "cost"), 2), F.lit(INFINITY))
    return lift.join(costs, "cat", "left").select(
        *lift.columns, roi.alias("promo_roi_total")
    )

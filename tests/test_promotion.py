"""Tests for the promotion review and lift confidence intervals."""

import numpy as np

from shelfspark.operators import promotion
from shelfspark.operators.campaigns import compute_lift_intervals
from shelfspark.plans.decisions import build_promotion_review
from shelfspark.policy import DEFAULT_POLICY, PriceBands, PromotionWindows
from tests.builders import create_df, rows, sales

EVENT, BASELINE = "2017-11-24", "2017-11-01"


def test_lift_and_roi_match_worked_example(spark):
    band_totals = [
        ("c", "low", 796.65, 99.54),
        ("c", "mid", 1318.65, 656.7175),
        ("c", "mid_high", 4026.15, 1630.23),
        ("c", "high", 7809.57, 2287.205),
    ]
    totals_df = create_df(
        spark,
        "cat string, price_band string, gmv decimal(28,2), gmv_wk decimal(30,4)",
        band_totals,
    )
    lift_df = promotion.compute_promo_lift(
        totals_df.drop("gmv_wk"), totals_df.drop("gmv"), PriceBands()
    )
    review_df = promotion.promo_roi(
        lift_df, create_df(spark, "cat string, discount_cost double", [("c", 204.13)])
    )
    assert rows(
        review_df,
        "price_band",
        "gmv_lift_pct",
        "incr_gmv",
        "incr_gp",
        "promo_roi_total",
    ) == [
        ("high", 241.4, 5522.36, 2208.94, 16.52),
        ("low", 700.3, 697.11, 139.42, 16.52),
        ("mid", 100.8, 661.93, 185.34, 16.52),
        ("mid_high", 147.0, 2395.92, 838.57, 16.52),
    ]


def test_review_includes_only_event_bands_and_roi_is_infinite_without_discount(spark):
    sales_df = sales(spark, {"ts": EVENT, "price": 60}, {"ts": BASELINE, "price": 10})
    review_df = build_promotion_review(sales_df, DEFAULT_POLICY)
    assert rows(
        review_df, "price_band", "gmv_wk", "gmv_lift_pct", "promo_roi_total"
    ) == [("mid_high", None, None, float("inf"))]


def test_discount_cost_skips_equal_mean_prices_and_counts_null_price_units(spark):
    undiscounted_sales = [
        {"ts": BASELINE, "price": price} for price in (0.1, 0.2, 0.3)
    ] + [{"ts": EVENT, "price": 0.2}]
    discounted_sales = [
        {"product_id": "cut", "ts": ts, "price": price}
        for ts, price in [(BASELINE, 9), (EVENT, 7), (EVENT, None)]
    ]
    costs_df = promotion.compute_promo_discount_cost(
        sales(spark, *undiscounted_sales, *discounted_sales), PromotionWindows()
    )
    assert rows(costs_df, "product_id", "event_items", "discount_cost") == [
        ("cut", 2, 4.0)
    ]


def test_about_95_percent_of_intervals_cover_the_true_lift(spark):
    rng = np.random.default_rng(0)
    orders = [
        {"cat": str(trial), "ts": ts, "price": round(price, 2)}
        for trial in range(300)
        for ts, expected_orders in [(EVENT, 60), (BASELINE, 120)]
        for price in rng.lognormal(3, 0.5, rng.poisson(expected_orders))
    ]
    intervals = rows(
        compute_lift_intervals(sales(spark, *orders), PromotionWindows()),
        "ratio_low",
        "ratio_high",
    )
    assert 0.91 <= np.mean([low <= 2 <= high for low, high in intervals]) <= 0.98

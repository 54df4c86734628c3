"""Tests for pricing scenarios, what-if analysis and price history."""

import pytest

from shelfspark.operators import pricing, whatif
from shelfspark.operators.price_history import compute_trailing_discounts
from shelfspark.plans.decisions import build_pricing_scenarios
from shelfspark.policy import DEFAULT_POLICY, Policy, PriceBands, PricingGrid
from shelfspark.sources.schemas import SCENARIO_SCHEMA
from tests.builders import create_df, rows, sales

BANDS = PriceBands()


def create_band_sales_df(spark, **gmv_by_band):
    return create_df(
        spark,
        "cat string, price_band string, gmv decimal(28,2)",
        [("c", *band) for band in gmv_by_band.items()],
    )


def test_pricing_scenarios_match_worked_example(spark):
    band_sales_df = create_band_sales_df(
        spark, low=18866.50, mid=70952.24, mid_high=140674.21, high=385135.74
    )
    scenarios_df = build_pricing_scenarios(band_sales_df, DEFAULT_POLICY)
    assert rows(scenarios_df.select("base_gp").distinct()) == [
        (3773.30,),
        (19866.63,),
        (49235.97,),
        (154054.30,),
    ]
    price_changes_df = scenarios_df.filter("price_move <> '+0%'")
    assert rows(
        price_changes_df.select("price_move", "elasticity", "gmv_chg_pct").distinct()
    ) == [
        ("+5%", -1.6, -3.4),
        ("+5%", -1.2, -1.3),
        ("+5%", -0.8, 0.8),
        ("-5%", -1.6, 2.6),
        ("-5%", -1.2, 0.7),
        ("-5%", -0.8, -1.2),
    ]
    # -7.25 and 5.75 in the high band are exact rounding ties.
    assert rows(
        pricing.pivot_pricing_scenarios(scenarios_df, DEFAULT_POLICY.pricing).drop(
            "cat"
        )
    ) == [
        ("high", "room_to_raise", -9.0, -7.2, -5.5, 0, 0, 0, 8.0, 5.8, 3.5),
        ("low", "room_to_raise", -22.0, -20.5, -19.0, 0, 0, 0, 20.0, 17.5, 15.0),
        ("mid", "room_to_raise", -14.6, -12.9, -11.3, 0, 0, 0, 13.1, 10.8, 8.4),
        ("mid_high", "room_to_raise", -10.9, -9.1, -7.4, 0, 0, 0, 9.7, 7.4, 5.1),
    ]


def test_band_is_price_sensitive_if_profit_falls_at_any_elasticity_or_gmv_is_zero(
    spark,
):
    policy = Policy(price_bands=PriceBands(margins=(0.2, 0.28, 0.35, 0.8)))
    verdicts_df = build_pricing_scenarios(
        create_band_sales_df(spark, low=100, mid=0, high=100), policy
    ).select("price_band", "verdict")
    assert dict(rows(verdicts_df)) == {
        "low": "room_to_raise",
        "mid": "price_sensitive",
        "high": "price_sensitive",
    }
    assert verdicts_df.distinct().count() == 3


def test_custom_grid_determines_labels_and_pivot_columns(spark):
    grid = PricingGrid(price_moves=(-0.1, 0.025, 0.05), elasticities=(-2, -1.25))
    scenarios_df = build_pricing_scenarios(
        create_band_sales_df(spark, low=100), Policy(pricing=grid)
    )
    assert rows(scenarios_df.select("price_move").distinct()) == [
        ("+2.5%",),
        ("+5%",),
        ("-10%",),
    ]
    assert pricing.pivot_pricing_scenarios(scenarios_df, grid).columns[3:] == (
        "down10_e20 down10_e12p5 up2p5_e20 up2p5_e12p5 up_e20 up_e12p5".split()
    )


def validated(spark, *scenarios: dict):
    records = [
        {"scenario_id": n, "price_band": "high", **scenario}
        for n, scenario in enumerate(scenarios)
    ]
    scenarios_df = create_df(spark, SCENARIO_SCHEMA, records)
    return whatif.validate_scenarios(
        whatif.resolve_scenario_inputs(
            scenarios_df, create_band_sales_df(spark, low=18866, high=385136), BANDS
        ),
        BANDS,
    )


def test_whatif_outcomes_match_worked_examples(spark):
    scenarios_df = validated(
        spark,
        {"price_move": 0.05},
        {"price_band": "low", "elasticity": -1.6},
        {"traffic_lift": 1.98, "promo_discount": 0.02},
    )
    amount_columns = ["scenario_gmv", "scenario_gp", "promo_gmv", "promo_gp"]
    actual = rows(
        whatif.evaluate_valid_scenarios(scenarios_df, BANDS),
        "scenario_id",
        *amount_columns
    )
    assert actual == [
        pytest.approx((0, 380129.23, 162912.53, 343636.83, 147272.93), abs=0.005),
        pytest.approx((1, 18866.00, 3773.20, 17054.86, 3410.97), abs=0.005),
        pytest.approx((2, 385136.00, 154054.40, 1016775.06, 394259.72), abs=0.005),
    ]


def test_whatif_decision_uses_first_matching_rule(spark):
    cases = [
        ({"price_move": 0.05, "promo_discount": 0.5}, "raise_and_monitor", False),
        ({"price_band": "low", "price_move": 0.05}, "hold_for_traffic", True),
        ({"price_move": 0.9, "traffic_lift": 1.0}, "margin_erosion", True),
        ({"promo_discount": 0.41}, "margin_erosion", True),
        ({"traffic_lift": 0.1}, "traffic_first", False),
        ({"price_band": "low", "promo_discount": 0.2}, "delist", False),
        ({"delist_share": 0.35, "affected_gmv_share": 0.25}, "delist", False),
        ({"affected_gmv_share": 0.0}, "pilot_first", True),
    ]
    decisions_df = whatif.evaluate_valid_scenarios(
        validated(spark, *[case[0] for case in cases]), BANDS
    )
    assert rows(decisions_df, "scenario_id", "decision", "cautious") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_invalid_scenarios_report_all_errors_and_are_not_evaluated(spark):
    scenarios_df = validated(
        spark,
        {"margin_rate": 0.9, "promo_discount": 12.0, "base_gmv": 0.0},
        {"delist_share": float("nan")},
        {"price_band": "High"},
        {"price_band": "mid"},
    )
    assert [errors for _, errors in rows(scenarios_df, "scenario_id", "errors")] == [
        "base_gmv;margin_rate;promo_discount",
        "not_finite",
        "price_band;not_finite",
        "not_finite",
    ]
    assert whatif.evaluate_valid_scenarios(scenarios_df, BANDS).isEmpty()


def test_trailing_window_includes_lower_bound_and_excludes_current_sale(spark):
    sales_df = sales(
        spark,
        {"ts": "2017-10-01", "price": 20.01},
        {"ts": "2017-10-01", "price": 20.00},
        {"ts": "2017-10-29", "price": 10},
        {"ts": "2017-10-29 00:00:00.000001", "price": 30},
    )
    assert rows(
        compute_trailing_discounts(sales_df),
        "order_id",
        "history_items",
        "reference_price",
        "discount",
    ) == [
        ("o0", 0, None, None),
        ("o1", 0, None, None),
        ("o2", 2, 20.005, 10.0),
        ("o3", 1, 10.0, 0.0),
    ]

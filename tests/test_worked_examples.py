"""Tests that queries on a small synthetic marketplace and ledger match hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import campaigns
from shelfspark.plans.decisions import Assortment
from shelfspark.policy import DEFAULT_POLICY, Policy, Thresholds
from shelfspark.queries.catalog import QUERIES
from tests.awkward_data import write_input_tables
from tests.builders import create_df, rows, sales, settings

BASELINE = datetime(2017, 10, 23)
EVENT = datetime(2017, 11, 24)
LATER = datetime(2018, 1, 21)
# Fields: order ID, customer, state, purchase time, review score, late flag, and items as (product, seller, price).
ORDERS = [
    ("o1", "ann", "AA", BASELINE, 5, False, [("pot", "s1", 200), ("cup", "s2", 10)]),
    ("o2", "bob", "AA", EVENT, 5, False, [("pot", "s1", 150), ("pot", "s1", 150)]),
    ("o3", "cyd", "BB", EVENT, 1, True, [("cup", "s2", 10)] * 3),
    ("o4", "ann", "AA", LATER, 4, False, [("mug", "s1", 20), ("pan", "s3", 40)]),
    ("o5", "dee", "BB", BASELINE, 3, False, [("bed", "s3", 400)]),
    ("o6", "eve", "BB", EVENT, 3, False, [("rug", "s3", 200)]),
]
# Resulting SKU metrics for the main category:
#   pot  high  3 units  GMV 500  velocity 1.5  review 5  score .35 + .125 + .25 + .15    = .875
#   cup  low   4 units  GMV  40  velocity 2    review 2  score .35/24 + .25 + 0 + .15    = .4146  poor reviews
#   pan  mid   1 unit   GMV  40  velocity 1    review 4  score .35/24 + 0 + .25*2/3 + .15 = .3312
#   mug  low   1 unit   GMV  20  velocity 1    review 4  score 0 + 0 + .25*2/3 + .15     = .3167  low score
PRODUCT_CATEGORIES = {
    "pot": "casa",
    "cup": "casa",
    "pan": "casa",
    "mug": "casa",
    "bed": "cama",
    "rug": "cama",
    "odd": "x",
}
CLAIMS = [
    ("C1", "S1; S2", None),
    ("C2", "S2;S9", "H1"),
    ("C3", None, " H1 "),
    ("C3", "", "H1;H9"),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    def make_item(
        order_id: str,
        item_id: int,
        product: str,
        seller: str,
        price: int,
        purchased_at: datetime = LATER,
    ) -> tuple:
        return (
            order_id,
            item_id,
            product,
            seller,
            purchased_at + timedelta(1),
            Decimal(price),
            Decimal(0),
        )

    def make_header(
        order_id: str, status: str, purchased_at: datetime, is_late: bool
    ) -> tuple:
        shipped_at, delivered_at, due_at = (
            purchased_at + timedelta(days) for days in (1 + is_late, 5 + is_late, 5)
        )
        return (
            order_id,
            f"c-{order_id}",
            status,
            purchased_at,
            None,
            shipped_at,
            delivered_at,
            due_at,
        )

    out_of_scope_items = [
        make_item("gone", 1, "pot", "s1", 7),
        make_item("void", 1, "pot", "s1", 9),
        *[make_item("o1", 9, "odd", "s2", 5)] * 2,
    ]
    tables = {
        "order_items": [
            make_item(o[0], n, *item, o[3])
            for o in ORDERS
            for n, item in enumerate(o[6])
        ]
        + out_of_scope_items,
        "order_headers": [
            *(make_header(o[0], "delivered", o[3], o[5]) for o in ORDERS),
            make_header("void", "canceled", LATER, True),
        ],
        "order_reviews": [
            (f"r-{o[0]}", o[0], o[4], None, None, None, o[3] + timedelta(7))
            for o in ORDERS
        ],
        "order_customers": [(f"c-{o[0]}", o[1], None, None, o[2]) for o in ORDERS],
        "products": [
            (product, category, *[None] * 7)
            for product, category in PRODUCT_CATEGORIES.items()
        ],
        "category_translation": [("casa", "housewares"), ("cama", "bed_bath_table")],
        "whatif_scenarios": [
            (1, "dearer", "low", 999.0, None, 0.1, -2.0, None, None, None, None)
        ],
        "ledger_sources": [
            (key, key, None, None, url, None, None)
            for key, url in [("S1", "x"), ("S2", "\t"), ("S3", None)]
        ],
        "ledger_claims": [
            (key, None, None, sources, assumptions, None, None)
            for key, sources, assumptions in CLAIMS
        ],
        "ledger_contradictions": [
            ("X1", None, "S1", "S2", None, "open"),
            ("X2", None, "S1", "S3", None, "settled"),
        ],
        "ledger_gaps": [("G1", None, None, None, "open")],
        "ledger_assumptions": [
            (key, None, None, None, gap)
            for key, gap in [("H1", "G1"), ("H2", "G7"), ("H3", None)]
        ],
    }
    return write_input_tables(tmp_path_factory.mktemp("shop"), tables)


# Query name -> (filter condition, selected columns, expected rows).
EXAMPLES = {
    "opportunity_skus": (
        "true",
        "product_id gmv score shortlisted",
        [("pot", 500, 0.875, True)],
    ),
    "delist_impact": (
        "true",
        "reason skus gmv sku_share gmv_share",
        [
            ("low_score", 1, 20, 1 / 4, 1 / 30),
            ("poor_reviews", 1, 40, 1 / 4, 1 / 15),
            ("total", 2, 60, 1 / 2, 1 / 10),
        ],
    ),
    "pricing_policy": (
        "verdict = 'room_to_raise'",
        "price_band band_verdict policy",
        [
            ("high", "undersupplied", "raise"),
            ("low", "oversupplied", "hold_for_traffic"),
            ("mid", "oversupplied", "hold"),
        ],
    ),
    # Incremental profit is .4 * (300 - 50) + .2 * (30 - 2.5), against a discount cost of 2 * 50.
    "dashboard_kpis": (
        "true",
        "gmv skus delisted promo_roi promo_lift_pct",
        [(600, 4, 2, 1.06, 100 * 277.5 / 52.5)],
    ),
    "decision_preview": (
        "true",
        "list_name list_rank product_id seller_id score note",
        [
            ("delist", 1, "cup", "s2", 0.4146, "poor_reviews"),
            ("delist", 2, "mug", "s1", 0.3167, "low_score"),
            ("sellers", 1, None, "s1", None, "expand_range"),
        ],
    ),
    "whatif_presets": (
        "is_valid",
        "scenario_name base_gmv traffic_lift scenario_gmv efficiency decision",
        [
            ("premium", 500, 0, 500 * 1.05 * 0.94, 5, "raise_and_monitor"),
            ("promotion", 500, 277.5 / 52.5, 500, 5, "traffic_first"),
            ("traffic", 60, 0, 60, 5, "delist"),
        ],
    ),
    "delist_basket_exposure": (
        "true",
        "product_id orders mixed_orders companion_gmv",
        [("cup", 2, 1, 200), ("mug", 1, 1, 40)],
    ),
    # The volume effect is (2 - 1/4) * 200 + (3 - 1/4) * 10, and the price effect is 2 * -50.
    "promo_lift_decomposition": (
        "true",
        "cat incr_gmv volume_effect price_effect new_effect lost_effect",
        [
            ("bed_bath_table", 100, 0, 0, 200, -100),
            ("housewares", 277.5, 377.5, -100, 0, 0),
        ],
    ),
    "promo_net_of_benchmarks": (
        "true",
        "price_band gmv expected_gmv net_gmv",
        [("high", 300, 100, 200), ("low", 30, None, None)],
    ),
    "weekly_promo_scan": (
        "cat = 'housewares' AND week_start < '2017-12-01'",
        "week_start gmv baseline_gmv lift_pct is_spike",
        [
            (date(2017, 11, 20), 330, 52.5, 528.6, True),
            (date(2017, 11, 27), 0, 82.5, -100, False),
        ],
    ),
    # Ann orders again on day 90, which counts because the repurchase window is inclusive.
    "entry_band_repurchase": (
        "true",
        "entry_band from_event shoppers returned later_gmv",
        [
            ("high", False, 1, 0, 0),
            ("high", True, 2, 0, 0),
            ("low", False, 1, 1, 60),
            ("low", True, 1, 0, 0),
        ],
    ),
    "margin_waterfall": (
        "elasticity = -1.2",
        "price_band base_gp delist_effect price_effect volume_effect plan_gp",
        [
            ("high", 200, 0, 25, -13.5, 211.5),
            ("low", 12, -12, 0, 0, 0),
            ("mid", 11.2, 0, 0, 0, 11.2),
        ],
    ),
    "gross_profit_rollup": (
        "depth < 2",
        "depth cat items orders gmv gp",
        [
            (0, "ALL", 11, 6, 1200, 463.2),
            (1, "bed_bath_table", 2, 2, 600, 240),
            (1, "housewares", 9, 4, 600, 223.2),
        ],
    ),
    "whatif_by_seller": (
        "true",
        "seller_id base_gmv scenario_gmv scenario_gp decision",
        [
            ("s1", 20, 17.6, 4.8, "hold_for_traffic"),
            ("s2", 40, 35.2, 9.6, "hold_for_traffic"),
        ],
    ),
    # With service-led weights, the cup scores .3583 and the mug .55, so only the cup is below the cutoff.
    "delist_policy_sweep": (
        "delist_pct = 25 AND weighting IN ('standard', 'service_led')",
        "weighting cutoff delisted delisted_gmv added spared",
        [
            ("service_led", 0.3583 / 4 + 0.55 * 3 / 4, 1, 40, 0, 1),
            ("standard", 0.3167 / 4 + 0.3312 * 3 / 4, 2, 60, 0, 0),
        ],
    ),
    "delist_backtest": (
        "true",
        "outcome skus gmv_before skus_selling_after gmv_after review_after",
        [("kept", 1, 500, 0, 0, None), ("poor_reviews", 1, 40, 0, 0, None)],
    ),
    "poor_review_causes": (
        "true",
        "product_id late_items on_time_items late_review on_time_review cause",
        [("cup", 3, 1, 1, 5, "delivery")],
    ),
    "seller_delist_exposure": (
        "true",
        "seller_id delisted_gmv gmv_at_risk loses_all shortlisted",
        [
            ("s1", 20, 1 / 26, False, True),
            ("s2", 40, 1, True, False),
            ("s3", 0, 0, False, False),
        ],
    ),
    "seller_fulfilment_scorecard": (
        "true",
        "seller_id shipments failed delivered late_handover_rate late_delivery_rate avg_review shortlisted",
        [
            ("s1", 4, 1, 3, 0, 0, 14 / 3, True),
            ("s2", 2, 0, 2, 0.5, 0.5, 3, False),
            ("s3", 3, 0, 3, 0, 0, 10 / 3, False),
        ],
    ),
    "seller_concentration": (
        "price_band = 'low'",
        "sellers top_seller_id top_share hhi",
        [(2, "s2", 2 / 3, 5 / 9)],
    ),
    "product_abc_classes": (
        "cat = 'housewares'",
        "gmv_rank product_id cumulative_share abc_class",
        [
            (1, "pot", 5 / 6, "A"),
            (2, "cup", 0.9, "B"),
            (3, "pan", 29 / 30, "B"),
            (4, "mug", 1, "C"),
        ],
    ),
    "benchmark_band_gap": (
        "price_band = 'high'",
        "benchmark sku_share_gap gmv_share_gap productivity_index",
        [
            ("bed_bath_table", -0.75, -0.1667, 5 / 3),
            ("furniture_decor", 0.25, 0.8333, None),
        ],
    ),
    "regional_band_matrix": (
        "price_band <> 'mid'",
        "customer_state price_band gmv gap_ratio band_verdict",
        [
            ("AA", "high", 500, 3.51, "undersupplied"),
            ("AA", "low", 30, 0.11, "oversupplied"),
            ("BB", "low", 30, 1, "balanced"),
        ],
    ),
    # The mug at 20 is closer to the centroid of 10, 10, 10, 10, 20 than to 40, so the clusters match the fixed bands.
    "natural_price_bands": (
        "cat = 'housewares'",
        "band_no min_price max_price items",
        [(1, 10, 20, 5), (2, 40, 40, 1), (3, 150, 200, 3)],
    ),
    # The mean is 4. Cup and s2 share two reviews with a mean residual of -2, so each effect e solves e = (-2 - 2e) / 7.
    "product_seller_review_effects": (
        "entity_id IN ('cup', 's2', 'pan')",
        "entity_id observations adjusted_review",
        [("cup", 2, 4 - 2 / 9), ("pan", 1, 4), ("s2", 2, 4 - 2 / 9)],
    ),
    "fact_scope_funnel": (
        "item_rows > 0",
        "stage item_rows gmv",
        [
            ("in_scope", 11, 1200),
            ("not_delivered", 1, 9),
            ("unknown_order", 1, 7),
            ("untranslated", 2, 10),
        ],
    ),
    "transaction_integrity_audit": (
        "NOT passed",
        "check_name rows_checked violations",
        [
            ("item_repeated", 15, 1),
            ("item_unknown_order", 15, 1),
            ("order_unknown_customer", 7, 1),
            ("product_untranslated", 7, 1),
        ],
    ),
    "contested_claims": (
        "true",
        "claim_id source_id open_contradictions cites_both_sides",
        [("C1", "S1", 1, True), ("C1", "S2", 1, True), ("C2", "S2", 1, False)],
    ),
    "assumption_exposure": (
        "true",
        "assumption_id claims sole_support_claims gap_state",
        [("H1", 2, 1, "open"), ("H2", 0, 0, "unknown_gap"), ("H3", 0, 0, "none")],
    ),
    "sources_without_url": (
        "true",
        "source_id defect citing_claims",
        [("S2", "blank", 2), ("S3", "missing", 0)],
    ),
    "claim_references": (
        "claim_id <> 'C1'",
        "claim_id ref_id is_known",
        [
            ("C2", "H1", True),
            ("C2", "S2", True),
            ("C2", "S9", False),
            ("C3", "H1", True),
            ("C3", "H9", False),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, shop, name):
    condition, columns, expected = EXAMPLES[name]
    assert rows(QUERIES[name](spark, shop).filter(condition), *columns.split()) == list(
        map(pytest.approx, expected)
    )


def test_out_of_range_presets_are_flagged_invalid_instead_of_dropped(spark, shop):
    presets = QUERIES["whatif_presets"](
        spark, shop, policy=Policy(thresholds=Thresholds(delist_percentile=0.55))
    )
    assert (
        rows(presets, "delist_share", "is_valid", "errors", "decision")
        == [(0.75, False, "delist_share", None)] * 3
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_lift_effects_are_exact_when_gmv_times_units_would_overflow_decimal(
    spark, ansi, monkeypatch
):
    schema = "cat string, event_priced long, event_gmv decimal(28,2), baseline_priced long, baseline_gmv decimal(28,2)"
    products = create_df(
        spark,
        schema,
        [("c", 3 * 10**11, 10**14 + 1, 3 * 10**11, 10**14 + 1), ("d", 2, 7, 3, 10)],
    )
    monkeypatch.setattr(campaigns, "product_windows", lambda *_: products)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        effects = campaigns.decompose_lift(
            sales(spark), DEFAULT_POLICY.promotion_windows
        )
        assert rows(effects, "cat", "volume_effect", "price_effect") == [
            ("c", 75_000_000_000_000.75, 0),
            ("d", 4.17, 0.33),
        ]


def test_mean_prices_and_scores_near_rounding_ties_are_exact_at_any_magnitude(spark):
    product_prices = {
        "least": [0],
        "tied": [10**8],
        "most": [2 * 10**10],
        "half": ["-0.01", 0, "0.01", "0.02"],
    }
    fact = sales(
        spark,
        *[
            {"product_id": product, "price": price}
            for product, prices in product_prices.items()
            for price in prices
        ],
    )
    scorecard = Assortment(
        fact.withColumn("price_band", F.lit("any")), DEFAULT_POLICY
    ).scorecard
    actual = {
        product: metrics
        for product, *metrics in rows(scorecard, "product_id", "avg_price", "score")
    }
    score_below_rounding_tie = Fraction(35, 100) * 10**8 / (
        2 * 10**10 + Fraction(1, 10**9)
    ) + Fraction(15, 100)
    assert (
        actual["tied"]
        == [1e8, float(round(score_below_rounding_tie, 4))]
        == [1e8, 0.1517]
    )
    assert (actual["most"][0], actual["half"][0]) == (2e10, 0.01)

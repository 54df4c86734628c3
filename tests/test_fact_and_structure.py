"""Tests for the fact table and the price band matrix."""

import pytest

from shelfspark.operators import fact
from shelfspark.operators.structure import (
    band_matrix,
    compute_band_metrics,
    add_price_tiles,
)
from shelfspark.plans.decisions import build_fact
from shelfspark.policy import PriceBands
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import FACT_INPUT_SCHEMAS
from tests.builders import create_df, rows, sales

METRICS_SCHEMA = "cat string, price_band string, skus long, gmv decimal(28,2)"


@pytest.fixture
def market(spark):
    line_items = [
        ("twice", "pan"),
        ("twice", "pan"),
        ("silent", "pan"),
        ("padded", "pan"),
        ("unknown", "pan"),
    ]
    line_items += [
        ("silent", product)
        for product in ["ball", "nameless", "untranslated", "unlisted"]
    ]
    statuses = {"twice": "delivered", "silent": "delivered", "padded": "delivered "}
    tables = {
        "order_items": [
            (order, len(product), product, "s", 30, 1) for order, product in line_items
        ],
        "order_headers": [
            (order, status, "2017-06-01") for order, status in statuses.items()
        ],
        "products": [
            ("pan", "casa"),
            ("ball", "jogo"),
            ("nameless", None),
            ("untranslated", "CASA"),
        ],
        "category_translation": [("casa", "housewares"), ("jogo", "toys")],
        "order_reviews": [("twice", 2), ("twice", 5), ("twice", None)],
    }
    return Marketplace(
        spark, lambda name: create_df(spark, FACT_INPUT_SCHEMAS[name], tables[name])
    )


def test_fact_keeps_delivered_in_scope_items_without_review_join_fanout(market):
    fact_df = build_fact(market, PriceBands(), ["housewares"])
    assert rows(fact_df, "order_id", "review_score") == [
        ("silent", None),
        ("twice", 3.5),
        ("twice", 3.5),
    ]


def test_catalogue_falls_back_to_join_above_inline_limit(market, monkeypatch):
    expected = [("ball", "toys"), ("pan", "housewares")]
    assert rows(fact.build_catalogue(market.products, market.translation)) == expected
    monkeypatch.setattr(fact, "INLINED_NAMES", 1)
    assert rows(fact.build_catalogue(market.products, market.translation)) == expected


def test_band_margins_drop_rows_with_unknown_band(spark):
    bands_df = create_df(spark, "price_band string", [("mid",), ("luxury",), (None,)])
    assert rows(fact.with_band_margins(bands_df, PriceBands())) == [("mid", 0.28)]


def test_band_matrix_matches_worked_example(spark):
    totals = [
        ("low", 410, 18866.50),
        ("mid", 695, 70952.24),
        ("mid_high", 648, 140674.21),
        ("high", 610, 385135.74),
    ]
    matrix_df = band_matrix(
        create_df(spark, METRICS_SCHEMA, [("housewares", *band) for band in totals]),
        1.25,
    )
    assert rows(
        matrix_df, "price_band", "sku_share", "gmv_share", "gap_ratio", "band_verdict"
    ) == [
        ("high", 0.2581, 0.6256, 2.42, "undersupplied"),
        ("low", 0.1735, 0.0306, 0.18, "oversupplied"),
        ("mid", 0.2941, 0.1153, 0.39, "oversupplied"),
        ("mid_high", 0.2742, 0.2285, 0.83, "balanced"),
    ]


def test_verdict_uses_rounded_ratio_and_balanced_range_is_inclusive(spark):
    low_band_gmvs = [3950, 3980, 4000, 6250, 6300]
    totals = [
        (str(gmv), band, 1, amount)
        for gmv in low_band_gmvs
        for band, amount in [("low", gmv), ("high", 10_000 - gmv)]
    ]
    matrix_df = band_matrix(create_df(spark, METRICS_SCHEMA, totals), 1.25).filter(
        "price_band = 'low'"
    )
    assert rows(matrix_df, "gap_ratio", "band_verdict") == [
        (0.79, "oversupplied"),
        (0.8, "balanced"),
        (0.8, "balanced"),
        (1.25, "balanced"),
        (1.26, "undersupplied"),
    ]


def test_gap_ratio_when_sku_share_rounds_to_zero(spark):
    totals = [
        ("c", "low", 10**6, 100),
        ("c", "mid", 1, 50),
        ("c", "mid_high", 1, -20),
        ("c", "high", 1, 0),
    ]
    matrix_df = band_matrix(create_df(spark, METRICS_SCHEMA, totals), 1.25).filter(
        "skus = 1"
    )
    assert rows(matrix_df, "gap_ratio", "band_verdict") == [
        (None, "balanced"),
        (float("-inf"), "oversupplied"),
        (float("inf"), "undersupplied"),
    ]


def test_product_sold_in_two_bands_is_counted_in_both(spark):
    sales_df = sales(
        spark,
        {"price": 10},
        {"price": 10},
        {"price": 30},
        {"price": 30, "product_id": "q"},
    )
    assert rows(
        band_matrix(compute_band_metrics(sales_df), 1.25), "skus", "sku_share"
    ) == [(1, 0.3333), (2, 0.6667)]


def test_tied_prices_share_a_quartile_and_may_leave_another_empty(spark):
    sales_df = sales(spark, *[{"price": price} for price in [1, 5, 5, 5, 8, 9, None]])
    assert rows(add_price_tiles(sales_df).select("price", "tile").distinct()) == [
        (1, 1),
        (5, 3),
        (8, 4),
        (9, 4),
    ]

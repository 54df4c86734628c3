"""Tests for scoring, delisting and the seller shortlist."""

import random
from fractions import Fraction
from itertools import product
from statistics import median

import pytest

from shelfspark.operators import assortment, scoring
from shelfspark.operators.slots import allocate_slots
from shelfspark.operators.substitutes import find_nearest_substitutes
from shelfspark.plans.decisions import Assortment
from shelfspark.policy import DEFAULT_POLICY, PriceBands, Thresholds
from shelfspark.queries.assortment import assortment_slot_plan
from shelfspark.queries.assortment_sql import (
    DELIST_LIST,
    SELLER_SHORTLIST,
    SKU_SCORECARD,
)
from shelfspark.queries.delisting import delist_rounds
from tests.builders import create_df, rows, sales
from tests.comparison import run_sql

FLAGGED_SCHEMA = """
    cat string, product_id string, seller_id string, price_band string, items long, gmv decimal(28,2),
    avg_price double, avg_review double, score double, reason string"""


def skus(spark, *overrides: dict):
    defaults = {
        "cat": "c",
        "seller_id": "s",
        "price_band": "high",
        "items": 1,
        "gmv": 1,
        "avg_review": 5.0,
        "score": 0.5,
    }
    return create_df(
        spark,
        FLAGGED_SCHEMA,
        [{"product_id": f"p{n}", **defaults, **sku} for n, sku in enumerate(overrides)],
    )


def test_freight_ratio_excludes_zero_price_items(spark):
    sales_df = sales(
        spark, *[{"price": price, "freight_value": 5} for price in [0, 10, 20]]
    )
    assert rows(
        scoring.compute_sku_metrics(sales_df), "items", "avg_price", "freight_ratio"
    ) == [(3, 10.0, 0.375)]


def test_active_months_are_calendar_months(spark):
    sales_df = sales(spark, {"ts": "2017-01-31 23:59:59"}, {"ts": "2017-02-01"})
    assert rows(scoring.compute_sku_metrics(sales_df), "months_active", "velocity") == [
        (2, 1.0)
    ]


def test_single_sku_score_equals_freight_weight(spark):
    assert rows(
        Assortment(sales(spark, {}), DEFAULT_POLICY).flagged, "score", "reason"
    ) == [(0.15, "low_score")]


def test_missing_review_is_imputed_with_median_for_scoring_only(spark):
    sales_df = sales(
        spark,
        *[
            {"product_id": str(n), "review_score": n}
            for n in [1.0, 2.0, 4.0, 5.0, None]
        ],
    )
    imputed_df = Assortment(sales_df, DEFAULT_POLICY).components.filter("imputed")
    assert rows(imputed_df, "avg_review", "review_filled") == [(None, 3.0)]


def test_no_sku_is_scored_or_delisted_when_all_reviews_are_null(spark):
    sales_df = sales(
        spark, {"review_score": None}, {"review_score": None, "product_id": "q"}
    )
    assert (
        rows(Assortment(sales_df, DEFAULT_POLICY).flagged, "score", "reason")
        == [(None, None)] * 2
    )


def test_cutoff_is_interpolated_between_scores(spark):
    scored_df = skus(spark, *[{"score": score} for score in [0.1, 0.2, 0.4, 0.8, None]])
    assert rows(assortment.compute_score_cutoffs(scored_df, 0.15), "cutoff") == [
        (0.145,)
    ]


def test_cutoff_at_exact_rank_equals_that_score(spark):
    # In double precision, 0.29 * 100 is just under 29.
    scored_df = skus(spark, *[{"score": n / 1000} for n in range(101)])
    assert rows(assortment.compute_score_cutoffs(scored_df, 0.29), "cutoff") == [
        (0.029,)
    ]


def test_poor_review_rule_requires_low_average_and_minimum_units(spark):
    cases = [
        (2.99, 3, 0.9),
        (3.0, 3, 0.9),
        (2.0, 2, 0.9),
        (None, 5, 0.9),
        (1.0, 9, 0.1),
        (4.0, 1, 0.1),
    ]
    scored_df = skus(
        spark, *[dict(zip(["avg_review", "items", "score"], case)) for case in cases]
    ).drop("reason")
    flagged_df = assortment.flag_delisted(
        scored_df,
        create_df(spark, "cat string, cutoff double", [("c", 0.1)]),
        Thresholds(),
    )
    assert rows(assortment.delist_list(flagged_df), "product_id", "reason") == [
        ("p0", "poor_reviews"),
        ("p4", "poor_reviews"),
        ("p5", "low_score"),
    ]


def test_shortlist_breaks_ties_by_seller_and_reports_band_of_top_sku(spark):
    candidates_df = skus(
        spark,
        {
            "seller_id": "a",
            "product_id": "p",
            "price_band": "high",
            "gmv": 5,
            "avg_review": 4.5,
        },
        {
            "seller_id": "a",
            "product_id": "p",
            "price_band": "mid",
            "gmv": None,
            "avg_review": 4.55,
        },
        {"seller_id": "b", "gmv": 5},
        {"seller_id": "c", "gmv": 5, "score": None, "price_band": "low"},
        {"seller_id": "c", "gmv": 5, "score": 0.0},
    )
    shortlist_df = assortment.select_intro_candidates(candidates_df, 2, PriceBands())
    assert rows(shortlist_df, "seller_id", "gmv", "avg_review", "band") == [
        ("a", 5, 4.52, "mid"),
        ("c", 10, 5.0, "high"),
    ]


def test_substitute_search_skips_all_offers_of_same_product(spark):
    same_product_offers = [
        {"product_id": "gone", "seller_id": str(n), "avg_price": 195.0 + n}
        for n in range(10)
    ]
    flagged_df = skus(
        spark,
        {"product_id": "gone", "avg_price": 200.0, "reason": "low_score"},
        {"product_id": "below", "avg_price": 150.0, "score": 0.4},
        {"product_id": "above", "avg_price": 250.0, "score": 0.6},
        {"product_id": "unpriced", "avg_price": None, "reason": "low_score"},
        *same_product_offers,
    )
    substitutes_df = find_nearest_substitutes(flagged_df)
    assert rows(substitutes_df, "product_id", "substitute_product_id") == [
        ("gone", "above"),
        ("unpriced", None),
    ]


def reference_delist_reasons(scorecard: list[dict]) -> dict[int, str]:
    """Return the expected delist reasons by row index, computed with exact rational arithmetic."""

    def min_max_scale(column_name: str, impute_median: bool) -> list[Fraction | None]:
        values = [
            None if sku[column_name] is None else Fraction(str(sku[column_name]))
            for sku in scorecard
        ]
        non_null = [value for value in values if value is not None]
        min_value = min(non_null)
        max_value = max(non_null)
        fill_value = median(non_null) if impute_median else None
        values = [fill_value if value is None else value for value in values]
        return [
            (
                None
                if value is None
                else (value - min_value) / (max_value - min_value + Fraction(1, 10**9))
            )
            for value in values
        ]

    columns = [
        ("gmv", False),
        ("velocity", False),
        ("avg_review", True),
        ("freight_ratio", True),
    ]
    scores = [
        (
            None
            if gmv is None
            else round(
                3500 * gmv + 2500 * velocity + 2500 * review + 1500 * (1 - freight)
            )
        )
        for gmv, velocity, review, freight in zip(
            *[min_max_scale(*column) for column in columns]
        )
    ]
    sorted_scores = sorted(score for score in scores if score is not None)
    cutoff = sorted_scores[15 * (len(sorted_scores) - 1) // 100]
    low_score = {
        n: "low_score"
        for n, score in enumerate(scores)
        if score is not None and score <= cutoff
    }
    poor_reviews = {
        n: "poor_reviews"
        for n, sku in enumerate(scorecard)
        if (sku["avg_review"] or 5) < 3 <= sku["items"]
    }
    return low_score | poor_reviews


@pytest.mark.parametrize(
    ("data", "share", "passes"),
    [("sample_dir", 0.25, 2), ("awkward_dir", 0.25, 2), ("sample_dir", 0.75, 15)],
)
def test_delist_rounds_match_exact_arithmetic_reference(
    spark, data, share, passes, request
):
    data_dir = request.getfixturevalue(data)
    remaining, expected = run_sql(SKU_SCORECARD, data_dir).to_pylist(), {}
    budget = sum(Fraction(str(sku["gmv"] or 0)) for sku in remaining) * Fraction(share)
    for round_number in range(1, len(remaining)):
        reasons = reference_delist_reasons(remaining)
        budget -= sum(Fraction(str(remaining[n]["gmv"] or 0)) for n in reasons)
        if not reasons or budget < 0:
            break
        expected |= {
            tuple(remaining[n].values())[:3]: (round_number, reason)
            for n, reason in reasons.items()
        }
        remaining = [sku for n, sku in enumerate(remaining) if n not in reasons]
    expected |= {tuple(sku.values())[:3]: (None, None) for sku in remaining}

    assert round_number > passes
    assert {
        row[:3]: row[4:]
        for row in rows(delist_rounds(spark, data_dir, gmv_budget=share))
    } == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_slot_plan_matches_brute_force_optimum(spark, seed):
    rng = random.Random(seed)
    freed_slots = 6
    margins = {"mid": 0.28, "high": 0.40}
    seller_stats = {
        (band, seller): (rng.randint(1, 3), rng.randint(50, 500))
        for band in margins
        for seller in "abz"
    }
    retained_skus = [
        {"price_band": b, "seller_id": s, "gmv": gmv}
        for (b, s), (n, gmv) in seller_stats.items()
        for _ in range(n)
    ]
    low_band_skus = [{"price_band": "low", "gmv": 40}] * 3 + [
        {"price_band": "low", "reason": "low_score"}
    ] * freed_slots
    verdicts = [("c", band, "undersupplied") for band in margins]
    supply_df = create_df(
        spark, "cat string, price_band string, band_verdict string", verdicts
    )
    shortlist_df = create_df(
        spark, "cat string, seller_id string", [("c", "a"), ("c", "b")]
    )

    def is_feasible(slots: dict) -> bool:
        total_gmv = sum(n * gmv for n, gmv in seller_stats.values()) + 120
        return sum(slots.values()) <= freed_slots and all(
            sum(
                n + slots[key] for key, (n, _) in seller_stats.items() if key[0] == band
            )
            / len(retained_skus + low_band_skus)
            <= sum(n * gmv for key, (n, gmv) in seller_stats.items() if key[0] == band)
            / total_gmv
            or not any(count for key, count in slots.items() if key[0] == band)
            for band in margins
        )

    def compute_objective(slots: dict) -> float:
        return sum(
            n * gmv * ((1 + slots[k] / n) ** 0.5 - 1) * (1 + margins[k[0]])
            for k, (n, gmv) in seller_stats.items()
        )

    slot_ranges = [
        range(1 + (freed_slots if seller == "z" else n))
        for (_, seller), (n, _) in seller_stats.items()
    ]
    optimum = max(
        map(
            compute_objective,
            filter(
                is_feasible,
                (dict(zip(seller_stats, counts)) for counts in product(*slot_ranges)),
            ),
        )
    )
    plan_df = allocate_slots(
        skus(spark, *retained_skus, *low_band_skus),
        supply_df,
        shortlist_df,
        PriceBands(),
    )
    assert sum(map(sum, rows(plan_df, "added_gmv", "added_gp"))) == pytest.approx(
        optimum
    )


def test_slot_plan_covers_all_freed_slots_and_lists_only_shortlisted_sellers(
    spark, sample_dir
):
    plan_rows = assortment_slot_plan(spark, sample_dir).collect()
    shortlisted_ids = run_sql(SELLER_SHORTLIST, sample_dir)["seller_id"].to_pylist()
    assert (
        sum(row.slots for row in plan_rows) == run_sql(DELIST_LIST, sample_dir).num_rows
    )
    assert all(
        row.seller_id in shortlisted_ids and row.slots <= row.kept_skus
        for row in plan_rows
        if row.seller_id
    )

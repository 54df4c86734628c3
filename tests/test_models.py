"""Tests for the ML models: holdout accuracy, data leakage and handling of degenerate input."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shelfspark.models.categories import FEATURE_COLUMNS, predict_categories
from shelfspark.models.demand_transfer import (
    estimate_transfer_rates,
    estimate_transferred_demand,
)
from shelfspark.models.elasticity import fit_elasticities
from shelfspark.models.forecast import forecast_daily_units
from shelfspark.models.freight import expected_freight
from shelfspark.models.review_risk import predict_poor_review_risk
from shelfspark.models.segments import segment_skus
from shelfspark.operators.pricing import assess_price_rise_headroom
from shelfspark.operators.scoring import SKU_KEY, compute_sku_metrics
from shelfspark.plans.decisions import build_fact
from shelfspark.policy import PriceBands
from shelfspark.queries import learning
from shelfspark.queries.assortment_sql import DELIST_LIST, SKU_SCORECARD
from shelfspark.queries.delisting import delist_demand_transfer
from shelfspark.queries.inputs_sql import FULL_FACT
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import SCHEMAS
from tests.builders import create_df, rows, sales
from tests.comparison import run_sql


def test_review_risk_meets_auc_and_calibration_targets_on_holdout(spark, sample_dir):
    predictions = learning.poor_review_risk(spark, sample_dir).toArrow().to_pandas()
    holdout_sql = f"SELECT DISTINCT order_id, review_score < 3 FROM ({FULL_FACT}) WHERE ts >= '2018-04-01'"
    labels = dict(zip(*run_sql(holdout_sql, sample_dir).to_pydict().values()))
    assert dict(zip(predictions.order_id, predictions.is_poor)) == labels

    labelled = predictions.dropna().astype({"is_poor": bool})
    positive_scores = labelled.risk[labelled.is_poor].to_numpy()
    negative_scores = labelled.risk[~labelled.is_poor].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
    assert labelled.risk.mean() == pytest.approx(labelled.is_poor.mean(), abs=0.05)


def test_review_risk_has_no_leakage_from_future_or_own_reviews(spark, awkward_dir):
    marketplace = Marketplace.from_parquet(spark, awkward_dir)
    as_of = date(2018, 4, 1)
    fact_df = build_fact(marketplace, PriceBands())
    snapshot = marketplace.as_of(as_of)
    risks = [
        dict(
            rows(
                predict_poor_review_risk(
                    fact_df, marketplace.orders, reviews_df, as_of, 3
                ),
                "order_id",
                "risk",
            )
        )
        for reviews_df in [
            marketplace.reviews,
            snapshot.reviews.join(snapshot.orders, "order_id", "left_semi"),
        ]
    ]
    assert risks[0] == pytest.approx(risks[1])
    assert all(0 < risk < 1 for risk in risks[0].values())


def test_review_risk_defaults_to_one_half_without_training_data(spark, awkward_dir):
    marketplace = Marketplace.from_parquet(spark, awkward_dir)
    risks_df = predict_poor_review_risk(
        build_fact(marketplace, PriceBands()),
        marketplace.orders,
        marketplace.reviews,
        date(2000, 1, 1),
        3,
    )
    assert rows(risks_df.select("risk").distinct()) == [(0.5,)]


def test_category_prediction_beats_majority_class_baseline(spark, sample_dir):
    predictions = learning.missing_category_fill(spark, sample_dir).toPandas()
    labelled = predictions.dropna(subset="known_cat")
    assert (
        predictions.product_id.nunique()
        == len(predictions)
        == run_sql("FROM products", sample_dir).num_rows
    )
    assert predictions.predicted_cat.isin(labelled.known_cat).all()
    assert (
        labelled.known_cat == labelled.predicted_cat
    ).mean() >= labelled.known_cat.value_counts(normalize=True).max() + 0.2


@pytest.mark.parametrize(("others", "expected"), [(30, "small"), (0, "large")])
def test_category_prediction_excludes_own_label_unless_no_other_training_data(
    spark, others, expected
):
    def make_product(product_id, category, feature_value):
        return {
            "product_id": product_id,
            "product_category_name": category,
            **dict.fromkeys(FEATURE_COLUMNS, feature_value),
        }

    target_products = [
        make_product("unique", "g", 900),
        make_product("unmeasured", None, None),
    ]
    products_df = create_df(
        spark,
        SCHEMAS["products"],
        target_products + [make_product(str(n), "p", 5 + n % 3) for n in range(others)],
    )
    translation_df = create_df(
        spark, SCHEMAS["category_translation"], [("g", "large"), ("p", "small")]
    )
    predictions = dict(
        rows(
            predict_categories(products_df, translation_df),
            "product_id",
            "predicted_cat",
        )
    )
    assert predictions["unique"] == predictions["unmeasured"] == expected


def test_forecast_beats_mean_baseline_on_holdout(spark, large_sample_dir):
    forecast = learning.daily_demand_forecast(spark, large_sample_dir).toPandas()
    baseline_sql = f"""
        SELECT cat, count(*) FILTER (ts >= DATE '2018-06-04' - 56) / 56 AS flat
        FROM ({FULL_FACT}) WHERE ts < '2018-06-04' GROUP BY cat"""
    baseline = run_sql(baseline_sql, large_sample_dir).to_pandas()
    joined = forecast.merge(baseline, on="cat")
    assert len(joined) == len(forecast) == 28 * len(baseline)
    assert (joined.forecast_items - joined.actual_items).abs().sum() < (
        joined.flat - joined.actual_items
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_promotion_and_future_sales(
    spark,
):
    origin = datetime(2018, 6, 4)

    def get_daily_units(offset: int) -> int:
        return (2 if offset % 7 >= 5 else 6) * (
            5 if -21 <= offset < -14 or offset >= 0 else 1
        )

    sales_df = sales(
        spark,
        *[
            {"ts": origin + timedelta(offset)}
            for offset in range(-84, 3)
            for _ in range(get_daily_units(offset))
        ],
    )
    results = rows(
        forecast_daily_units(sales_df, origin.date(), 7),
        "sale_date",
        "actual_items",
        "forecast_items",
    )
    assert [actual for _, actual, _ in results] == [30, 30, 30, 0, 0, 0, 0]
    assert [forecast for _, _, forecast in results] == pytest.approx(
        [6, 6, 6, 6, 6, 2, 2]
    )


def test_segments_have_low_inertia_and_assign_skus_to_nearest_centroid(
    spark, sample_dir
):
    scorecard = run_sql(SKU_SCORECARD, sample_dir).to_pandas()
    skus = (
        learning.sku_segments(spark, sample_dir).toPandas().merge(scorecard, on=SKU_KEY)
    )
    is_eligible = (
        (skus.avg_price > 0)
        & (skus.velocity > 0)
        & skus.avg_review.notna()
        & skus.freight_ratio.notna()
    )
    assert (skus.eligible == is_eligible).all() and (
        skus.segment.notna() == is_eligible
    ).all()

    skus = skus[is_eligible]
    features = np.column_stack(
        [
            np.log(skus.avg_price),
            np.log(skus.velocity),
            skus.avg_review,
            skus.freight_ratio,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(skus.segment) == set(range(1, 7))
    centroids = [
        features[skus.segment == segment].mean(axis=0) for segment in range(1, 7)
    ]
    distances = np.column_stack(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[np.arange(len(skus)), skus.segment.astype(int) - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize(
    ("prices", "expected"), [([10, 10, 0], [1, 1, None]), ([20, 10, 20], [2, 1, 2])]
)
def test_segments_with_fewer_distinct_skus_than_segments(spark, prices, expected):
    metrics_df = compute_sku_metrics(
        sales(
            spark,
            *[{"product_id": str(n), "price": price} for n, price in enumerate(prices)],
        )
    )
    assert [
        segment
        for _, segment in rows(segment_skus(metrics_df), "product_id", "segment")
    ] == expected


def test_expected_freight_beats_median_baseline_on_holdout(spark, sample_dir):
    predictions = (
        learning.expected_freight(spark, sample_dir)
        .toPandas()
        .astype({"freight_value": float})
    )
    fact = (
        run_sql(f"SELECT DISTINCT * FROM ({FULL_FACT})", sample_dir)
        .to_pandas()
        .astype({"freight_value": float})
    )
    median_freight = fact.freight_value[
        (fact.ts < "2018-04-01") & (fact.freight_value > 0)
    ].median()
    charged = predictions[predictions.freight_value > 0]
    assert len(predictions) == (fact.ts >= "2018-04-01").sum()
    assert (predictions.expected_freight > 0).all() and np.isfinite(
        predictions.expected_freight
    ).all()
    mae = (charged.freight_value - charged.expected_freight).abs().mean()
    assert mae <= 0.8 * (charged.freight_value - median_freight).abs().mean()


@pytest.mark.parametrize("charges", [[], [7], [7, 9]])
def test_expected_freight_with_sparse_history_and_null_product_dimensions(
    spark, charges
):
    history = [
        {"product_id": str(n), "freight_value": charge}
        for n, charge in enumerate(charges)
    ]
    products_df = create_df(
        spark, SCHEMAS["products"], [{"product_id": product_id} for product_id in "01p"]
    )
    predictions_df = expected_freight(
        sales(spark, *history, {"ts": "2018-05-01"}), products_df, date(2018, 1, 1)
    )
    assert rows(predictions_df, "expected_freight") == [
        pytest.approx((np.mean(charges or [0.01]),))
    ]


def test_fit_elasticities_recovers_true_elasticity(spark):
    monthly_sales = [
        ("2017-01-15", 10, 80),
        ("2017-02-15", 20, 20),
        ("2017-03-15", 40, 5),
    ]
    elastic_sales = [
        {"ts": ts, "price": price}
        for ts, price, units in monthly_sales
        for _ in range(units)
    ]
    fixed_price_sales = [
        {"ts": ts, "product_id": "steady"}
        for ts, _, units in monthly_sales
        for _ in range(100 - units)
    ]
    elasticities_df = fit_elasticities(
        sales(spark, *elastic_sales, *fixed_price_sales), PriceBands()
    )
    assert rows(elasticities_df) == [("housewares", "low", 1, 3, -2.0, None)]


def test_price_verdicts_for_elastic_inelastic_noisy_and_sparse_bands(spark):
    rng, sale_records = np.random.default_rng(1), []
    true_params = {
        "elastic": (-7, 20),
        "inelastic": (-1.5, 20),
        "noise": (0, 20),
        "rising": (2, 20),
        "thin": (-1.5, 2),
    }
    for cat, (elasticity, num_products) in true_params.items():
        for product in range(num_products):
            for month in range(1, 5):
                price = [9, 11][(product + month) % 2]
                sale = {
                    "cat": cat,
                    "product_id": f"{cat}{product}",
                    "price": price,
                    "ts": datetime(2017, month, 15),
                }
                sale_records += [sale] * rng.poisson(20 * (price / 10) ** elasticity)
    headroom_df = assess_price_rise_headroom(
        fit_elasticities(sales(spark, *sale_records), PriceBands()), PriceBands()
    )
    actual = [
        (verdict, gp_change and gp_change > 0)
        for _, verdict, gp_change in rows(headroom_df, "cat", "verdict", "gp_chg_pct")
    ]
    assert actual == [
        ("price_sensitive", False),
        ("room_to_raise", True),
        *[("inconclusive", None)] * 3,
    ]


def test_true_transfer_rates_are_recovered_despite_trend_stockouts_and_duplicates(
    spark,
):
    rng = np.random.default_rng(4)
    sale_records = []
    true_rates = {"high": 0.0, "low": 1.0, "mid": 0.6}
    for store in range(30):
        for band, transfer_rate in {**true_rates, "mid_high": None}.items():
            last_week = 99 if transfer_rate is None else rng.integers(8, 32)
            for week in range(1, 41):
                is_delisted = week > last_week
                demands = {
                    "leaver": 0 if is_delisted else 20,
                    "stayer": 20 + (20 * transfer_rate if is_delisted else 0),
                    "slow": 0.1,
                }
                for product, demand in demands.items():
                    units = rng.poisson(
                        demand * 1.02**week * (2 if week == 20 else 1)
                    ) or rng.choice([0, -1])
                    out_of_stock = product == "stayer" and store == 0 and week > 37
                    sale_records += [(store, product, week, band, int(units))] * (
                        0 if out_of_stock else 1 + (week < 9)
                    )
    estimates = rows(
        estimate_transfer_rates(create_df(spark, SCHEMAS["store_sales"], sale_records))
    )
    assert [row[:2] for row in estimates] == [
        (band, 30) for band in true_rates
    ] and all(row[3] < 0.05 for row in estimates)
    assert [row[2] for row in estimates] == pytest.approx(
        list(true_rates.values()), abs=0.08
    )


def test_lost_gmv_has_confidence_interval_and_is_null_without_product_exits(spark):
    skus = [("c", "p", "s", band, "low_score", 1, 100) for band in ("low", "mid")]
    delist_df = create_df(
        spark,
        f"cat string, {' string, '.join(SKU_KEY)} string, reason string, items long, gmv double",
        skus,
    )
    rates_df = create_df(
        spark,
        "price_band string, exits long, rate double, standard_error double",
        [("low", 9, 0.9, 0.1)],
    )
    columns = [
        "price_band",
        "exits",
        "transferred_gmv",
        "lost_gmv",
        "lost_gmv_low",
        "lost_gmv_high",
    ]
    with_rate, without_rate = rows(
        estimate_transferred_demand(delist_df, rates_df), *columns
    )
    assert with_rate == pytest.approx(
        ("low", 9, 90, 10, 0, 30.93)
    ) and without_rate == ("mid", 0, None, None, None, None)
    no_exits_df = create_df(
        spark,
        SCHEMAS["store_sales"],
        [(1, "p", week, "low", 5) for week in range(1, 30)],
    )
    assert estimate_transfer_rates(no_exits_df).isEmpty()


@pytest.mark.parametrize(
    ("data", "is_known"), [("sample_dir", True), ("awkward_dir", False)]
)
def test_transferred_and_lost_gmv_sum_to_delisted_sku_gmv(
    spark, data, is_known, request
):
    data_dir = request.getfixturevalue(data)
    transfers = delist_demand_transfer(spark, data_dir).toPandas()
    assert len(transfers) == run_sql(DELIST_LIST, data_dir).num_rows
    assert (transfers.transfer_rate.between(0, 1) == is_known).all()
    assert not is_known or np.allclose(
        transfers.transferred_gmv + transfers.lost_gmv, transfers.gmv
    )

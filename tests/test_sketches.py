"""Tests that sketch-based estimates stay within their stated error bounds."""

import pytest

from shelfspark.queries import structure
from shelfspark.queries.inputs_sql import FULL_FACT
from tests.builders import rows
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sold(data_dir):
    fact = run_sql(
        f"SELECT * REPLACE (price::DOUBLE AS price) FROM ({FULL_FACT})", data_dir
    ).to_pandas()
    return dict(iter(fact.groupby("cat")))


def test_distinct_counts_from_monthly_sketches_are_within_tolerance(
    spark, data_dir, sold
):
    expected = {
        (cat, band): (
            len(band_sales),
            *band_sales[["product_id", "seller_id", "order_id"]].nunique(),
        )
        for cat, category_sales in sold.items()
        for band, band_sales in [
            ("ALL", category_sales),
            *category_sales.groupby("price_band"),
        ]
    }
    actual = {
        row[:2]: row[2:]
        for row in rows(structure.approx_band_distincts(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (items, *estimates) in actual.items():
        assert items == expected[key][0]
        assert estimates == pytest.approx(expected[key][1:], rel=0.05, abs=3)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir, sold):
    actual = rows(structure.approx_price_quantiles(spark, data_dir))
    assert len(actual) == 6 * sum(
        category_sales.price.notna().any() for category_sales in sold.values()
    )
    for cat, percentile, items, price in actual:
        prices = sold[cat].price.dropna()
        assert items == len(prices) and (prices == price).any()
        assert (prices < price).sum() - 1 <= (percentile / 100 + 0.001) * items
        assert (prices <= price).sum() + 1 >= (percentile / 100 - 0.001) * items


def test_heavy_hitters_include_all_frequent_products_and_exclude_rare_ones(
    spark, data_dir, sold
):
    actual = rows(structure.approx_heavy_products(spark, data_dir))
    for cat, category_sales in sold.items():
        counts = category_sales.product_id.value_counts()
        reported = {
            product: (total, estimate)
            for row_cat, product, total, estimate in actual
            if row_cat == cat
        }
        assert set(counts[counts >= len(category_sales) / 100].index) <= set(reported)
        for product, (total, estimate) in reported.items():
            assert total == len(category_sales) and counts[product] >= total / 200
            assert abs(estimate - counts[product]) <= total / 400

"""Tests that every built-in query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.queries.catalog import QUERIES
from tests.builders import settings
from tests.comparison import SQL_QUERIES, assert_tables_equal, run_sql


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, name, sample_dir, awkward_dir, empty_dir
):
    def assert_matches_sql(data_dir: str) -> None:
        assert_tables_equal(
            QUERIES[name](spark, data_dir).toArrow(),
            run_sql(SQL_QUERIES[name], data_dir),
            data_dir,
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, [sample_dir, awkward_dir, empty_dir]))


@pytest.mark.parametrize(
    "name",
    [
        "all_category_scorecard",
        "promo_review",
        "product_abc_classes",
        "quantile_band_matrix",
        "trailing_price_discounts",
    ],
)
def test_result_is_independent_of_session_config_and_broadcast_joins(
    spark, name, awkward_dir, monkeypatch
):
    monkeypatch.setattr("shelfspark.execution.BROADCAST_ROWS", 0)
    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.ansi.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": 7,
    }
    with settings(spark, conf_overrides):
        assert_tables_equal(
            QUERIES[name](spark, awkward_dir).toArrow(),
            run_sql(SQL_QUERIES[name], awkward_dir),
        )

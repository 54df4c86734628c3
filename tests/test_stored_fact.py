"""Tests that the fact table is materialized once and analyses read only the data they need."""

import re
from dataclasses import replace

import pytest

from shelfspark.cli import main
from shelfspark.operators.promotion import compute_promo_discount_cost
from shelfspark.operators.reconciliation import ReconciliationError
from shelfspark.plans.decision_run import run_decisions_from_fact
from shelfspark.plans.decisions import build_fact
from shelfspark.plans.stored_fact import StoredFact
from shelfspark.policy import DEFAULT_POLICY as POLICY
from shelfspark.policy import PolicyError, PriceBands
from shelfspark.queries.catalog import QUERIES
from shelfspark.queries.inputs import full_fact, main_fact
from shelfspark.sources.marketplace import Marketplace
from tests.builders import assert_df_equal, rows, sales, settings
from tests.comparison import SQL_QUERIES, assert_tables_equal, run_sql
from tests.test_decision_run import overstate_housewares_matrix
from tests.test_scaling import get_executed_plan


@pytest.fixture(scope="module")
def fact_dir(spark, awkward_dir, tmp_path_factory):
    """Return a directory containing only the fact table built from the edge-case dataset."""
    output_dir = str(tmp_path_factory.mktemp("fact"))
    assert main(["store-fact", awkward_dir, output_dir]) == 0
    return output_dir


@pytest.mark.parametrize(
    "name", ["sku_scorecard", "promo_review", "gross_profit_rollup"]
)
def test_queries_return_same_rows_without_raw_tables(
    spark, fact_dir, awkward_dir, name
):
    assert_tables_equal(
        QUERIES[name](spark, fact_dir).toArrow(),
        run_sql(SQL_QUERIES[name], awkward_dir),
    )


def test_custom_policy_recomputes_price_bands_on_read(spark, fact_dir, awkward_dir):
    bands = PriceBands(("cheap", "dear"), (40,), (0.1, 0.2))
    expected = build_fact(Marketplace.from_parquet(spark, awkward_dir), bands)
    assert_df_equal(
        full_fact(spark, fact_dir, replace(POLICY, price_bands=bands)), expected
    )


def test_promotion_query_prunes_partitions_by_category_and_month(spark, fact_dir):
    windows = POLICY.promotion_windows
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_executed_plan(
            compute_promo_discount_cost(
                main_fact(spark, fact_dir, POLICY, periods=windows.both), windows
            )
        )
    (partition_filters,) = re.findall(r"PartitionFilters: (.*), PushedFilters", plan)
    assert (
        all(
            value in partition_filters
            for value in ["housewares", "2017-10-01", "2017-11-26"]
        )
        and "Join" not in plan
    )


def test_replace_overwrites_table_and_read_rejects_excluded_categories(spark, tmp_path):
    table = StoredFact(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read(PriceBands())
    table.replace(sales(spark, {"cat": "old"}, {"cat": "007"}), None)
    table.replace(sales(spark, {"cat": "007"}, {"cat": ""}), ["007", "", "old"])
    assert rows(table.read(PriceBands(), ["007", "", "old"]), "cat") == [
        ("",),
        ("007",),
    ]
    for categories in (None, ["007", "housewares"]):
        with pytest.raises(PolicyError, match="holds only"):
            table.read(PriceBands(), categories)


@pytest.mark.parametrize("analysis", ["promo_review", "delist_list"])
def test_publishes_only_selected_analyses(spark, fact_dir, tmp_path, analysis):
    assert (
        main(["analyse", f"{fact_dir}/fact_items", str(tmp_path), "--only", analysis])
        == 0
    )
    assert [path.name for path in tmp_path.iterdir()] == [analysis]


def test_publishes_nothing_when_reconciliation_fails(
    spark, fact_dir, tmp_path, monkeypatch
):
    overstate_housewares_matrix(monkeypatch)
    with pytest.raises(ReconciliationError):
        run_decisions_from_fact(
            spark,
            f"{fact_dir}/fact_items",
            POLICY,
            str(tmp_path),
            ["price_band_matrix"],
        )
    assert not list(tmp_path.iterdir())

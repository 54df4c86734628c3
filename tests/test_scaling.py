"""Tests for physical plan properties that only matter at scale."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, key_filter
from shelfspark.models.categories import predict_categories
from shelfspark.operators import substitutes
from shelfspark.operators.ordering import (
    replicate_rows,
    add_running_totals,
    top_n_per_group,
)
from shelfspark.operators.promotion import compute_promo_discount_cost
from shelfspark.plans.decisions import build_fact
from shelfspark.policy import DEFAULT_POLICY
from shelfspark.queries.inputs import main_fact
from shelfspark.queries.promotions import promo_lift_decomposition
from shelfspark.sources.marketplace import Marketplace
from tests.builders import create_df, rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count
        for _, count in df.checkpoint()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]


def test_pushes_down_filters_and_prunes_unused_columns_and_tables(spark, sample_dir):
    fact = main_fact(spark, sample_dir, DEFAULT_POLICY, reviews=False)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_executed_plan(
            compute_promo_discount_cost(fact, DEFAULT_POLICY.promotion_windows)
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan))
    for condition in [
        "EqualTo(order_status",
        "In(product_category_name",
        "LessThan(order_purchase_timestamp",
    ]:
        assert condition in pushed_filters
    assert (
        "ReadSchema: struct<order_id:string,product_id:string,price:decimal(18,2)>"
        in plan
    )
    assert "order_reviews" not in plan


def test_both_order_item_joins_use_skew_optimization_without_forcing_it(spark):
    skewed_key = "string(if(id % 2 = 0, 0, id))"
    columns = {
        "order_items": [
            f"{skewed_key} order_id",
            "id order_item_id",
            f"{skewed_key} product_id",
            "md5(string(id)) seller_id",
        ],
        "order_headers": [
            "string(id) order_id",
            "'delivered' order_status",
            "id order_purchase_timestamp",
        ],
        "products": ["string(id) product_id", "'casa' product_category_name"],
        "order_reviews": ["nullif(string(id), '') order_id", "id review_score"],
    }
    tables = {
        name: spark.range(30_000, numPartitions=8).selectExpr(*exprs)
        for name, exprs in columns.items()
    }
    tables["order_items"] = tables["order_items"].withColumns(
        {"price": F.lit(1), "freight_value": F.lit(1)}
    )
    tables["category_translation"] = create_df(
        spark,
        "product_category_name string, product_category_name_english string",
        [("casa", "housewares")],
    )
    with settings(
        spark, {**SMALL_PARTITIONS, "spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    ):
        plan = get_executed_plan(
            build_fact(Marketplace(spark, tables.get), DEFAULT_POLICY.price_bands)
        )
    assert re.findall(r"skew=true\) \[([a-z_]+)#.*, Inner", plan) == [
        "order_id",
        "product_id",
    ]


def test_skew_optimization_applies_when_joining_to_own_aggregate(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    with settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in get_executed_plan(
            join_skewed_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (11, False)])
def test_broadcasts_lookup_only_within_row_limit(spark, size, broadcast, monkeypatch):
    monkeypatch.setattr("shelfspark.execution.BROADCAST_ROWS", 10)
    with settings(spark, NO_BROADCAST):
        joined = spark.range(100).join(broadcast_if_small(spark.range(size)), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == broadcast
        assert joined.count() == size


def test_running_totals_are_exact_and_evenly_partitioned_for_skewed_group(spark):
    rng = random.Random(2)
    groups = {
        group: [rng.randint(-9, 9) for _ in range(size)]
        for group, size in [("a", 3), ("hot", 4000), ("z", 700)]
    }
    records = [
        (group, n, value)
        for group, values in groups.items()
        for n, value in enumerate(values)
    ]
    with settings(spark, SMALL_PARTITIONS):
        totals = add_running_totals(
            create_df(spark, "key string, n int, value long", records),
            ["key"],
            ["n"],
            {"sum": "value"},
        )
        expected = [total for values in groups.values() for total in accumulate(values)]
        assert [row[-1] for row in rows(totals)] == expected
        assert max(count_rows_per_partition(totals)) < len(records) / 4


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_rows = top_n_per_group(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(top_rows))
    assert rows(top_rows) == [(0, 996, 2), (0, 998, 1), (1, 997, 2), (1, 999, 1)]


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts = create_df(
        spark, "key string, times long", [("hot", 1001), ("once", 1), ("never", 0)]
    ).coalesce(1)
    with settings(spark, SMALL_PARTITIONS):
        copies = replicate_rows(counts, "times", "copy", run_length=10)
        assert rows(copies, "key", "copy") == [
            *[("hot", n) for n in range(1, 1002)],
            ("once", 1),
        ]
        assert max(count_rows_per_partition(copies)) < 300


@pytest.mark.parametrize(
    "keys", [0, 5, 500, 5000], ids=["none", "pushed down", "broadcast", "Bloom filter"]
)
def test_key_filter_returns_exactly_the_matching_rows(spark, keys, monkeypatch):
    monkeypatch.setattr("shelfspark.execution.BROADCAST_ROWS", 1000)
    df = spark.range(30_000).selectExpr(
        "id", "string(id DIV 2) AS a", "int(id % 2) AS b"
    )
    keys_df = spark.range(2 * keys).selectExpr("string(id DIV 2) AS a", "1 AS b")
    assert rows(key_filter(keys_df)(df), "id") == [(2 * i + 1,) for i in range(keys)]


def test_promotion_window_filter_precedes_shuffle_by_product(spark, sample_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(promo_lift_decomposition(spark, sample_dir))
    assert re.findall(r"Join \[([a-z_]+)#", plan) == ["product_id", "order_id"]


def test_category_prediction_does_not_shuffle_products(spark, sample_dir):
    market = Marketplace.from_parquet(spark, sample_dir)
    assert "hashpartitioning" not in get_executed_plan(
        predict_categories(market.products, market.translation)
    )


def test_substitute_search_partitions_within_band_and_finds_nearest_price(spark):
    rng = random.Random(3)
    prices = [
        rng.choice([100, 101, 5000, 10 ** rng.uniform(2, 6)]) * 100 // 1
        + rng.randrange(40)
        for _ in range(600)
    ]
    skus = [
        (f"p{rng.randrange(3)}", f"s{n:03}", cents, rng.choice([0.1, 0.2]), n % 2)
        for n, cents in enumerate(prices)
    ]
    expected = [
        (
            seller,
            min(
                (abs(c - cents), -score, p, s)
                for p, s, c, score, is_flagged in skus
                if not is_flagged and p != product
            )[3],
        )
        for product, seller, cents, _, is_delisted in skus
        if is_delisted
    ]
    flagged = create_df(
        spark,
        "product_id string, seller_id string, c double, score double, goes int",
        skus,
    ).selectExpr(
        "*",
        "'c' AS cat",
        "'high' AS price_band",
        "c / 100 AS avg_price",
        "if(goes = 1, 'low_score', NULL) AS reason",
    )
    actual = substitutes.find_nearest_substitutes(flagged)
    assert rows(actual, "seller_id", "substitute_seller_id") == expected
    assert re.search(
        r"hashpartitioning\(cat#\d+, price_band#\d+, stretch#\d+, \d+\)",
        get_executed_plan(actual),
    )

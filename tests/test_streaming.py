"""Tests that streams match batch results regardless of micro-batch boundaries and recover from mid-batch failures."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.campaigns import (
    compute_hourly_totals,
    compute_cumulative_lift,
)
from shelfspark.operators.scoring import SKU_KEY, compute_sku_metrics
from shelfspark.plans.decisions import band_structure, build_fact, filter_main_category
from shelfspark.policy import DEFAULT_POLICY as POLICY
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import FACT_INPUT_SCHEMAS, SCHEMAS
from shelfspark.sources.storage import Folder
from shelfspark.streaming import reviews, sales
from shelfspark.streaming.runner import read_inbox
from tests.builders import (
    SimulatedJobFailure,
    assert_df_equal,
    create_df,
    rows,
    stopped_at,
)


def build_policy_fact(market):
    return build_fact(market, POLICY.price_bands, POLICY.categories)


def daily_totals(market):
    grouped = build_fact(market, POLICY.price_bands).groupBy(
        F.to_date("ts").alias("sale_date"), "cat", "price_band"
    )
    return grouped.agg(
        F.expr("count(*) AS items"), F.expr("zeroifnull(sum(price)) AS gmv")
    )


def hourly_lift(market):
    hourly_totals = compute_hourly_totals(
        filter_main_category(build_policy_fact(market), POLICY),
        POLICY.promotion_windows,
    )
    return compute_cumulative_lift(hourly_totals, POLICY.promotion_windows).drop(
        "baseline_total", "baseline_gmv"
    )


def review_means(market):
    return market.reviews.groupBy("order_id").agg(
        F.expr("count(*) reviews"), F.expr("avg(review_score) review_score")
    )


def standing_alerts(market):
    skus = compute_sku_metrics(filter_main_category(build_policy_fact(market), POLICY))
    return skus.filter("avg_review < 3 AND items >= 3").select(
        *SKU_KEY, "items", "avg_review"
    )


def reviews_of_deliveries(market):
    delivered = market.orders.filter("order_status = 'delivered'").selectExpr(
        "order_id AS delivery", "order_delivered_customer_date AS at"
    )
    join_condition = F.expr(
        "order_id = delivery AND review_answer_timestamp BETWEEN at AND at + INTERVAL 14 DAYS"
    )
    matched = (
        delivered.dropna()
        .join(market.reviews, join_condition, "left")
        .groupBy(F.col("delivery").alias("order_id"))
    )
    return matched.agg(
        F.expr("count(review_id) AS reviews"),
        F.expr("avg(review_score) AS review_score"),
    )


def match_job(live, _, path):
    return reviews.build_delivery_review_match_job(live.orders, live.reviews, path)


# Stream name -> (input tables, job factory, table commits per micro-batch, equivalent batch query).
STREAM_CASES = {
    "fact": (
        "order_items",
        sales.fact_ingest,
        1,
        lambda market: build_policy_fact(market).distinct(),
    ),
    "matrix": (
        "order_items",
        sales.live_band_matrix,
        2,
        lambda market: band_structure(build_policy_fact(market), POLICY),
    ),
    "days": ("order_items", sales.daily_band_totals, 1, daily_totals),
    "hours": ("order_items", sales.promo_monitor, 1, hourly_lift),
    "means": (
        "order_reviews",
        lambda live, _, path: reviews.build_review_means_job(live.reviews, path),
        1,
        review_means,
    ),
    "alerts": ("order_reviews", reviews.poor_review_alerts, 3, standing_alerts),
    "matches": ("order_reviews order_headers", match_job, 2, reviews_of_deliveries),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_batch_after_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    tables, make_job, commits_per_batch, batch_query = STREAM_CASES[name]
    market = Marketplace.from_parquet(spark, awkward_dir)
    input_splits = {
        table: market.table(table).randomSplit([1.0, 1.0, 1.0], seed=1)
        for table in tables.split()
    }

    def restart_job(append_input: bool = False):
        if append_input:
            for table, splits in input_splits.items():
                splits.pop().write.mode("append").parquet(f"{tmp_path}/{table}")
        live = market.replacing(
            **{
                table: read_inbox(spark, f"{tmp_path}/{table}", table)
                for table in input_splits
            }
        )
        return make_job(live, POLICY, f"{tmp_path}/store")

    restart_job(append_input=True).drain()
    with stopped_at(monkeypatch, Folder, "create_text", call=commits_per_batch):
        restart_job(append_input=True).drain()

    def store_then_fail(*batch_args):
        job.store(*batch_args)
        raise SimulatedJobFailure("killed before the checkpoint")

    job = restart_job()
    with pytest.raises(Exception, match="killed before the checkpoint"):
        replace(job, store=store_then_fail).drain()

    restart_job(append_input=True).drain()
    expected = batch_query(market)
    assert_df_equal(restart_job().result().select(expected.columns), expected)


def deliver_to_inbox(spark, inbox_dir, table: str, *records: dict):
    create_df(spark, SCHEMAS[table], list(records)).write.mode("append").parquet(
        f"{inbox_dir}/{table}"
    )
    return read_inbox(spark, f"{inbox_dir}/{table}", table)


def test_alert_is_raised_cleared_and_raised_again(spark, tmp_path):
    purchases = [("a", "pan"), ("a", "pan"), ("b", "pan"), ("a", "rare")]
    static_tables = {
        "order_items": [
            (order, n, product, "s", 10, 1)
            for n, (order, product) in enumerate(purchases)
        ],
        "order_headers": [(order, "delivered", "2017-06-01") for order in "ab"],
        "products": [("pan", "casa"), ("rare", "casa")],
        "category_translation": [("casa", "housewares")],
    }
    market = Marketplace(
        spark,
        lambda name: create_df(spark, FACT_INPUT_SCHEMAS[name], static_tables[name]),
    )

    def process_review(order_id: str, score: int) -> list[tuple]:
        stream = deliver_to_inbox(
            spark,
            tmp_path,
            "order_reviews",
            {"order_id": order_id, "review_score": score},
        )
        job = reviews.poor_review_alerts(
            market.replacing(order_reviews=stream), POLICY, f"{tmp_path}/store"
        )
        job.drain()
        return rows(job.result(), "product_id", "items", "avg_review")

    assert process_review("a", 1) == [("pan", 3, 1.0)]
    assert process_review("a", 5) == []
    assert process_review("b", 2) == [("pan", 3, 2.67)]


def test_matches_early_and_late_arriving_reviews_to_deliveries(spark, tmp_path):
    def process_batch(delivered_ids: str, *review_rows: tuple) -> list[tuple]:
        header = {
            "order_status": "delivered",
            "order_delivered_customer_date": "2018-01-01",
        }
        review_records = [
            dict(zip(["order_id", "review_answer_timestamp", "review_score"], row))
            for row in review_rows
        ]
        job = reviews.build_delivery_review_match_job(
            deliver_to_inbox(
                spark,
                tmp_path,
                "order_headers",
                *[{"order_id": order, **header} for order in delivered_ids],
            ),
            deliver_to_inbox(spark, tmp_path, "order_reviews", *review_records),
            f"{tmp_path}/store",
        )
        job.drain()
        return rows(
            job.result(), "order_id", "reviews", "first_answered", "review_score"
        )

    assert (
        process_batch(
            "",
            ("a", "2018-01-15", 4),
            ("b", "2018-01-15 00:00:00.000001", 1),
            ("c", "2030-01-01", 1),
        )
        == []
    )
    assert process_batch("ab") == [
        ("a", 1, datetime(2018, 1, 15), 4.0),
        ("b", 0, None, None),
    ]
    assert process_batch("", ("a", "2018-01-01", 1), ("a", "2017-12-31", 1))[0] == (
        "a",
        2,
        datetime(2018, 1, 1),
        2.5,
    )


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    stream = deliver_to_inbox(
        spark, tmp_path, "order_reviews", {"order_id": "a", "review_score": 1}
    )
    job = reviews.build_review_means_job(stream, f"{tmp_path}/store")
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        deliver_to_inbox(
            spark, tmp_path, "order_reviews", {"order_id": "a", "review_score": 4}
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "reviews", "review_score") == [(2, 2.5)]
    assert spark.conf.getAll == original_conf


def test_missing_checkpoint_raises_instead_of_skipping_new_rows(spark, tmp_path):
    stream = deliver_to_inbox(
        spark, tmp_path, "order_reviews", {"order_id": "a", "review_score": 1}
    )
    reviews.build_review_means_job(stream, f"{tmp_path}/store").drain()
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        reviews.build_review_means_job(stream, f"{tmp_path}/copy").drain()

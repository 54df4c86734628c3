"""Tests that an incremental job's shuffle volume scales with batch size rather than store size."""

import pytest

from shelfspark.execution import stored
from shelfspark.plans.decisions import build_fact
from shelfspark.plans.incremental import FactStore, PriceHistoryStore
from shelfspark.plans.ledger_jobs import ClaimStore
from shelfspark.policy import DEFAULT_POLICY as POLICY
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.tables import create_empty_df
from shelfspark.streaming import reviews, sales
from shelfspark.streaming.runner import read_inbox
from tests.builders import settings, count_shuffle_records

BATCH_ORDERS = 20
LINES_PER_ORDER = 500
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
DAY = "TIMESTAMP_NTZ '2018-01-01'"
COLUMN_EXPRS_BY_TABLE = {
    "order_items": [
        "key order_id",
        "1L order_item_id",
        "key product_id",
        "'s' seller_id",
        "10.00 price",
    ],
    "order_headers": [
        "key order_id",
        "'delivered' order_status",
        f"{DAY} order_purchase_timestamp",
        f"{DAY} order_delivered_customer_date",
    ],
    "order_reviews": [
        "key order_id",
        "1 review_score",
        f"{DAY} review_answer_timestamp",
    ],
    "products": ["key product_id", "'0' product_category_name"],
    "category_translation": [
        "key product_category_name",
        "'housewares' product_category_name_english",
    ],
    "ledger_claims": ["key claim_id"],
}


def create_marketplace(spark, num_orders: int) -> Marketplace:
    """Create `num_orders` orders, each with one line item for a distinct product, one review and one claim."""

    def build_table(name: str):
        keys_df = spark.range(
            0, 1 if name == "category_translation" else num_orders, 1, 1
        ).selectExpr("string(id) AS key")
        return create_empty_df(spark, SCHEMAS[name]).unionByName(
            keys_df.selectExpr(*COLUMN_EXPRS_BY_TABLE[name]), allowMissingColumns=True
        )

    return Marketplace(spark, build_table)


def streamed(make_job, *table_names: str):
    def run_batch(
        full_market: Marketplace, batch: Marketplace, path: str, _: int
    ) -> None:
        for name in table_names:
            batch.table(name).write.mode("append").parquet(f"{path}/{name}")
        input_streams = {
            name: read_inbox(full_market.spark, f"{path}/{name}", name)
            for name in table_names
        }
        make_job(
            full_market.replacing(**input_streams), POLICY, f"{path}/store"
        ).drain()

    return run_batch


JOBS = {
    "fact stream": streamed(sales.fact_ingest, "order_items"),
    "matrix stream": streamed(sales.live_band_matrix, "order_items"),
    "alert stream": streamed(reviews.poor_review_alerts, "order_reviews"),
    "match stream": streamed(
        lambda market, _, path: reviews.build_delivery_review_match_job(
            market.orders, market.reviews, path
        ),
        "order_headers",
        "order_reviews",
    ),
    "fact merge": lambda full_market, batch, path, load_id: FactStore(
        batch.spark, path, POLICY
    ).apply(batch.replacing(products=full_market.products), load_id),
    "price merge": lambda _, batch, path, load_id: PriceHistoryStore(
        batch.spark, path, POLICY.price_bands
    ).merge(build_fact(batch, POLICY.price_bands), load_id),
    "claim merge": lambda _, batch, path, load_id: ClaimStore(batch.spark, path).merge(
        batch.table("ledger_claims"), load_id
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_shuffle_volume_does_not_grow_with_store_size(spark, tmp_path, name):
    def measure_shuffle(num_orders: int) -> int:
        full_market = create_marketplace(spark, num_orders)
        batch = create_marketplace(spark, BATCH_ORDERS)
        path = tmp_path / str(num_orders)
        JOBS[name](full_market, full_market, str(path), 1)
        return count_shuffle_records(
            spark, path / "log", lambda: JOBS[name](full_market, batch, str(path), 2)
        )

    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 2},
    ):
        assert 0 < measure_shuffle(3000) <= 1.2 * measure_shuffle(300)


def test_fact_load_shuffles_line_items_once(spark, tmp_path):
    market = create_marketplace(spark, BATCH_ORDERS)
    store = FactStore(spark, str(tmp_path), POLICY)
    items_df = stored(
        market.items.selectExpr(
            "*", f"explode(sequence(1, {LINES_PER_ORDER})) AS copy"
        ).drop("copy")
    )
    with settings(spark, NO_BROADCAST):
        shuffle_records = count_shuffle_records(
            spark,
            tmp_path / "log",
            lambda: store.apply(market.replacing(order_items=items_df), 1),
        )
    assert store.fact.read().count() == BATCH_ORDERS * LINES_PER_ORDER
    assert shuffle_records < 1.1 * BATCH_ORDERS * LINES_PER_ORDER


def test_full_read_after_upsert_shuffles_only_keys(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key bigint, version int", ["key"])
    actual = []
    table.upsert(spark.range(10_000).selectExpr("id DIV 500 AS key", "1 AS version"), 1)
    table.upsert(spark.range(19, 21).selectExpr("id AS key", "2 AS version"), 2)
    with settings(spark, NO_BROADCAST):
        assert (
            count_shuffle_records(
                spark, tmp_path / "log", lambda: actual.extend(table.read().collect())
            )
            < 100
        )
    assert sorted(actual) == [
        *[(row_id // 500, 1) for row_id in range(9500)],
        (19, 2),
        (20, 2),
    ]

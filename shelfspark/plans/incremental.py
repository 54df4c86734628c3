"""Tables that are updated incrementally with each load, without a full rebuild.

Each step of a load is one named batch of a ``BatchTable``. Loads are idempotent: reapplying one skips its
completed steps, so an interrupted job can be resumed by rerunning it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import (
    broadcast_if_small,
    checkpointed,
    join_skewed_lookup,
    key_filter,
)
from shelfspark.functions.numbers import safe_divide
from shelfspark.operators.delisting import diff_delist_lists
from shelfspark.operators.fact import FACT_SCHEMA, is_delivered
from shelfspark.operators.price_history import (
    OFFER_KEY,
    closing_sales,
    build_price_periods,
)
from shelfspark.operators.scoring import SKU_KEY
from shelfspark.plans.decisions import build_fact
from shelfspark.plans.outputs import OUTPUT_SCHEMAS
from shelfspark.policy import Policy, PriceBands
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.tables import conform_to_schema


class FactStore:
    """An incrementally updated fact table. Delivered orders and their reviews may arrive in either order."""

    def __init__(self, spark: SparkSession, path: str, policy: Policy) -> None:
        self.policy = policy
        self.fact = BatchTable(
            spark,
            f"{path}/fact_items",
            f"{FACT_SCHEMA}, inserted_load int, updated_load int",
            keys=["order_id"],
        )
        self._scores = BatchTable(
            spark,
            f"{path}/review_totals",
            "order_id string, score_sum bigint, scores bigint, load int",
            ["order_id"],
        )

    def apply(self, increment: Marketplace, load_id: int) -> None:
        """Upsert the load's orders and update the review scores of existing orders that have new reviews.

        ``increment`` holds the new orders with their line items, the new reviews and the full catalogue. A
        re-sent order replaces its existing rows, or deletes them if it is no longer delivered. Load IDs must
        be increasing. Only the orders affected by a load are written.
        """
        if self.fact.has(load_id):
            return
        review_totals = increment.reviews.groupBy("order_id").agg(
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("scores"),
            F.lit(load_id).alias("load"),
        )
        self._scores.append(review_totals, load_id)

        incoming_ids = increment.orders.select("order_id")
        pruned_increment = increment.replacing(products=self._sold_products(increment))
        inserted = build_fact(
            pruned_increment,
            self.policy.price_bands,
            self.policy.categories,
            review_means=self._means(incoming_ids),
        )
        upserts = inserted.withColumn("inserted_load", F.lit(load_id))
        if self.fact.batch_names():
            reviewed_ids = self._scores.read_batch(load_id).select("order_id")
            ids_to_refresh = checkpointed(
                reviewed_ids.join(incoming_ids, "order_id", "left_anti")
            )
            existing_rows = self.fact.read(only=ids_to_refresh).drop(
                "review_score", "updated_load"
            )
            review_means = broadcast_if_small(self._means(ids_to_refresh))
            upserts = upserts.unionByName(
                join_skewed_lookup(existing_rows, review_means, "order_id", "left")
            )
        upserts = upserts.withColumn(
            "updated_load", F.greatest("inserted_load", "reviewed_load")
        )
        self.fact.upsert(
            upserts, load_id, deletes=increment.orders.filter(~is_delivered())
        )

    def _sold_products(self, increment: Marketplace) -> DataFrame:
        """Return the load's sold products in the policy's categories, broadcast if small to avoid shuffling line items."""
        category_names = increment.translation.filter(
            F.col("product_category_name_english").isin(*self.policy.categories)
        )
        sold_products = key_filter(increment.items.select("product_id"))(
            increment.products
        )
        in_scope = sold_products.join(
            category_names, "product_category_name", "left_semi"
        )
        return broadcast_if_small(
            in_scope.select("product_id", "product_category_name")
        )

    def _means(self, order_ids: DataFrame) -> DataFrame:
        """Return each order's mean review score to date, and the latest load that contained a review for it."""
        return (
            self._scores.read(only=order_ids)
            .groupBy("order_id")
            .agg(
                safe_divide(F.sum("score_sum"), F.sum("scores")).alias("review_score"),
                F.max("load").alias("reviewed_load"),
            )
        )


class PriceHistoryStore:
    """The SCD Type 2 price history of every offer. Late-arriving sales split or correct the stored periods."""

    def __init__(self, spark: SparkSession, path: str, bands: PriceBands) -> None:
        self.bands = bands
        offer_schema = "product_id string, seller_id string"
        period_schema = (
            "valid_from date, valid_to date, price decimal(18,2), price_band string"
        )
        self.history = BatchTable(
            spark, f"{path}/history", f"{offer_schema}, {period_schema}", keys=OFFER_KEY
        )
        # Store daily closing sales too: splitting a period at a late-arriving price change requires the next sale date.
        self._closes = BatchTable(
            spark,
            f"{path}/closing_sales",
            f"{offer_schema}, ts timestamp_ntz, price decimal(18,2)",
            keys=OFFER_KEY,
        )

    def merge(self, sales: DataFrame, load_id: str | int) -> None:
        """Rebuild the price periods of the offers that appear in ``sales``, a DataFrame of fact rows."""
        self._closes.append(closing_sales(sales), load_id)
        affected_offers = self._closes.read_batch(load_id).select(OFFER_KEY)
        self.history.upsert(
            build_price_periods(
                closing_sales(self._closes.read(only=affected_offers)), self.bands
            ),
            load_id,
        )


class DelistRegistry:
    """The current delist list for one category, with a change log for each run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.listed = BatchTable(
            spark, f"{path}/delist_list", OUTPUT_SCHEMAS["delist_list"], keys=SKU_KEY
        )
        self.log = BatchTable(
            spark,
            f"{path}/changes",
            """run string, product_id string, seller_id string, price_band string, change_kind string,
            old_reason string, new_reason string, old_score double, new_score double""",
        )

    def merge(self, delist: DataFrame, run_id: str) -> DataFrame:
        """Sync the stored list to ``delist``, writing only the changed rows, and return the logged changes."""
        old_list = self.listed.read()
        new_list = conform_to_schema(delist, OUTPUT_SCHEMAS["delist_list"])
        # Write the change log first: the diff can't be recomputed once the list has been merged.
        self.log.append(
            diff_delist_lists(old_list, new_list).withColumn("run", F.lit(run_id)),
            run_id,
        )
        changes = self.log.read_batch(run_id).drop("run")
        self.listed.upsert(
            new_list.subtract(old_list),
            run_id,
            deletes=changes.filter("change_kind = 'removed'"),
        )
        return changes

"""Streaming jobs for review aggregates, poor-review alerts and delivery-to-review matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup
from shelfspark.functions.dates import days
from shelfspark.functions.numbers import safe_divide
from shelfspark.functions.rounding import half_away
from shelfspark.operators.assortment import is_poorly_reviewed
from shelfspark.operators.fact import is_delivered
from shelfspark.operators.scoring import SKU_KEY
from shelfspark.plans.decisions import build_fact
from shelfspark.policy import Policy
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.tables import union_all
from shelfspark.streaming.runner import StreamJob, commit_state_on_replay

_SKU_SCHEMA = "product_id string, seller_id string, price_band string"
MEANS_SCHEMA = """
    order_id string, reviews bigint, scored_reviews bigint, review_score double, last_answered timestamp_ntz"""
EVENTS_SCHEMA = """
    order_id string, delivered_at timestamp_ntz, answered_at timestamp_ntz, reviews bigint, scores bigint,
    score_sum bigint"""
MATCHES_SCHEMA = """
    order_id string, delivered_at timestamp_ntz, reviews bigint, first_answered timestamp_ntz, review_score double"""


def _aggregate_review_means(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.count("review_score").alias("scored_reviews"),
        F.avg("review_score").alias("review_score"),
        F.max("review_answer_timestamp").alias("last_answered"),
    )


def build_review_means_job(reviews_df: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains review count and mean score per order. Each batch upserts only changed orders."""
    means_table = BatchTable(
        reviews_df.sparkSession,
        f"{path}/order_reviews",
        MEANS_SCHEMA,
        keys=["order_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_state_on_replay(batch_df, means_table, batch_id)
        means_table.upsert(batch_df, batch_id)

    return StreamJob(
        _aggregate_review_means(reviews_df), process_batch, path, means_table.read
    )


def poor_review_alerts(market: Marketplace, policy: Policy, path: str) -> StreamJob:
    """Build a job that maintains an alert for each main-category SKU while it meets the hard review rule.

    The marketplace's ``order_reviews`` must be a stream. Sales are snapshotted on the first start. Each batch
    applies deltas from its changed orders to per-SKU running totals, which avoids rereading all orders of a
    high-volume SKU.
    """
    spark = market.spark
    sales_table = BatchTable(
        spark,
        f"{path}/sku_orders",
        f"{_SKU_SCHEMA}, order_id string, units bigint",
        keys=["order_id"],
    )
    means_table = BatchTable(
        spark, f"{path}/order_reviews", MEANS_SCHEMA, keys=["order_id"]
    )
    totals_table = BatchTable(
        spark,
        f"{path}/sku_totals",
        f"{_SKU_SCHEMA}, items bigint, reviewed bigint, score_sum decimal(38,14)",
        keys=SKU_KEY,
    )
    alerts_table = BatchTable(
        spark,
        f"{path}/alerts",
        f"{_SKU_SCHEMA}, items bigint, avg_review double",
        keys=SKU_KEY,
    )

    if not totals_table.has("first-start"):
        fact_df = build_fact(
            market.without_reviews(), policy.price_bands, [policy.main_category]
        )
        sales_table.replace(
            fact_df.groupBy(*SKU_KEY, "order_id").agg(F.count("*").alias("units")),
            "first-start",
        )
        sku_units_df = (
            sales_table.read().groupBy(SKU_KEY).agg(F.sum("units").alias("items"))
        )
        totals_table.replace(
            sku_units_df.withColumns({"reviewed": F.lit(0), "score_sum": F.lit(0)}),
            "first-start",
        )

    def compute_updated_totals(changes_df: DataFrame) -> DataFrame:
        order_ids_df = changes_df.select("order_id")
        # Use decimals so that retracting an order's previous mean subtracts exactly what was added.
        signed_score_dfs = [
            df.selectExpr(
                "order_id",
                f"{sign} AS sign",
                "CAST(review_score AS DECIMAL(24,14)) AS score",
            ).dropna()
            for df, sign in [(changes_df, 1), (means_table.read(only=order_ids_df), -1)]
        ]
        deltas_df = checkpointed(
            join_skewed_lookup(
                sales_table.read(only=order_ids_df),
                union_all(signed_score_dfs),
                "order_id",
            ).selectExpr(
                *SKU_KEY,
                "sign * units AS reviewed",
                "CAST(sign * units AS DECIMAL(13,0)) * score AS score_sum",
            )
        )
        combined_df = union_all(
            [totals_table.read(only=deltas_df.select(SKU_KEY)), deltas_df],
            fill_missing=True,
        )
        return combined_df.groupBy(SKU_KEY).agg(
            *[F.sum(name).alias(name) for name in ["items", "reviewed", "score_sum"]]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = checkpointed(batch_df)
        # Update the totals first: they need the previous means, which the next upsert overwrites.
        if not totals_table.has(batch_id):
            totals_table.upsert(compute_updated_totals(changes_df), batch_id)
        means_table.upsert(changes_df, batch_id)
        sku_scores_df = totals_table.read_batch(batch_id).withColumn(
            "avg_review", half_away(safe_divide("score_sum", "reviewed"), 2)
        )
        # Upserted rows take precedence over deletes, so this removes only the alerts that no longer apply.
        existing_alerts_df = alerts_table.read(only=sku_scores_df.select(SKU_KEY))
        alerts_table.upsert(
            sku_scores_df.filter(is_poorly_reviewed(policy.thresholds)),
            batch_id,
            deletes=existing_alerts_df,
        )

    return StreamJob(
        _aggregate_review_means(market.reviews), process_batch, path, alerts_table.read
    )


def build_delivery_review_match_job(
    orders_df: DataFrame, reviews_df: DataFrame, path: str, window_days: int = 14
) -> StreamJob:
    """Build a job that matches each delivery to reviews answered within ``window_days`` after it, in any arrival order.

    A stream-stream outer join would require a watermark and therefore drop late rows. Instead, both streams
    are appended to one event log, and each batch recomputes the matches for the affected orders.
    """
    spark = orders_df.sparkSession
    events_table = BatchTable(spark, f"{path}/events", EVENTS_SCHEMA, keys=["order_id"])
    matches_table = BatchTable(
        spark, f"{path}/matches", MATCHES_SCHEMA, keys=["order_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_totals_df = batch_df.groupBy(
            "order_id", "delivered_at", "answered_at"
        ).agg(
            F.count("answered_at").alias("reviews"),
            F.count("review_score").alias("scores"),
            F.sum("review_score").alias("score_sum"),
        )
        events_table.append(event_totals_df, batch_id)
        history_df = events_table.read(
            only=events_table.read_batch(batch_id).select("order_id").distinct()
        )
        deliveries_df = (
            history_df.filter("delivered_at IS NOT NULL")
            .select("order_id", "delivered_at")
            .distinct()
        )
        is_within_window = F.col("answered_at").between(
            F.col("delivered_at"), F.col("delivered_at") + days(window_days)
        )
        matches_df = (
            join_skewed_lookup(
                history_df.drop("delivered_at"), deliveries_df, "order_id"
            )
            .filter(is_within_window | F.isnull("answered_at"))
            .groupBy("order_id", "delivered_at")
            .agg(
                F.sum("reviews").alias("reviews"),
                F.min("answered_at").alias("first_answered"),
                safe_divide(F.sum("score_sum"), F.sum("scores")).alias("review_score"),
            )
        )
        matches_table.upsert(matches_df, batch_id)

    delivery_events_df = orders_df.filter(is_delivered()).selectExpr(
        "order_id", "order_delivered_customer_date AS delivered_at"
    )
    review_events_df = reviews_df.selectExpr(
        "order_id", "review_answer_timestamp AS answered_at", "review_score"
    )
    events_df = delivery_events_df.filter("delivered_at IS NOT NULL").unionByName(
        review_events_df, allowMissingColumns=True
    )
    return StreamJob(events_df, process_batch, path, matches_table.read)

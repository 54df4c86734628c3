"""Streaming jobs over order items. Each takes a marketplace with a streaming ``order_items`` and static other tables.

Items are joined to the static tables per micro-batch rather than in the streaming plan. A stateful plan runs
without adaptive query execution, so a best-selling product would skew the join onto one task. The static tables
are filtered to the batch's orders and products on read, so shuffle volume scales with the batch size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed
from shelfspark.functions.bands import band_margin
from shelfspark.functions.dates import date_of, timestamp_ntz_literal
from shelfspark.functions.numbers import safe_divide, total
from shelfspark.functions.rounding import half_away
from shelfspark.operators.campaigns import (
    compute_hourly_totals,
    compute_cumulative_lift,
)
from shelfspark.operators.fact import FACT_SCHEMA, ITEM_KEY
from shelfspark.operators.structure import MATRIX_SCHEMA, band_matrix
from shelfspark.plans.decisions import build_fact
from shelfspark.policy import Policy
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.tables import union_all
from shelfspark.streaming.runner import StreamJob

DAILY_TOTALS_SCHEMA = "sale_date date, cat string, price_band string, items bigint, gmv decimal(28,2), gp double"
MONITOR_SCHEMA = """
    hour_of_week int, event_items bigint, event_gmv decimal(28,2), baseline_total decimal(28,2),
    baseline_gmv double, running_lift_pct double"""


def fact_ingest(market: Marketplace, policy: Policy, path: str) -> StreamJob:
    """Append each order item to the fact table exactly once, however late a duplicate arrives.

    Items are deduplicated against the table itself. A duplicate has the same purchase time as the original, so
    each batch scans only the files that overlap its own range of purchase times.
    """
    fact_table = BatchTable(
        market.spark, f"{path}/fact_items", FACT_SCHEMA, ITEM_KEY, append_only=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_df = build_fact(
            market.around(batch_df), policy.price_bands, policy.categories
        )
        deduped_df = checkpointed(fact_df.distinct())
        min_ts, max_ts = deduped_df.agg(
            F.min("ts").cast("string"), F.max("ts").cast("string")
        ).first()
        existing_df = fact_table.read(only=deduped_df.select("order_id")).filter(
            F.col("ts").between(
                timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
            )
        )
        fact_table.append(deduped_df.join(existing_df, ITEM_KEY, "left_anti"), batch_id)

    return StreamJob(market.items, process_batch, path, fact_table.read)


def live_band_matrix(market: Marketplace, policy: Policy, path: str) -> StreamJob:
    """Update the band matrix incrementally. A table of distinct products per band keeps the ``skus`` count exact."""
    seen_table = BatchTable(
        market.spark,
        f"{path}/products_seen",
        "cat string, price_band string, product_id string",
        ["product_id"],
    )
    matrix_table = BatchTable(
        market.spark,
        f"{path}/matrix",
        f"{MATRIX_SCHEMA}, review_sum double, reviewed bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_df = build_fact(
            market.around(batch_df), policy.price_bands, policy.categories
        )
        sales_df = checkpointed(
            fact_df.groupBy(seen_table.columns).agg(
                F.count("*").alias("items"),
                F.sum("price").alias("gmv"),
                F.sum("review_score").alias("review_sum"),
                F.count("review_score").alias("reviewed"),
            )
        )
        seen_table.append(
            sales_df.join(
                seen_table.read(only=sales_df.select("product_id")),
                seen_table.columns,
                "left_anti",
            ),
            batch_id,
        )
        new_products_df = seen_table.read_batch(batch_id).withColumn("skus", F.lit(1))
        totals_df = (
            union_all(
                [matrix_table.read(), sales_df, new_products_df], fill_missing=True
            )
            .groupBy("cat", "price_band")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ["skus", "items", "gmv", "review_sum", "reviewed"]
                ]
            )
            .withColumn(
                "avg_review", half_away(safe_divide("review_sum", "reviewed"), 2)
            )
        )
        matrix_table.replace(
            band_matrix(totals_df, policy.thresholds.gap_ratio), batch_id
        )

    return StreamJob(
        market.items,
        process_batch,
        path,
        lambda: matrix_table.read().drop("review_sum", "reviewed"),
    )


def daily_band_totals(market: Marketplace, policy: Policy, path: str) -> StreamJob:
    """Upsert units, GMV and gross profit per day, category and band. Late items update their original sale date."""
    table = BatchTable(
        market.spark,
        f"{path}/daily_totals",
        DAILY_TOTALS_SCHEMA,
        ["sale_date", "cat", "price_band"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_df = build_fact(
            market.without_reviews().around(batch_df), policy.price_bands
        )
        items_df = fact_df.withColumns(
            {"sale_date": date_of("ts"), "items": F.lit(1), "gmv": F.col("price")}
        )
        updates_df = (
            union_all([table.read(), items_df], fill_missing=True)
            .groupBy(table.keys)
            .agg(
                F.sum("items").alias("items"),
                total("gmv").alias("gmv"),
                F.count("order_id").alias("arrived"),
            )
            .filter("arrived > 0")
        )
        table.upsert(
            updates_df.withColumn(
                "gp", F.col("gmv") * band_margin("price_band", policy.price_bands)
            ),
            batch_id,
        )

    return StreamJob(market.items, process_batch, path, table.read)


def promo_monitor(market: Marketplace, policy: Policy, path: str) -> StreamJob:
    """Track the main category's promotion hour by hour against the same hours of the baseline weeks."""
    table = BatchTable(market.spark, f"{path}/monitor", MONITOR_SCHEMA)
    windows = policy.promotion_windows
    if not table.has("blank-week"):
        table.replace(compute_cumulative_lift(table.read(), windows), "blank-week")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_market = market.without_reviews().around(batch_df)
        hourly_df = compute_hourly_totals(
            build_fact(
                batch_market, policy.price_bands, [policy.main_category], windows.both
            ),
            windows,
        )
        table.replace(
            compute_cumulative_lift(
                union_all([table.read(), hourly_df], fill_missing=True), windows
            ),
            batch_id,
        )

    return StreamJob(
        market.items, process_batch, path, lambda: table.read().drop("baseline_total")
    )

"""Data quality checks on the raw transaction tables, and a breakdown of rows excluded from the fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.numbers import safe_divide, total
from shelfspark.functions.text import is_blank, concat_matching_labels
from shelfspark.operators.fact import ITEM_KEY, is_delivered
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.tables import union_all


def _flag_key_exists(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's ``key`` exists in ``parent``, where it must be unique."""
    joined = df.join(parent.select(key, F.lit(True).alias(flag_col)), key, "left")
    return joined.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def validate_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per distinct order line, with its failure ``reasons`` and ``copies`` and ``quarantined`` counts.

    ``reasons`` is empty for a valid line. A duplicated but otherwise valid line keeps one copy.
    """
    lines = items.groupBy(items.columns).agg(F.count("*").alias("copies"))
    lines = _flag_key_exists(lines, products, "product_id", "has_product")
    lines = _flag_key_exists(lines, orders, "order_id", "has_order")
    reasons = concat_matching_labels(
        {
            "repeated": F.expr("copies > 1"),
            "unknown_order": F.expr("NOT has_order"),
            "unknown_product": F.expr("NOT has_product"),
            "bad_price": F.expr("price IS NULL OR price <= 0"),
            "bad_freight": F.expr("freight_value IS NULL OR freight_value < 0"),
        }
    )
    retained_copies = F.col("reasons").isin("", "repeated").cast("long")
    validated = lines.select(*items.columns, "copies", reasons.alias("reasons"))
    return validated.withColumn("quarantined", F.col("copies") - retained_copies)


def _summarize_checks(
    group_counts: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per check, summing each group's row ``count`` and the check's violation count expression."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum("count")).alias("rows_checked"),
            F.zeroifnull(F.sum(violation_count)).alias("violations"),
        )
        for name, violation_count in checks.items()
    ]
    return group_counts.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _count_when(condition: Column) -> Column:
    return F.when(condition, F.col("count"))


def _count_duplicates(
    check_name: str, table: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return _summarize_checks(
        table.groupBy(*key_cols).count(), {check_name: F.col("count") - 1}
    )


def _count_orphans(
    check_name: str, table: DataFrame, key: str, parent: DataFrame
) -> DataFrame:
    key_counts = _flag_key_exists(table.groupBy(key).count(), parent, key, "has_parent")
    return _summarize_checks(
        key_counts, {check_name: _count_when(~F.col("has_parent"))}
    )


def _count_violations(
    check_name: str, table: DataFrame, condition: Column
) -> DataFrame:
    return _summarize_checks(
        table.withColumn("count", F.lit(1)), {check_name: _count_when(condition)}
    )


def audit_integrity(market: Marketplace) -> DataFrame:
    """Count duplicate keys, orphaned rows and missing or invalid values in the raw tables, with one row per check.

    Rows are aggregated by key before any join, so a skewed key joins as a single row.
    """
    items = market.items
    orders = market.orders
    reviews = market.reviews
    category_counts = market.products.groupBy("product_category_name").count()
    is_blank_category = is_blank("product_category_name")
    category_checks = {
        "product_blank_category": _count_when(is_blank_category),
        "product_untranslated": _count_when(
            ~is_blank_category & ~F.col("is_translated")
        ),
    }
    check_results = [
        _count_duplicates("item_repeated", items, ITEM_KEY),
        _count_orphans("item_unknown_order", items, "order_id", orders),
        _count_orphans("item_unknown_product", items, "product_id", market.products),
        _count_duplicates("review_repeated_id", reviews, ["review_id"]),
        _count_orphans("review_unknown_order", reviews, "order_id", orders),
        _count_violations(
            "review_bad_score",
            reviews,
            F.expr("review_score IS NULL OR review_score NOT BETWEEN 1 AND 5"),
        ),
        _count_orphans(
            "order_without_items",
            orders,
            "order_id",
            items.select("order_id").distinct(),
        ),
        _count_orphans(
            "order_unknown_customer", orders, "customer_id", market.customers
        ),
        _count_violations(
            "order_missing_delivery",
            orders,
            is_delivered() & F.isnull("order_delivered_customer_date"),
        ),
        _summarize_checks(
            _flag_key_exists(
                category_counts,
                market.translation,
                "product_category_name",
                "is_translated",
            ),
            category_checks,
        ),
    ]
    return union_all(check_results).withColumn("passed", F.col("violations") == 0)


def build_scope_funnel(market: Marketplace, categories: Sequence[str]) -> DataFrame:
    """Summarize the order lines and GMV dropped by each fact table join or filter, and those that remain in scope."""
    translated_products = join_skewed_lookup(
        market.products, market.translation, "product_category_name", "left"
    )
    lines = market.items.join(
        translated_products.withColumn("has_product", F.lit(True)), "product_id", "left"
    )
    lines = lines.join(
        market.orders.withColumn("has_order", F.lit(True)), "order_id", "left"
    )
    stages = {
        "unknown_order": F.isnull("has_order"),
        "not_delivered": ~is_delivered(),
        "unknown_product": F.isnull("has_product"),
        "no_category": F.isnull("product_category_name"),
        "untranslated": F.isnull("product_category_name_english"),
        "other_category": ~F.col("product_category_name_english").isin(*categories),
        "in_scope": F.lit(True),
    }
    stage = F.coalesce(*[F.when(condition, name) for name, condition in stages.items()])
    stage_metrics = [
        F.struct(
            F.lit(name).alias("stage"),
            F.count_if(F.col("stage") == name).alias("item_rows"),
            total("price", F.col("stage") == name).alias("gmv"),
        )
        for name in stages
    ]
    funnel = lines.withColumn("stage", stage).agg(
        F.array(*stage_metrics).alias("stages"), F.count("*").alias("all_rows")
    )
    return funnel.select(F.inline("stages"), "all_rows").select(
        "stage",
        "item_rows",
        "gmv",
        safe_divide("item_rows", "all_rows").alias("row_share"),
    )

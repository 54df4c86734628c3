"""Sales concentration by product and seller. Only units sold at a positive price are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small
from shelfspark.functions.numbers import decimal_literal, safe_divide, total
from shelfspark.operators.ordering import add_running_totals, top_n_per_group


def assign_abc_classes(
    fact: DataFrame, a_threshold: float = 0.8, b_threshold: float = 0.95
) -> DataFrame:
    """Rank each category's products by GMV and assign ABC classes by the cumulative share of higher-ranked products."""
    products = (
        fact.filter("price > 0")
        .groupBy("cat", "product_id")
        .agg(total("price").alias("gmv"))
    )
    ranked = add_running_totals(
        products,
        ["cat"],
        [F.desc("gmv"), "product_id"],
        {"gmv_rank": F.lit(1), "so_far": "gmv"},
    )
    category_totals = broadcast_if_small(
        ranked.groupBy("cat").agg(total("gmv").alias("cat_gmv"))
    )

    preceding_gmv = F.col("so_far") - F.col("gmv")
    cat_gmv = F.col("cat_gmv")
    abc_class = (
        F.when(preceding_gmv < cat_gmv * decimal_literal(a_threshold), "A")
        .when(preceding_gmv < cat_gmv * decimal_literal(b_threshold), "B")
        .otherwise("C")
    )
    return ranked.join(category_totals, "cat").select(
        *products.columns,
        "gmv_rank",
        safe_divide("so_far", cat_gmv).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def seller_concentration(fact: DataFrame) -> DataFrame:
    """Compute the top-1 and top-5 seller GMV shares and the Herfindahl index per category and price band."""
    group_cols = ["cat", "price_band"]
    seller_sales = (
        fact.filter("price > 0")
        .groupBy(*group_cols, "seller_id")
        .agg(total("price").alias("sales"))
    )
    group_totals = seller_sales.groupBy(*group_cols).agg(
        F.count("*").alias("sellers"),
        total("sales").alias("gmv"),
        F.sum(F.pow("sales", 2)).alias("squares"),
    )
    top_sellers = (
        top_n_per_group(seller_sales, group_cols, [F.desc("sales"), "seller_id"], 5)
        .groupBy(*group_cols)
        .agg(
            F.min_by("seller_id", "position").alias("top_seller_id"),
            F.max("sales").alias("top_sales"),
            total("sales").alias("top_five_sales"),
        )
    )
    return group_totals.join(top_sellers, group_cols).select(
        *group_cols,
        "sellers",
        "gmv",
        "top_seller_id",
        safe_divide("top_sales", "gmv").alias("top_share"),
        safe_divide("top_five_sales", "gmv").alias("top_five_share"),
        safe_divide("squares", F.pow("gmv", 2)).alias("hhi"),
    )

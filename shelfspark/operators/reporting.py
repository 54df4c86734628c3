"""KPI summary and top-N previews for the decision report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.bands import band_rank
from shelfspark.functions.numbers import percent_change, total
from shelfspark.policy import PriceBands


def score_sort_order(bands: PriceBands) -> list[Column | str]:
    """Return sort keys that order SKUs deterministically by descending score, with nulls last."""
    return [
        F.desc_nulls_last("score"),
        "product_id",
        "seller_id",
        band_rank("price_band", bands),
    ]


def build_kpi_summary(
    matrix: DataFrame, delist: DataFrame, promo: DataFrame, category: str
) -> DataFrame:
    """Build a one-row summary of the category's GMV, SKU count, delisted SKU count, and promotion ROI and lift."""
    kpi_inputs = (
        matrix.filter(F.col("cat") == category)
        .select("gmv", "skus")
        .unionByName(
            delist.select(F.lit(1).alias("delisted")), allowMissingColumns=True
        )
        .unionByName(
            promo.selectExpr("gmv AS event_gmv", "gmv_wk", "promo_roi_total"),
            allowMissingColumns=True,
        )
    )
    return kpi_inputs.agg(
        total("gmv").alias("gmv"),
        F.zeroifnull(F.sum("skus")).alias("skus"),
        F.count("delisted").alias("delisted"),
        F.max("promo_roi_total").alias("promo_roi"),
        percent_change(
            total("event_gmv"), F.sum(F.col("gmv_wk").cast("decimal(28,8)"))
        ).alias("promo_lift_pct"),
    )


def _build_top_n_list(
    df: DataFrame, list_name: str, order_by: list[Column | str], n: int
) -> DataFrame:
    # The window runs after the limit, so it ranks at most n rows.
    rank = F.row_number().over(Window.partitionBy("cat").orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumns({"list_name": F.lit(list_name), "list_rank": rank})
    )


def decision_preview(
    delist: DataFrame,
    shortlist: DataFrame,
    bands: PriceBands,
    delist_rows: int = 10,
    seller_rows: int = 8,
) -> DataFrame:
    """Combine one category's highest-scoring delisted SKUs and its top shortlisted sellers by GMV in one table."""
    skus = _build_top_n_list(
        delist, "delist", score_sort_order(bands), delist_rows
    ).withColumnRenamed("reason", "note")
    sellers = _build_top_n_list(
        shortlist, "sellers", [F.desc("gmv"), "seller_id"], seller_rows
    )
    sellers = sellers.withColumnsRenamed({"band": "price_band", "action": "note"})
    key_cols = ["list_name", "list_rank", "product_id", "seller_id", "price_band"]
    combined = skus.unionByName(sellers, allowMissingColumns=True)
    return combined.select(
        *key_cols, "items", "skus", "gmv", "avg_review", "score", "note"
    )

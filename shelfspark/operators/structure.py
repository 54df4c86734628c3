"""Category structure analysis: compare each price band's share of GMV with its share of SKUs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup
from shelfspark.functions.numbers import INFINITY, safe_divide
from shelfspark.functions.rounding import half_away, half_even, round_double
from shelfspark.operators.ordering import add_running_totals
from shelfspark.policy import Policy
from shelfspark.sources.tables import build_parameter_grid

MATRIX_SCHEMA = """
    cat string, price_band string, skus bigint, items bigint, gmv decimal(28,2), avg_review double,
    sku_share double, gmv_share double, gap_ratio double, band_verdict string"""


def compute_band_metrics(
    fact: DataFrame, keys: Sequence[str] = ("cat", "price_band"), *extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs``, then distinct products, units, GMV and mean review score per group."""
    return fact.groupBy(*keys).agg(
        *extra_aggs,
        F.count_distinct("product_id").alias("skus"),
        F.count("*").alias("items"),
        F.sum("price").alias("gmv"),
        half_away(F.avg("review_score"), 2).alias("avg_review"),
    )


def add_band_shares(
    metrics: DataFrame, partition_cols: Sequence[str] = ("cat",)
) -> DataFrame:
    """Add each band's share of products and of GMV within its partition, and their ``gap_ratio``.

    A product sold in two bands counts in both. The ratio is computed from the rounded shares, and is
    infinite when the SKU share rounds to zero but the GMV share does not.
    """
    window = Window.partitionBy(*partition_cols)
    shares = metrics.withColumns(
        {
            "sku_share": half_even(safe_divide("skus", F.sum("skus").over(window)), 4),
            "gmv_share": half_even(safe_divide("gmv", F.sum("gmv").over(window)), 4),
        }
    )
    gap_ratio = F.when(
        F.col("sku_share") != 0, half_even(safe_divide("gmv_share", "sku_share"), 2)
    )
    return shares.withColumn(
        "gap_ratio",
        gap_ratio.when(F.col("gmv_share") != 0, F.signum("gmv_share") * INFINITY),
    )


def band_matrix(
    metrics: DataFrame, gap_threshold: float, partition_cols: Sequence[str] = ("cat",)
) -> DataFrame:
    """Add band shares and a verdict: undersupplied above ``gap_threshold``, oversupplied below its reciprocal."""
    gap_ratio = F.col("gap_ratio")
    verdict = F.when(gap_ratio > gap_threshold, "undersupplied").when(
        gap_ratio < 1 / gap_threshold, "oversupplied"
    )
    return add_band_shares(metrics, partition_cols).withColumn(
        "band_verdict", verdict.otherwise("balanced")
    )


def compute_supply_verdicts(sku_metrics: DataFrame, gap_threshold: float) -> DataFrame:
    """Compute the band verdicts from per-SKU totals, avoiding a second scan of the fact table."""
    band_metrics = sku_metrics.groupBy("cat", "price_band").agg(
        F.count_distinct("product_id").alias("skus"), F.sum("gmv").alias("gmv")
    )
    return band_matrix(band_metrics, gap_threshold).select(
        "cat", "price_band", "band_verdict"
    )


def compute_benchmark_gaps(matrix: DataFrame, policy: Policy) -> DataFrame:
    """Compute the main category's shares minus each benchmark's, and the ratio of their GMV per product.

    Returns one row per benchmark and band; a band without sales has shares of 0.
    """
    grid = build_parameter_grid(
        matrix.sparkSession,
        benchmark=policy.benchmark_categories,
        price_band=policy.price_bands.names,
    ).withColumn("cat", F.explode(F.array(F.lit(policy.main_category), "benchmark")))
    is_main = F.col("cat") == policy.main_category
    sign = F.when(is_main, 1).otherwise(-1)
    productivity = safe_divide("gmv", "skus")
    return (
        grid.join(matrix, ["cat", "price_band"], "left")
        .groupBy("benchmark", "price_band")
        .agg(
            round_double(F.sum(sign * F.zeroifnull("sku_share")), 4).alias(
                "sku_share_gap"
            ),
            round_double(F.sum(sign * F.zeroifnull("gmv_share")), 4).alias(
                "gmv_share_gap"
            ),
            safe_divide(
                F.max(F.when(is_main, productivity)),
                F.max(F.when(~is_main, productivity)),
            ).alias("productivity_index"),
        )
    )


def add_customer_state(
    fact: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the ``customer_state`` of each row's order, defaulting to ``unknown``."""
    order_states = orders.join(customers, "customer_id").select(
        "order_id", "customer_state"
    )
    return fact.join(order_states, "order_id", "left").fillna(
        {"customer_state": "unknown"}
    )


def add_price_tiles(fact: DataFrame, num_tiles: int = 4) -> DataFrame:
    """Add each priced row's ``tile``: 1 plus the number of its category's exact quantiles at or below its price.

    An interpolated quantile at position p is at or below a sold price if and only if that price's last
    unit has a position of at least p, so cumulative counts per price suffice and no interpolation is needed.
    """
    priced = fact.filter(F.col("price").isNotNull())
    histogram = priced.groupBy("cat", "price").agg(F.count("*").alias("units"))
    cumulative = add_running_totals(
        histogram, ["cat"], ["price"], {"units_so_far": "units"}
    )
    category_totals = cumulative.groupBy("cat").agg(F.sum("units").alias("all_units"))

    def get_lower_bound(quantile_index: int) -> Column:
        reaches_quantile = (F.col("units_so_far") - 1) * num_tiles >= (
            F.col("all_units") - 1
        ) * quantile_index
        return F.min(F.when(reaches_quantile, F.col("price")))

    lower_bounds = (
        join_skewed_lookup(cumulative, category_totals, "cat")
        .groupBy("cat")
        .agg(*[get_lower_bound(i).alias(f"_floor_{i}") for i in range(1, num_tiles)])
    )
    bound_flags = [
        (F.col("price") >= F.col(bound_col)).cast("int")
        for bound_col in lower_bounds.columns[1:]
    ]
    return priced.join(broadcast_if_small(lower_bounds), "cat").select(
        *fact.columns, sum(bound_flags, F.lit(1)).alias("tile")
    )

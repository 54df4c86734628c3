"""Estimate price elasticities from observed sales, for comparison with the assumed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, checkpointed
from shelfspark.functions.bands import band_for_price
from shelfspark.functions.dates import month_start
from shelfspark.functions.numbers import cents, safe_divide
from shelfspark.functions.rounding import round_double
from shelfspark.policy import PriceBands


def fit_elasticities(fact: DataFrame, bands: PriceBands) -> DataFrame:
    """Regress log unit share on log price per category and band, with product fixed effects.

    An observation is a product-month with sales at positive prices. Using its share of the month's total units
    controls for seasonality and growth. Products with no monthly price variation are uninformative and excluded.
    The ``standard_error`` is the larger of the classical and the product-clustered standard errors.
    """
    monthly_sales = checkpointed(
        fact.filter("price > 0")
        .groupBy("cat", "product_id", month_start("ts").alias("month"))
        .agg(F.count("*").alias("units"), cents(F.sum("price")).alias("cents"))
    )
    market_totals = broadcast_if_small(
        monthly_sales.groupBy("month").agg(F.sum("units").alias("market_units"))
    )

    # Divide integers so that equal mean prices produce identical doubles.
    price = safe_divide("cents", "units")
    x = F.log(price)
    y = F.log(safe_divide("units", "market_units"))
    n = F.count("*")
    product_stats = (
        monthly_sales.join(market_totals, "month")
        .groupBy("cat", "product_id")
        .agg(
            band_for_price(
                safe_divide(F.sum("cents"), F.sum("units") * 100), bands
            ).alias("price_band"),
            (F.min(price) < F.max(price)).alias("repriced"),
            n.alias("observations"),
            (F.covar_pop(x, y) * n).alias("sum_xy"),
            (F.var_pop(x) * n).alias("sum_xx"),
            (F.var_pop(y) * n).alias("sum_yy"),
        )
    )
    slope = safe_divide(F.sum("sum_xy"), F.sum("sum_xx"))
    total_xx = F.sum("sum_xx")
    classical_var = safe_divide(
        F.sum("sum_yy") - slope * F.sum("sum_xy"),
        (F.sum("observations") - n - 1) * total_xx,
    )
    cross_terms = F.expr("sum(sum_xy * sum_xy)") - 2 * slope * F.expr(
        "sum(sum_xy * sum_xx)"
    )
    clustered_var = safe_divide(
        (cross_terms + slope**2 * F.expr("sum(sum_xx * sum_xx)")) * n,
        (n - 1) * total_xx**2,
    )
    standard_error = F.when(
        n > 1, F.sqrt(F.greatest(classical_var, clustered_var, F.lit(0.0)))
    )
    return (
        product_stats.filter("repriced")
        .groupBy("cat", "price_band")
        .agg(
            F.count("*").alias("products"),
            F.sum("observations").alias("observations"),
            round_double(slope, 9).alias("elasticity"),
            round_double(standard_error, 4).alias("standard_error"),
        )
    )

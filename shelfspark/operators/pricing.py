"""Margins and pricing scenarios. The data has no costs, so gross profit is GMV times the band's assumed margin."""

from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.bands import band_margin
from shelfspark.functions.dates import month_start
from shelfspark.functions.numbers import total
from shelfspark.functions.rounding import half_even
from shelfspark.operators.fact import with_band_margins
from shelfspark.policy import PROBE_PRICE_MOVE, PriceBands, PricingGrid

# Minimum sample size for using a fitted elasticity, and the Student's t critical value for a two-sided
# 95% confidence interval at that sample size.
MIN_REPRICED_PRODUCTS = 10
T_CRITICAL_VALUE = 2.262


def _format_magnitude(number: float, factor: int) -> str:
    """Format ``number * factor`` without a sign, an exponent or trailing zeros."""
    return f"{abs(Decimal(str(number)) * factor).normalize():f}"


def format_price_move(move: float) -> str:
    """Format a price move as a signed percentage, such as ``+5%`` or ``-2.5%``."""
    return f"{'-' if move < 0 else '+'}{_format_magnitude(move, 100)}%"


def _get_grid_cells(grid: PricingGrid) -> list[tuple[float, float]]:
    return list(
        dict.fromkeys(
            product(map(float, grid.price_moves), map(float, grid.elasticities))
        )
    )


def compute_band_gross_profit(
    sales: DataFrame, bands: PriceBands, amount_col: str = "gmv"
) -> DataFrame:
    """Compute GMV, margin and gross profit per category and band, summing ``amount_col`` as GMV."""
    totals = with_band_margins(
        sales.groupBy("cat", "price_band").agg(total(amount_col).alias("gmv")), bands
    )
    return totals.withColumn("gp", F.col("gmv") * F.col("assumed_margin_rate"))


def pricing_scenarios(band_profits: DataFrame, grid: PricingGrid) -> DataFrame:
    """Compute each band's change in GMV and gross profit for every price move and elasticity in the grid.

    Assumes that volume responds linearly to the price move and that unit cost is constant.
    """
    grid_cells = [
        F.struct(
            F.lit(format_price_move(move)).alias("price_move"),
            F.lit(move).alias("move"),
            F.lit(elasticity).alias("elasticity"),
        )
        for move, elasticity in _get_grid_cells(grid)
    ]
    move = F.col("move")
    margin = F.col("assumed_margin_rate").cast("double")
    volume_change = F.col("elasticity") * move

    def compute_change_pct(unit_change: Column) -> Column:
        change = unit_change + volume_change + unit_change * volume_change
        return F.when(F.col("gmv") != 0, half_even(change * 100, 1))

    return band_profits.select("*", F.inline(F.array(*grid_cells))).select(
        "cat",
        "price_band",
        "price_move",
        "elasticity",
        F.col("gmv").alias("base_gmv"),
        F.bround("gp", 2).alias("base_gp"),
        compute_change_pct(move).alias("gmv_chg_pct"),
        compute_change_pct(move / margin).alias("gp_chg_pct"),
    )


def add_pricing_verdict(scenarios: DataFrame) -> DataFrame:
    """Add each band's verdict: ``room_to_raise`` if ``PROBE_PRICE_MOVE`` increases profit at every elasticity."""
    has_gain = F.when(
        F.col("price_move") == format_price_move(PROBE_PRICE_MOVE),
        F.zeroifnull("gp_chg_pct") > 0,
    )
    always_gains = F.bool_and(has_gain).over(Window.partitionBy("cat", "price_band"))
    return scenarios.withColumn(
        "verdict", F.when(always_gains, "room_to_raise").otherwise("price_sensitive")
    )


def assess_price_rise_headroom(elasticities: DataFrame, bands: PriceBands) -> DataFrame:
    """Evaluate ``PROBE_PRICE_MOVE`` using the confidence interval of each band's fitted ``elasticity``.

    At the break-even elasticity, lost volume exactly offsets the higher margin. The verdict is
    ``room_to_raise`` if the whole interval lies between break-even and zero, and ``price_sensitive`` if it lies
    below break-even. It is ``inconclusive``, with a null ``gp_chg_pct``, if the sample is too small, the
    interval contains break-even, or the elasticity is not significantly negative.
    """
    margin = band_margin("price_band", bands).cast("double")
    break_even = -1 / (margin + PROBE_PRICE_MOVE)
    low, high = (
        F.col("elasticity") + sign * T_CRITICAL_VALUE * F.col("standard_error")
        for sign in (-1, 1)
    )
    is_reliable = (F.col("products") >= MIN_REPRICED_PRODUCTS) & (high < 0)
    verdict = F.when(
        is_reliable,
        F.when(low > break_even, "room_to_raise").when(
            high < break_even, "price_sensitive"
        ),
    )
    volume = F.greatest(1 + F.col("elasticity") * PROBE_PRICE_MOVE, F.lit(0.0))
    return elasticities.withColumns(
        {
            "elasticity_low": low,
            "elasticity_high": high,
            "break_even_elasticity": break_even,
            "gp_chg_pct": F.when(
                verdict.isNotNull(),
                half_even((volume * (1 + PROBE_PRICE_MOVE / margin) - 1) * 100, 1),
            ),
            "verdict": F.coalesce(verdict, F.lit("inconclusive")),
        }
    )


def _format_pivot_column_name(move: float, elasticity: float) -> str:
    """Return a name like ``up_e12`` (+5%, elasticity -1.2). Other move sizes are included, as in ``down10_e08``."""
    direction = "up" if move > 0 else "down" if move < 0 else "flat"
    size = "" if abs(move) in (0, PROBE_PRICE_MOVE) else _format_magnitude(move, 100)
    sign = "plus" if elasticity > 0 else ""
    return f"{direction}{size}_e{sign}{_format_magnitude(elasticity, 10).zfill(2)}".replace(
        ".", "p"
    )


def pivot_pricing_scenarios(scenarios: DataFrame, grid: PricingGrid) -> DataFrame:
    """Pivot scenarios to one row per band, with a gross-profit change column for each grid cell."""

    def pivot_cell(move: float, elasticity: float) -> Column:
        matches = (F.col("price_move") == format_price_move(move)) & (
            F.col("elasticity") == elasticity
        )
        return F.max(F.when(matches, F.col("gp_chg_pct"))).alias(
            _format_pivot_column_name(move, elasticity)
        )

    return scenarios.groupBy("cat", "price_band", "verdict").agg(
        *[pivot_cell(*cell) for cell in _get_grid_cells(grid)]
    )


def pricing_policy(
    scenarios: DataFrame, supply: DataFrame, bands: PriceBands
) -> DataFrame:
    """Assign a pricing policy to each band.

    The cheapest band holds prices to drive traffic. Others raise them only if undersupplied with ``room_to_raise``.
    """
    verdicts = scenarios.select("cat", "price_band", "verdict").distinct()
    can_raise = (F.col("band_verdict") == "undersupplied") & (
        F.col("verdict") == "room_to_raise"
    )
    policy = F.when(F.col("price_band") == bands.names[0], "hold_for_traffic").when(
        can_raise, "raise"
    )
    return verdicts.join(supply, ["cat", "price_band"]).select(
        "cat",
        "price_band",
        "band_verdict",
        "verdict",
        policy.otherwise("hold").alias("policy"),
    )


def margin_waterfall(
    flagged_skus: DataFrame, policies: DataFrame, grid: PricingGrid, bands: PriceBands
) -> DataFrame:
    """Build each band's base-to-plan gross profit bridge: remove delisted sales, then reprice the rest."""
    band_gmv = flagged_skus.groupBy("cat", "price_band").agg(
        total("gmv").cast("double").alias("gmv"),
        total("gmv", F.isnotnull("reason")).cast("double").alias("delisted"),
        total("gmv", F.isnull("reason")).cast("double").alias("kept"),
    )
    scenarios = band_gmv.join(policies, ["cat", "price_band"]).select(
        "*",
        F.explode(
            F.lit([float(value) for value in dict.fromkeys(grid.elasticities)])
        ).alias("elasticity"),
        band_margin("price_band", bands).cast("double").alias("margin"),
        F.when(F.col("policy") == "raise", PROBE_PRICE_MOVE)
        .otherwise(0.0)
        .alias("move"),
    )
    step_formulas = {
        "base_gp": "gmv * margin",
        "delist_effect": "-delisted * margin",
        "price_effect": "kept * move",
        "volume_effect": "kept * (margin + move) * elasticity * move",
        "plan_gp": "kept * (margin + move) * (1 + elasticity * move)",
    }
    # Adding zero normalises -0.0 to 0.0.
    step_cols = [
        (F.expr(formula) + 0.0).alias(name) for name, formula in step_formulas.items()
    ]
    return scenarios.select("cat", "price_band", "elasticity", "policy", *step_cols)


def gross_profit_rollup(fact: DataFrame, bands: PriceBands) -> DataFrame:
    """Roll up units, orders, GMV and gross profit by category, band and month, with subtotals marked ``ALL``.

    ``depth`` is the number of columns a row is grouped by. An order belongs to one month but may span bands
    and categories. Counting only its first row at each level makes distinct order counts additive, so the
    rollup runs on the finest-grain aggregates instead of on the fact rows.
    """
    dimensions = ["cat", "price_band", "sale_month"]
    per_order = (
        fact.withColumn("sale_month", month_start("ts"))
        .groupBy("order_id", *dimensions)
        .agg(F.count("*").alias("items"), total("price").alias("gmv"))
    )
    base_totals = (
        per_order.withColumn(
            "cat_before",
            F.lag("cat").over(
                Window.partitionBy("order_id").orderBy("cat", "price_band")
            ),
        )
        .groupBy(dimensions)
        .agg(
            F.sum("items").alias("items"),
            total("gmv").alias("gmv"),
            F.expr("count(*) AS band_orders"),
            F.expr("count_if(cat IS DISTINCT FROM cat_before) AS cat_orders"),
            F.expr("count_if(cat_before IS NULL) AS all_orders"),
        )
        .withColumn("sale_month", F.substring(F.col("sale_month").cast("string"), 1, 7))
        .withColumn("gp", F.col("gmv") * band_margin("price_band", bands))
    )
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    order_count = F.when(depth == 0, F.sum("all_orders")).when(
        depth == 1, F.sum("cat_orders")
    )
    return (
        base_totals.rollup(dimensions)
        .agg(
            depth.alias("depth"),
            F.sum("items").alias("items"),
            order_count.otherwise(F.sum("band_orders")).alias("orders"),
            total("gmv").alias("gmv"),
            F.sum("gp").alias("gp"),
        )
        .select("depth", *dimensions, "items", "orders", "gmv", "gp")
        .fillna("ALL")
    )

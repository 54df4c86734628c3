"""Promotion analysis: spike detection, lift decomposition and confidence intervals."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed
from shelfspark.functions.dates import hour_of_week, week_start, in_period
from shelfspark.functions.numbers import (
    decimal_literal,
    percent_change,
    safe_divide,
    total,
)
from shelfspark.functions.rounding import half_even
from shelfspark.operators.promotion import product_windows, filter_promo_windows
from shelfspark.policy import Policy, PromotionWindows

HOURS_PER_WEEK = 7 * 24


def compute_weekly_lifts(
    fact: DataFrame, baseline_weeks: int = 4, spike_pct: float = 50
) -> DataFrame:
    """Compare each category's weekly GMV with its trailing mean, filling weeks without sales with zero.

    The first ``baseline_weeks`` weeks of the data have no baseline and are omitted.
    """
    weekly_gmv = checkpointed(
        fact.groupBy("cat", week_start("ts").alias("week_start")).agg(
            total("price").alias("gmv")
        )
    )
    calendar = weekly_gmv.agg(
        F.expr("sequence(min(week_start), max(week_start), INTERVAL 7 DAYS)")
    ).scalar()
    week_spine = (
        weekly_gmv.select("cat")
        .distinct()
        .withColumn("weeks", calendar)
        .selectExpr("cat", "explode(weeks) week_start")
    )

    trailing_window = (
        Window.partitionBy("cat").orderBy("week_start").rowsBetween(-baseline_weeks, -1)
    )
    lift = half_even(percent_change("gmv", "baseline_gmv"), 1)
    return (
        week_spine.join(weekly_gmv, ["cat", "week_start"], "left")
        .withColumn("gmv", F.zeroifnull("gmv"))
        .withColumn("baseline_gmv", F.sum("gmv").over(trailing_window) / baseline_weeks)
        .withColumn("weeks_before", F.count("*").over(trailing_window))
        .filter(F.col("weeks_before") == baseline_weeks)
        .select("cat", "week_start", "gmv", "baseline_gmv", lift.alias("lift_pct"))
        .withColumn(
            "is_spike", F.coalesce(F.col("lift_pct") >= spike_pct, F.lit(False))
        )
    )


def decompose_lift(fact: DataFrame, windows: PromotionWindows) -> DataFrame:
    """Decompose each category's incremental GMV into volume, price, new-product and lost-product effects.

    The volume and price effects are both measured against event units valued at baseline prices.
    """
    products = product_windows(fact.filter(F.col("price").isNotNull()), windows)
    in_event = F.col("event_priced") > 0
    in_baseline = F.col("baseline_priced") > 0
    # Baseline GMV times event units would overflow a decimal, so divide first and carry the remainder.
    # The final remainder is less than the unit count, and its quotient keeps 20 decimal places per product.
    baseline_units = "nullif(baseline_priced, 0)"
    scaled_remainder = f"(baseline_gmv % {baseline_units} * event_priced)"
    integer_part = F.expr(
        f"sum(CAST(baseline_gmv DIV {baseline_units} AS DECIMAL(17,0)) * event_priced + {scaled_remainder} DIV {baseline_units})"
    )
    fractional_part = F.expr(
        f"sum(CAST({scaled_remainder} % {baseline_units} AS DECIMAL(20,2)) / {baseline_units})"
    )
    gmv_at_baseline_prices = F.zeroifnull(
        integer_part.cast("decimal(25,0)") + fractional_part.cast("decimal(29,11)")
    )

    def weekly_baseline_gmv(condition: Column | None = None) -> Column:
        return total("baseline_gmv", condition) / decimal_literal(
            windows.baseline_weeks
        )

    effects = {
        "incr_gmv": total("event_gmv") - weekly_baseline_gmv(),
        "volume_effect": gmv_at_baseline_prices - weekly_baseline_gmv(in_event),
        "price_effect": total("event_gmv", in_baseline) - gmv_at_baseline_prices,
        "new_effect": total("event_gmv", ~in_baseline),
        "lost_effect": -weekly_baseline_gmv(~in_event),
    }
    return products.groupBy("cat").agg(
        *[F.bround(amount, 2).alias(name) for name, amount in effects.items()]
    )


def compute_benchmark_adjusted_lift(fact: DataFrame, policy: Policy) -> DataFrame:
    """Compute the main category's event GMV per price band, net of the GMV expected at the benchmark growth rate."""
    windows = policy.promotion_windows
    is_main = F.col("cat") == policy.main_category
    is_benchmark = F.col("cat").isin(*policy.benchmark_categories)
    in_event = in_period("ts", windows.event)
    in_baseline = in_period("ts", windows.baseline)
    band_totals = (
        filter_promo_windows(fact, windows)
        .groupBy("price_band")
        .agg(
            F.bool_or(is_main & in_event).alias("promoted"),
            total("price", is_main & in_event).alias("gmv"),
            total("price", is_main & in_baseline).alias("before"),
            total("price", is_benchmark & in_event).alias("benchmark_gmv"),
            total("price", is_benchmark & in_baseline).alias("benchmark_before"),
        )
    )
    # Cast to a lower precision before dividing so the quotient keeps eight decimal places.
    expected_gmv = F.expr(
        "try_divide(CAST(before * benchmark_gmv AS DECIMAL(32,4)), benchmark_before)"
    )
    baseline_weeks = decimal_literal(windows.baseline_weeks)
    return band_totals.filter("promoted").select(
        "price_band",
        "gmv",
        (F.col("before") / baseline_weeks).alias("gmv_wk"),
        "benchmark_gmv",
        (F.col("benchmark_before") / baseline_weeks).alias("benchmark_gmv_wk"),
        F.bround(expected_gmv, 2).alias("expected_gmv"),
        F.bround(F.col("gmv") - expected_gmv, 2).alias("net_gmv"),
    )


def compute_lift_intervals(
    fact: DataFrame, windows: PromotionWindows, confidence: float = 0.95
) -> DataFrame:
    """Compute each category's ratio of event GMV to weekly baseline GMV, with a confidence interval.

    A window's GMV is modelled as a compound Poisson sum of independent orders, with variance estimated by
    the sum of squared order values. The delta method then gives the interval on the log scale.
    """
    orders = (
        filter_promo_windows(fact, windows)
        .filter(F.col("price") > 0)
        .groupBy("cat", "order_id", "ts")
        .agg(F.sum("price").cast("double").alias("value"))
    )
    event_value = F.when(in_period("ts", windows.event), F.col("value"))
    baseline_value = F.when(in_period("ts", windows.baseline), F.col("value"))

    def relative_variance(value: Column) -> Column:
        return safe_divide(F.sum(value * value), F.sum(value) ** 2)

    lift = (
        safe_divide(F.sum(event_value), F.sum(baseline_value)) * windows.baseline_weeks
    )
    margin = F.sqrt(
        relative_variance(event_value) + relative_variance(baseline_value)
    ) * NormalDist().inv_cdf(0.5 + confidence / 2)
    return (
        orders.groupBy("cat")
        .agg(
            F.count(event_value).alias("event_orders"),
            F.count(baseline_value).alias("baseline_orders"),
            lift.alias("lift_ratio"),
            (lift * F.exp(-margin)).alias("ratio_low"),
            (lift * F.exp(margin)).alias("ratio_high"),
        )
        .filter("event_orders > 0 AND baseline_orders > 0")
    )


def compute_hourly_totals(fact: DataFrame, windows: PromotionWindows) -> DataFrame:
    """Aggregate event units, event GMV and total baseline GMV by hour of the week."""
    in_event = in_period("ts", windows.event)
    return (
        filter_promo_windows(fact, windows)
        .groupBy(hour_of_week("ts").alias("hour_of_week"))
        .agg(
            F.count_if(in_event).alias("event_items"),
            total("price", in_event).alias("event_gmv"),
            total("price", in_period("ts", windows.baseline)).alias("baseline_total"),
        )
    )


def compute_cumulative_lift(hours: DataFrame, windows: PromotionWindows) -> DataFrame:
    """Merge any number of ``compute_hourly_totals`` results and compute the cumulative lift for all 168 hours."""
    hour_spine = hours.sparkSession.range(0, HOURS_PER_WEEK, 1, 1).selectExpr(
        "CAST(id AS INT) AS hour_of_week"
    )
    hourly_totals = (
        hours.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("hour_of_week")
        .agg(
            F.zeroifnull(F.sum("event_items")).alias("event_items"),
            total("event_gmv").alias("event_gmv"),
            total("baseline_total").alias("baseline_total"),
            (total("baseline_total") / decimal_literal(windows.baseline_weeks)).alias(
                "baseline_gmv"
            ),
        )
    )
    # The unpartitioned window runs in a single task, but there are only 168 rows.
    running_window = Window.orderBy("hour_of_week")
    lift = percent_change(
        F.sum("event_gmv").over(running_window),
        F.sum("baseline_gmv").over(running_window),
    )
    return hourly_totals.withColumn("running_lift_pct", half_even(lift, 1))

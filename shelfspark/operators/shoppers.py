"""Cohort retention of shoppers acquired through each price band or promotion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup
from shelfspark.functions.bands import band_name, band_rank
from shelfspark.functions.dates import days, month_start, in_period
from shelfspark.functions.numbers import safe_divide, total
from shelfspark.policy import Policy


def build_entry_cohorts(
    fact: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    policy: Policy,
    follow_up_days: int = 90,
) -> DataFrame:
    """Group shoppers by the month and cheapest band of their first order and whether it was placed during the event.

    A shopper counts as returned if they made a later purchase within ``follow_up_days`` of that order.
    """
    bands = policy.price_bands
    shopper_lookup = orders.join(customers, "customer_id").selectExpr(
        "order_id", "customer_unique_id AS shopper"
    )
    order_totals = fact.groupBy("order_id", "ts").agg(
        F.min(band_rank("price_band", bands)).alias("cheapest"),
        total("price").alias("gmv"),
    )
    shopper_orders = checkpointed(order_totals.join(shopper_lookup, "order_id"))
    first_orders = shopper_orders.groupBy("shopper").agg(
        F.min(F.struct("ts", "order_id", "cheapest")).alias("entry")
    )

    first_order_ts = F.col("entry.ts")
    is_repeat_order = (F.col("ts") > first_order_ts) & (
        F.col("ts") <= first_order_ts + days(follow_up_days)
    )
    cohort_cols = {
        "cohort_month": month_start(first_order_ts),
        "entry_band": band_name("entry.cheapest", bands),
        "from_event": in_period(first_order_ts, policy.promotion_windows.event),
    }
    return (
        join_skewed_lookup(shopper_orders, first_orders, "shopper")
        .withColumns(cohort_cols)
        .groupBy("shopper", *cohort_cols)
        .agg(
            F.bool_or(is_repeat_order).alias("came_back"),
            total("gmv", is_repeat_order).alias("later_gmv"),
        )
        .groupBy(*cohort_cols)
        .agg(
            F.count("*").alias("shoppers"),
            F.count_if("came_back").alias("returned"),
            safe_divide(F.count_if("came_back"), F.count("*")).alias("return_rate"),
            total("later_gmv").alias("later_gmv"),
        )
    )

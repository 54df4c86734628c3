"""Seller fulfilment metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.dates import date_of
from shelfspark.operators.fact import is_delivered, order_reviews

FAILED_STATUSES = ("canceled", "unavailable")


def compute_seller_fulfilment(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's shipment counts, plus the late rates and mean review score of delivered shipments.

    A shipment is a seller's part of a known order, and is due at the earliest deadline of its lines. Lines are
    aggregated to shipments before any join, so duplicate lines and bulk orders carry no extra weight.
    """

    def avg_if_delivered(value: Column) -> Column:
        return F.avg(F.when(is_delivered(), value.cast("double")))

    shipments = items.groupBy("seller_id", "order_id").agg(
        F.min("shipping_limit_date").alias("deadline")
    )
    is_late_delivery = date_of("order_delivered_customer_date") > date_of(
        "order_estimated_delivery_date"
    )
    return (
        join_skewed_lookup(
            shipments.join(orders, "order_id"),
            order_reviews(reviews),
            "order_id",
            "left",
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(F.col("order_status").isin(*FAILED_STATUSES)).alias("failed"),
            F.count_if(is_delivered()).alias("delivered"),
            avg_if_delivered(F.expr("order_delivered_carrier_date > deadline")).alias(
                "late_handover_rate"
            ),
            avg_if_delivered(is_late_delivery).alias("late_delivery_rate"),
            avg_if_delivered(F.col("review_score")).alias("avg_review"),
        )
    )

"""The fact table: one row per delivered unit, with its category, order review and price band.

These joins use no broadcast hints. Products and orders grow with the data, so Spark broadcasts them only
when their measured size allows and otherwise splits the skewed partitions of best-selling products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.bands import band_margin, band_for_price
from shelfspark.functions.dates import in_any_period
from shelfspark.functions.literals import collection_literal
from shelfspark.policy import Period, PriceBands

FACT_SCHEMA = """
    order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(18,2),
    freight_value decimal(18,2), ts timestamp_ntz, cat string, review_score double, price_band string"""

ITEM_KEY = ["order_id", "order_item_id"]
ITEM_COLUMNS = [*ITEM_KEY, "product_id", "seller_id", "price", "freight_value"]

INLINED_NAMES = 200


def is_delivered() -> Column:
    """Return whether an order is delivered and so counts as a sale. The match is case- and whitespace-sensitive."""
    return F.col("order_status") == "delivered"


def build_catalogue(
    products: DataFrame, translation: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return ``product_id, cat`` for products with an English category name, optionally limited to ``categories``.

    A short list of names is applied as a filter instead of a join. The filter is pushed down to the scan, so
    Spark can tell a small catalogue from a large one before shuffling any order lines.
    """
    category_names = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("cat")
    ).dropna()
    if categories is not None:
        category_names = category_names.filter(F.col("cat").isin(*categories))
    english_names = dict(category_names.take(INLINED_NAMES + 1))
    if not 0 < len(english_names) <= INLINED_NAMES:
        return products.join(category_names, "product_category_name").select(
            "product_id", "cat"
        )
    original_name = F.col("product_category_name")
    lookup = collection_literal(english_names, "map<string, string>")
    return products.filter(original_name.isin(*english_names)).select(
        "product_id", lookup[original_name].alias("cat")
    )


def get_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return ``order_id, ts`` for delivered orders, where ``ts`` is the purchase timestamp."""
    return orders.filter(is_delivered()).selectExpr(
        "order_id", "order_purchase_timestamp AS ts"
    )


def get_in_scope_items(
    items: DataFrame,
    delivered_orders: DataFrame,
    in_scope: DataFrame,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Return the lines of delivered orders whose product is in the ``in_scope`` catalogue. Duplicates are kept.

    The more selective join runs first: orders if ``periods`` is given, otherwise the catalogue.
    """
    if periods:
        joined = join_skewed_lookup(
            items, delivered_orders.filter(in_any_period("ts", periods)), "order_id"
        ).join(in_scope, "product_id")
    else:
        joined = join_skewed_lookup(
            items.join(in_scope, "product_id"), delivered_orders, "order_id"
        )
    return joined.select(
        *ITEM_COLUMNS, "ts", "cat", *delivered_orders.drop("order_id", "ts").columns
    )


def order_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the mean review score per order, so that joining reviews to order lines can't fan out."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def price_bands(df: DataFrame, bands: PriceBands) -> DataFrame:
    """Add a ``price_band`` column based on each row's price."""
    return df.withColumn("price_band", band_for_price("price", bands))


def join_review_means(
    delivered_orders: DataFrame, review_means: DataFrame
) -> DataFrame:
    """Left-join each order's mean review score and the other columns of ``review_means``, null if it has no review.

    Order lines then need only one join for both order and review, which Spark can split if ``order_id`` is skewed.
    """
    return delivered_orders.join(review_means, "order_id", "left")


def with_band_margins(df: DataFrame, bands: PriceBands) -> DataFrame:
    """Add the ``assumed_margin_rate`` of each row's price band. Rows with an unknown band are dropped."""
    valid_df = df.filter(F.col("price_band").isin(*bands.names))
    return valid_df.withColumn("assumed_margin_rate", band_margin("price_band", bands))

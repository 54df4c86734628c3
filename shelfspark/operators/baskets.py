"""Market basket analysis. An order's basket is its set of distinct products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import (
    broadcast_if_small,
    checkpointed,
    join_skewed_lookup,
    stored,
)
from shelfspark.functions.numbers import total
from shelfspark.operators.graph import connected_components, weighted_page_rank

# Approximate limit on the products collected into one row. Larger baskets are treated as bulk orders.
BLOCK_SIZE = 64


def find_product_pairs(fact: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return every pair of products that co-occurs in at least two baskets, with exact counts and lift.

    Prefix filtering, as in set-similarity joins, avoids exploding bulk orders into all their pairs. With baskets
    ordered by size, two products that share two baskets must share one that is the largest basket of neither.
    Each product can therefore skip its largest bulk order, which prunes most non-qualifying candidates from
    those orders. One lookup per pair then restores the count, so the result is exact.
    """
    basket_items = checkpointed(fact.select("order_id", "product_id").distinct())
    basket_sizes = checkpointed(
        basket_items.groupBy("order_id").agg(F.count("*").alias("size"))
    )
    bulk_orders = broadcast_if_small(basket_sizes.filter(F.col("size") > block_size))

    bulk_items = stored(basket_items.join(bulk_orders, "order_id"))
    skipped_baskets = broadcast_if_small(
        bulk_items.groupBy("product_id").agg(
            F.max(F.struct("size", "order_id")).alias("basket")
        )
    )
    prefix_items = bulk_items.join(skipped_baskets, "product_id").filter(
        "order_id <> basket.order_id"
    )

    small_baskets = (
        basket_items.join(bulk_orders, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(_collect_products())
    )
    block_pairs = small_baskets.selectExpr(
        "products AS left", "products AS right"
    ).union(_build_block_pairs(prefix_items, block_size))
    pairs = (
        block_pairs.selectExpr("explode(left) AS product_a", "right")
        .selectExpr("product_a", "explode(right) AS product_b")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("pair_orders"))
    )
    pairs = _add_skipped_basket_counts(pairs, skipped_baskets, bulk_items).filter(
        "pair_orders >= 2"
    )

    order_counts = basket_items.groupBy("product_id").count()
    for side in "ab":
        pairs = join_skewed_lookup(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    lift = basket_sizes.agg(F.count("*")).scalar() * F.expr(
        "pair_orders / orders_a / orders_b"
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _collect_products() -> Column:
    return F.collect_list("product_id").alias("products")


def _build_block_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each basket into blocks and distribute every ``left, right`` pair of its blocks across tasks."""
    block_counts = basket_items.groupBy("order_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        join_skewed_lookup(basket_items, block_counts, "order_id")
        .groupBy(
            "order_id", "blocks", F.expr("pmod(xxhash64(product_id), blocks) AS own")
        )
        .agg(_collect_products())
        .selectExpr(
            "order_id", "products", "own", "explode(sequence(0, blocks - 1)) AS other"
        )
    )
    left = blocks.toDF("order_id", "left", "i", "j")
    right = blocks.toDF("order_id", "right", "j", "i")
    # Force a sort-merge join to avoid skew: a broadcast join would keep a basket's block pairs on a few tasks.
    return left.join(right.hint("merge"), ["order_id", "i", "j"]).select(
        "left", "right"
    )


def _add_skipped_basket_counts(
    pairs: DataFrame, skipped_baskets: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Increment ``pair_orders`` if both products are in a bulk order that the prefix filter skipped for either."""
    for side in "ab":
        pairs = pairs.join(
            skipped_baskets.toDF(f"product_{side}", f"basket_{side}"),
            f"product_{side}",
            "left",
        )
    # Of the two skipped baskets, only the smaller can also contain the other product.
    keyed_pairs = pairs.selectExpr(
        "*",
        "if(basket_a < basket_b, basket_a, basket_b).order_id AS order_id",
        "if(basket_a < basket_b, product_b, product_a) AS product_id",
    )
    joined = keyed_pairs.join(bulk_items, ["order_id", "product_id"], "left")
    return joined.selectExpr(
        "product_a", "product_b", "pair_orders + if(size IS NULL, 0, 1) AS pair_orders"
    )


def find_copurchase_clusters(fact: DataFrame, one_in: int = 10) -> DataFrame:
    """Find connected components of products, linking pairs that share at least ``1 / one_in`` of each one's baskets."""
    purchases = checkpointed(
        fact.groupBy("order_id", "product_id").agg(total("price").alias("gmv"))
    )
    edges = find_product_pairs(purchases).filter(
        F.col("pair_orders") * one_in >= F.greatest("orders_a", "orders_b")
    )
    components = connected_components(
        edges.selectExpr("product_a AS a", "product_b AS b")
    )
    components = components.toDF("product_id", "cluster_id")
    clusters = (
        components.join(
            purchases.groupBy("product_id").agg(total("gmv").alias("gmv")), "product_id"
        )
        .groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_size"), total("gmv").alias("cluster_gmv"))
    )
    return join_skewed_lookup(components, clusters, "cluster_id").select(
        "product_id", *clusters.columns
    )


def rank_anchor_products(pairs: DataFrame) -> DataFrame:
    """Compute each product's PageRank over the output of ``find_product_pairs``, weighted by shared basket count."""
    ranks = weighted_page_rank(
        pairs.selectExpr("product_a AS a", "product_b AS b", "pair_orders AS weight")
    )
    return ranks.withColumnsRenamed({"node": "product_id", "rank": "anchor_rank"})

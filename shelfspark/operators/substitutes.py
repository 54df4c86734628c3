"""Nearest-price search for a retained SKU to substitute for each delisted SKU."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup
from shelfspark.functions.numbers import cents
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.operators.scoring import SKU_KEY

# Prices are split into log-scale buckets (the "stretch" column) about 0.25% wide, fewer than 40,000 per band.
BUCKETS_PER_DOUBLING = 256

_BAND_KEY = ["cat", "price_band"]
_BUCKET_KEY = [*_BAND_KEY, "stretch"]
_PRICE_POINT_KEY = [*_BUCKET_KEY, "cents"]
# Window sort order for searching each side of a price: 1 is ascending, -1 is descending.
_SEARCH_DIRECTIONS = {"below": 1, "above": -1}


def find_nearest_substitutes(flagged_skus: DataFrame) -> DataFrame:
    """For each delisted SKU, find the nearest-priced retained SKU of a different product in the same band.

    Ties are broken by higher score, then lower product and seller ID. To avoid a pairwise join, each price point
    collects the nearest offer on either side and the nearest from a different product, both within its price
    bucket and across buckets. These candidates always include the substitute, whatever the delisted SKU's product.
    """
    price_bucket = F.expr(
        f"int(sign(cents) * log2(1 + abs(cents)) * {BUCKETS_PER_DOUBLING})"
    )
    bucketed = flagged_skus.withColumn("cents", cents("avg_price")).withColumn(
        "stretch", price_bucket
    )
    delisted = bucketed.filter("reason IS NOT NULL")
    price_points = (
        delisted.filter("cents IS NOT NULL").select(_PRICE_POINT_KEY).distinct()
    )
    offers = checkpointed(
        _select_top_two_offers(bucketed.filter("reason IS NULL AND cents IS NOT NULL"))
    )

    candidates = F.concat(
        *[f"{scope}_{side}" for scope in ("near", "far") for side in _SEARCH_DIRECTIONS]
    )
    eligible = F.filter(
        candidates, lambda offer: offer.product_id != F.col("product_id")
    )
    with_distance = F.transform(
        eligible,
        lambda offer: F.struct(
            F.abs(offer.cents - F.col("cents")), offer.alias("offer")
        ),
    )
    candidate_lookup = _find_candidates_within_buckets(price_points, offers)
    for side in _SEARCH_DIRECTIONS:
        candidate_lookup = join_skewed_lookup(
            candidate_lookup,
            _find_candidates_across_buckets(price_points, offers, side),
            _BUCKET_KEY,
        )
    return (
        join_skewed_lookup(delisted, candidate_lookup, _PRICE_POINT_KEY, "left")
        .withColumn("substitute", F.array_min(with_distance).offer)
        .selectExpr(
            "cat",
            *SKU_KEY,
            "avg_price",
            "substitute.product_id AS substitute_product_id",
            "substitute.seller_id AS substitute_seller_id",
            "substitute.avg_price AS substitute_price",
            "substitute.score AS substitute_score",
        )
    )


def _select_top_two_offers(retained_skus: DataFrame) -> DataFrame:
    """Return the best ``offer`` per price point and the best from a different product, as ``position`` 1 and 2."""
    # The struct fields are ordered so that the best offer sorts first.
    offer = F.expr(
        "struct(isnull(score), -score, product_id, seller_id, cents, avg_price, score)"
    )
    best_per_product = retained_skus.groupBy(*_PRICE_POINT_KEY, "product_id").agg(
        F.min(offer).alias("offer")
    )
    return top_n_per_group(
        best_per_product.drop("product_id"), _PRICE_POINT_KEY, ["offer"], 2
    )


def _forward_fill_offers(
    df: DataFrame, partition_cols: list[str], order_col: str, side: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the last preceding offer and the last one from a different product than that."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.col(order_col) * _SEARCH_DIRECTIONS[side], F.desc("position")
    )
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_product_offer = F.when(
        F.col("latest.product_id") != F.col("offer.product_id"), F.col("latest")
    )
    return (
        df.withColumn("latest", F.last("offer", ignorenulls=True).over(preceding_rows))
        .withColumn(
            output_col,
            F.array(
                "latest",
                F.last(previous_product_offer, ignorenulls=True).over(preceding_rows),
            ),
        )
        .drop("latest")
    )


def _find_candidates_within_buckets(
    price_points: DataFrame, offers: DataFrame
) -> DataFrame:
    """Find each price point's candidates in its own bucket, including equal prices. Buckets are processed in parallel."""
    combined = offers.unionByName(
        price_points.withColumn("position", F.lit(0)), allowMissingColumns=True
    )
    for side in _SEARCH_DIRECTIONS:
        combined = _forward_fill_offers(
            combined, _BUCKET_KEY, "cents", side, f"near_{side}"
        )
    return combined.filter("position = 0").drop("offer", "position")


def _find_candidates_across_buckets(
    price_points: DataFrame, offers: DataFrame, side: str
) -> DataFrame:
    """Find each bucket's candidates in the buckets to one side, scanning only the two outermost offers per bucket."""
    outermost_offer = F.min(
        F.struct(-F.col("cents") * _SEARCH_DIRECTIONS[side], "offer")
    ).alias("edge")
    outermost_per_product = offers.groupBy(*_BUCKET_KEY, "offer.product_id").agg(
        outermost_offer
    )
    boundary_offers = top_n_per_group(
        outermost_per_product, _BUCKET_KEY, ["edge"], 2
    ).select(*_BUCKET_KEY, "edge.offer", "position")
    # Position 3 sorts a bucket's probe row before its own offers, which excludes them from its window frame.
    probe_rows = price_points.select(
        *_BUCKET_KEY, F.lit(3).alias("position")
    ).distinct()
    filled = _forward_fill_offers(
        boundary_offers.unionByName(probe_rows, allowMissingColumns=True),
        _BAND_KEY,
        "stretch",
        side,
        f"far_{side}",
    )
    return filled.filter("position = 3").drop("offer", "position")

"""Decompose review scores into product and seller effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup, stored
from shelfspark.functions.numbers import safe_divide
from shelfspark.sources.tables import union_all

ITERATIONS_PER_CHECKPOINT = 4


def fit_review_effects(
    fact: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Fit ``review = mean + product effect + seller effect`` by alternating least squares.

    An order counts once per product and seller. ``shrinkage`` is a pseudo-count of average reviews, which
    limits the influence of a single bad order. ``adjusted_review`` is the global mean plus the effect.
    """
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    reviews = fact.filter("review_score IS NOT NULL").select(
        "order_id", "product_id", "seller_id", "review_score"
    )
    offers = stored(
        reviews.distinct()
        .groupBy("product_id", "seller_id")
        .agg(F.count("*").alias("orders"), F.sum("review_score").alias("score_sum"))
    )
    global_mean = offers.agg(
        F.zeroifnull(safe_divide(F.sum("score_sum"), F.sum("orders")))
    ).first()[0]

    residual = F.col("score_sum") - F.col("orders") * (F.col("effect") + global_mean)
    aggregates = [
        (F.sum(residual) / (F.sum("orders") + shrinkage)).alias("effect"),
        F.sum("orders").alias("seen"),
    ]

    offers_with_effect = offers.withColumn("effect", F.lit(0.0))
    for remaining in reversed(range(iterations)):
        product_effects = offers_with_effect.groupBy("product_id").agg(*aggregates)
        if remaining % ITERATIONS_PER_CHECKPOINT == 0:
            product_effects = checkpointed(product_effects)
        seller_effects = (
            join_skewed_lookup(offers, product_effects, "product_id")
            .groupBy("seller_id")
            .agg(*aggregates)
        )
        offers_with_effect = join_skewed_lookup(offers, seller_effects, "seller_id")

    return union_all(
        effects.select(
            F.lit(entity).alias("entity_kind"),
            F.col(f"{entity}_id").alias("entity_id"),
            F.col("seen").alias("observations"),
            (F.col("effect") + global_mean).alias("adjusted_review"),
        )
        for entity, effects in [
            ("product", product_effects),
            ("seller", seller_effects),
        ]
    )

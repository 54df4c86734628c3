"""Predict the probability that an order gets a poor review, using features available at delivery."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import (
    broadcast_if_small,
    checkpointed,
    join_skewed_lookup,
    stored,
)
from shelfspark.functions.dates import date_of, start_of_day
from shelfspark.models.linear import linear_predictor

# Pseudo-count of average orders used to smooth each product's and seller's target encoding.
TARGET_ENCODING_SHRINKAGE = 15

# Number of training folds. Unlabelled orders go in one extra fold, which is encoded from all training folds.
NUM_FOLDS = 5

_FEATURES = [
    "CAST(late AS DOUBLE)",
    "ln(1 + greatest(days_late, 0))",
    "CAST(days_late IS NULL AS DOUBLE)",
    "ln(offers)",
    "worst_product",
    "mean_product",
    "worst_seller",
    "mean_seller",
]


def predict_poor_review_risk(
    fact: DataFrame, orders: DataFrame, reviews: DataFrame, as_of: date, floor: float
) -> DataFrame:
    """Return ``order_id, risk, is_poor`` for orders in ``fact`` from ``as_of`` on, trained on data known before then.

    Fits a logistic regression on lateness and the target encodings of the order's products and sellers. An
    encoding is the poor-review rate in excess of what lateness explains. Encodings are computed out of fold
    to prevent target leakage.
    """
    lines = stored(_build_labelled_lines(fact, orders, reviews, as_of, floor))
    rate_rows = lines.groupBy("late").agg(F.avg("label")).take(2)
    base_rates = {late: rate or 0.0 for late, rate in rate_rows}
    expected_rate = F.when(F.col("late"), base_rates.get(True, 0.0)).otherwise(
        base_rates.get(False, 0.0)
    )
    fold = F.when(F.isnull("label"), NUM_FOLDS).otherwise(
        F.pmod(F.hash("order_id"), NUM_FOLDS)
    )
    lines = lines.withColumns(
        {"surprise": F.col("label") - expected_rate, "fold": fold}
    )

    encoded_lines = _with_target_encoding(
        _with_target_encoding(lines, lines, "product"), lines, "seller"
    )
    order_features = checkpointed(
        encoded_lines.groupBy(
            "order_id", "is_new", "late", "days_late", "label", "is_poor"
        ).agg(
            F.count("*").alias("offers"),
            *[
                F.max(f"{entity}_record").alias(f"worst_{entity}")
                for entity in ["product", "seller"]
            ],
            *[
                F.avg(f"{entity}_record").alias(f"mean_{entity}")
                for entity in ["product", "seller"]
            ],
        )
    )

    features = [F.expr(feature) for feature in _FEATURES]
    feature_vector = array_to_vector(F.array(*features))
    training = order_features.filter("label IS NOT NULL").select(
        "label", feature_vector.alias("features")
    )
    num_labelled, num_poor = training.agg(
        F.count("*"), F.expr("count_if(label = 1)")
    ).first()
    if 0 < num_poor < num_labelled:
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training)
        risk = 1 / (1 + F.exp(-linear_predictor(model, features)))
    else:
        risk = F.lit((num_poor + 1) / (num_labelled + 2))
    return order_features.filter("is_new").select(
        "order_id", risk.alias("risk"), "is_poor"
    )


def _build_labelled_lines(
    fact: DataFrame, orders: DataFrame, reviews: DataFrame, as_of: date, floor: float
) -> DataFrame:
    """Return one row per order, product and seller, with lateness, outcome and the ``label`` known by ``as_of``."""
    known_score = F.when(
        F.col("review_answer_timestamp") < start_of_day(as_of), F.col("review_score")
    )
    outcomes = reviews.groupBy("order_id").agg(
        (F.avg("review_score") < floor).alias("is_poor"),
        (F.avg(known_score) < floor).alias("known_poor"),
    )
    days_late = F.datediff(
        date_of("order_delivered_customer_date"),
        date_of("order_estimated_delivery_date"),
    )
    is_new = F.col("order_purchase_timestamp") >= start_of_day(as_of)
    labelled_orders = orders.join(outcomes, "order_id", "left").select(
        "order_id",
        is_new.alias("is_new"),
        (F.zeroifnull(days_late) > 0).alias("late"),
        days_late.alias("days_late"),
        F.when(~is_new, F.col("known_poor").cast("double")).alias("label"),
        "is_poor",
    )
    return join_skewed_lookup(
        fact.select("order_id", "product_id", "seller_id").distinct(),
        labelled_orders,
        "order_id",
    )


def _with_target_encoding(
    lines: DataFrame, history: DataFrame, entity: str
) -> DataFrame:
    """Add the out-of-fold target encoding of each line's product or seller, computed from ``history``."""

    def encode_out_of_fold(fold: int) -> Column:
        residual = F.when(F.col("fold") != fold, F.col("surprise"))
        return F.sum(residual) / (F.count(residual) + TARGET_ENCODING_SHRINKAGE)

    join_key = f"{entity}_id"
    fold_encodings = F.array(*map(encode_out_of_fold, range(NUM_FOLDS + 1)))
    encodings = broadcast_if_small(
        history.filter("label IS NOT NULL")
        .groupBy(join_key)
        .agg(fold_encodings.alias("records"))
    )
    encoding = F.zeroifnull(F.get("records", "fold"))
    return lines.join(encodings, join_key, "left").select(
        *lines.columns, encoding.alias(f"{entity}_record")
    )

"""Predict a product's category from its numeric features using linear discriminant analysis (LDA).

One aggregation computes the sufficient statistics per category and fold. All cross-validation models
are derived from that small result, so the products are scanned once for training and once for scoring.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.literals import collection_literal
from shelfspark.sources.tables import create_local_df

FEATURE_COLUMNS = [
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
_FEATURE_INDEXES = range(len(FEATURE_COLUMNS))
_FEATURE_PAIRS = list(combinations_with_replacement(_FEATURE_INDEXES, 2))

# Added to the diagonal of the within-category covariance matrix to keep it invertible.
MIN_VARIANCE = 1e-3

_MODEL_SCHEMA = "fold bigint, present int, categories array<struct<bias: double, weights: array<double>>>"


class _Moments(NamedTuple):
    """Per-category counts and sums: over all products, over each feature's non-null values, and over complete cases."""

    products: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    complete: np.ndarray
    complete_sums: np.ndarray
    complete_products: np.ndarray


def predict_categories(
    products: DataFrame, translation: DataFrame, folds: int = 10
) -> DataFrame:
    """Return ``product_id, known_cat, predicted_cat`` for every product.

    Products with a known category get out-of-fold predictions, so the match rate is a cross-validated
    accuracy. Missing features are excluded from a product's prediction rather than imputed.
    """
    category_lookup = translation.withColumnRenamed(
        "product_category_name_english", "known_cat"
    )
    translated_products = join_skewed_lookup(
        products, category_lookup, "product_category_name", "left"
    )
    product_features = translated_products.selectExpr(
        "product_id",
        "known_cat",
        f"if(known_cat IS NULL, -1, pmod(xxhash64(product_id), {int(folds)})) AS fold",
        *[
            f"if({name} > 0, ln({name}), NULL) AS x{i}"
            for i, name in enumerate(FEATURE_COLUMNS)
        ],
    ).selectExpr(
        "*",
        " + ".join(f"if(x{i} IS NULL, 0, {1 << i})" for i in _FEATURE_INDEXES)
        + " AS present",
    )

    categories, models = _fit_fold_models(product_features)
    score_sql = " + ".join(
        [
            "category.bias",
            *[f"category.weights[{i}] * zeroifnull(x{i})" for i in _FEATURE_INDEXES],
        ]
    )
    best_index = F.expr(
        f"array_max(transform(categories, (category, number) -> struct({score_sql} AS score, number))).number"
    )
    # Safe to broadcast: at most one row per fold and subset of the seven features.
    model_lookup = F.broadcast(
        create_local_df(products.sparkSession, _MODEL_SCHEMA, models)
    )
    return product_features.join(model_lookup, ["fold", "present"], "left").select(
        "product_id",
        "known_cat",
        F.get(collection_literal(categories, "array<string>"), best_index).alias(
            "predicted_cat"
        ),
    )


def _fit_fold_models(product_features: DataFrame) -> tuple[list[str], list[tuple]]:
    """Return the category names and one row of LDA coefficients per observed fold and feature bitmask."""
    complete_filter = f"FILTER (WHERE present = {(1 << len(FEATURE_COLUMNS)) - 1})"
    moment_sql = _Moments(
        products=["count(*)"],
        counts=[f"count(x{i})" for i in _FEATURE_INDEXES],
        sums=[f"sum(x{i})" for i in _FEATURE_INDEXES],
        complete=[f"count(*) {complete_filter}"],
        complete_sums=[f"sum(x{i}) {complete_filter}" for i in _FEATURE_INDEXES],
        complete_products=[
            f"sum(x{i} * x{j}) {complete_filter}" for i, j in _FEATURE_PAIRS
        ],
    )
    aggregates = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in moment_sql._asdict().items()
    ]
    # Safe to collect: one row per fold and category.
    rows = (
        product_features.groupBy("fold", "known_cat")
        .agg(F.collect_set("present").alias("present"), *aggregates)
        .collect()
    )

    labelled_rows = [row for row in rows if row.known_cat is not None]
    categories = sorted({row.known_cat for row in labelled_rows})
    models = []
    for fold in {row.fold for row in rows}:
        moments = _Moments(
            *[np.zeros((len(categories), len(exprs))) for exprs in moment_sql]
        )
        for row in (row for row in labelled_rows if row.fold != fold):
            for name, totals in moments._asdict().items():
                totals[categories.index(row.known_cat)] += [
                    value or 0 for value in row[name]
                ]
        for mask in {mask for row in rows if row.fold == fold for mask in row.present}:
            coefficients = [
                (bias, weights.tolist())
                for bias, weights in zip(*_compute_discriminants(moments, mask))
            ]
            models.append((fold, mask, coefficients))
    return categories, models


def _compute_discriminants(
    moments: _Moments, feature_mask: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each category's discriminant bias and weights, using only the features set in ``feature_mask``."""
    # Shrink towards the global mean with a pseudo-count of 0.5, to stabilise rare categories and handle missing features.
    global_means = moments.sums.sum(axis=0) / np.maximum(moments.counts.sum(axis=0), 1)
    means = (moments.sums + global_means / 2) / (moments.counts + 1 / 2)

    rows, columns = np.transpose(_FEATURE_PAIRS)
    scatter = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
    scatter[rows, columns] = scatter[columns, rows] = moments.complete_products.sum(
        axis=0
    )
    scatter -= moments.complete_sums.T @ (
        moments.complete_sums / np.maximum(moments.complete, 1)
    )
    degrees_of_freedom = max(
        moments.complete.sum() - np.count_nonzero(moments.complete), 1
    )
    covariance = scatter / degrees_of_freedom + MIN_VARIANCE * np.eye(
        len(FEATURE_COLUMNS)
    )

    selected = [i for i in _FEATURE_INDEXES if feature_mask >> i & 1]
    weights = np.zeros_like(means)
    weights[:, selected] = np.linalg.solve(
        covariance[np.ix_(selected, selected)], means[:, selected].T
    ).T
    # A category seen only in the held-out fold is never predicted, unless no category has training data.
    log_prior = np.where(
        moments.products > 0, np.log(np.maximum(moments.products, 1)), -np.inf
    )[:, 0]
    return log_prior - (weights * means).sum(axis=1) / 2, weights

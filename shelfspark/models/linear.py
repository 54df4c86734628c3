"""Convert fitted linear models to native column expressions, so that scoring uses whole-stage codegen."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the intercept plus the dot product of the coefficients and ``features``, given in training order."""
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    ]
    return sum(terms, F.lit(model.intercept))

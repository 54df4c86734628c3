"""Predict freight charges from a product's weight and dimensions."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed
from shelfspark.functions.dates import start_of_day
from shelfspark.models.linear import linear_predictor
from shelfspark.operators.fact import ITEM_KEY

# Volumetric divisor: carriers bill a bulky parcel as one kilogram per this many cubic centimetres.
CUBIC_CM_PER_KG = 6000

MIN_FREIGHT = 0.01


def _parcel_features() -> list[Column]:
    """Build features from actual, volumetric and billed weight. Null or non-positive values count as missing."""

    def positive_or_null(name: str) -> Column:
        return F.when(
            F.col(f"product_{name}") > 0, F.col(f"product_{name}").cast("double")
        )

    actual_kg = positive_or_null("weight_g") / 1000
    volumetric_kg = (
        positive_or_null("length_cm")
        * positive_or_null("height_cm")
        * positive_or_null("width_cm")
        / CUBIC_CM_PER_KG
    )
    billed_kg = F.zeroifnull(F.greatest(actual_kg, volumetric_kg))
    return [
        billed_kg,
        F.sqrt(billed_kg),
        F.coalesce(actual_kg, billed_kg),
        F.isnull(volumetric_kg).cast("double"),
        (billed_kg == 0).cast("double"),
    ]


def expected_freight(fact: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Predict freight for each distinct unit sold from ``as_of`` on, training on the charges before that day.

    The regression runs on one row per product, weighted by its units, which is equivalent to fitting on
    every unit. Predictions are floored at the minimum charge in the training data.
    """
    units = fact.select(*ITEM_KEY, "product_id", "freight_value", "ts").distinct()
    is_new = F.col("ts") >= start_of_day(as_of)
    features = _parcel_features()

    freight = F.col("freight_value").cast("double")
    charges = (
        units.filter(~is_new & (F.col("freight_value") > 0))
        .groupBy("product_id")
        .agg(
            F.avg(freight).alias("label"),
            F.count("*").alias("units"),
            F.min(freight).alias("least"),
        )
    )
    training = checkpointed(
        charges.join(products, "product_id").select(
            "label",
            "units",
            "least",
            array_to_vector(F.array(*features)).alias("features"),
        )
    )
    min_charge, mean_charge, has_variance = training.selectExpr(
        "min(least)", "sum(label * units) / sum(units)", "min(label) < max(label)"
    ).first()
    if has_variance:
        model = LinearRegression(solver="normal", regParam=1e-4, weightCol="units").fit(
            training
        )
        prediction = F.greatest(linear_predictor(model, features), F.lit(min_charge))
    else:
        prediction = F.lit(mean_charge or MIN_FREIGHT)

    product_predictions = products.select(
        "product_id", prediction.alias("expected_freight")
    )
    scored_units = units.filter(is_new).join(product_predictions, "product_id")
    return scored_units.select(
        *ITEM_KEY, "product_id", "freight_value", "expected_freight"
    )

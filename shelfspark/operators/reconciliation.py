"""Reconcile GMV in the decision tables against the source fact table.

All sums use decimals, because doubles lose cent precision at marketplace scale.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import in_period
from shelfspark.functions.numbers import MONEY_TYPE, decimal_literal, total
from shelfspark.operators.scoring import SKU_KEY
from shelfspark.policy import Period
from shelfspark.sources.tables import build_parameter_grid, union_all

# Maps each check name to the control total it is compared with.
CHECKS = {
    "band_matrix": "full_gmv",
    "scorecard": "full_gmv",
    "pricing_baseline": "full_gmv",
    "promo_window": "promo_gmv",
}


class ReconciliationError(RuntimeError):
    """An output doesn't match its control total. ``record`` holds all checks for the first failing category."""

    def __init__(self, record: list[dict]) -> None:
        lines = [
            ", ".join(f"{name}={value}" for name, value in check.items())
            for check in record
        ]
        super().__init__("\n  ".join(["GMV does not reconcile:", *lines]))
        self.record = record


def compute_control_totals(
    fact: DataFrame, event: Period, always: Sequence[str] = ()
) -> DataFrame:
    """Compute overall and event GMV per category. Categories in ``always`` get totals of 0 if they have no sales."""
    sales = fact.select("cat", "price", "ts")
    if always:
        sales = union_all(
            [sales, build_parameter_grid(fact.sparkSession, cat=always)],
            fill_missing=True,
        )
    return sales.groupBy("cat").agg(
        total("price").alias("full_gmv"),
        total("price", in_period("ts", event)).alias("promo_gmv"),
    )


def get_output_amounts(
    matrix: DataFrame | None,
    scorecard: DataFrame | None,
    scenarios: DataFrame | None,
    promo: DataFrame | None,
) -> dict[str, DataFrame]:
    """Map check names to the provided outputs. Scenarios repeat their band's GMV, so they are deduplicated."""
    baselines = (
        None
        if scenarios is None
        else scenarios.selectExpr("cat", "price_band", "base_gmv AS gmv").distinct()
    )
    return {
        name: df
        for name, df in zip(CHECKS, [matrix, scorecard, baselines, promo])
        if df is not None
    }


def reconcile(
    controls: DataFrame, outputs: dict[str, DataFrame], tolerance: float
) -> DataFrame:
    """Compare output GMV with the control totals, returning one row per category and check.

    ``outputs`` maps check names to DataFrames of ``cat, gmv``. A category missing from either side counts as 0 there.
    """
    expected = [
        F.struct(F.lit(name).alias("check_name"), F.col(CHECKS[name]).alias("control"))
        for name in outputs
    ]
    gmv = F.col("gmv").cast(MONEY_TYPE)
    actual = [
        df.select("cat", F.lit(name).alias("check_name"), gmv)
        for name, df in outputs.items()
    ]
    return (
        union_all(
            [controls.select("cat", F.inline(F.array(*expected))), *actual],
            fill_missing=True,
        )
        .groupBy("cat", "check_name")
        .agg(total("control").alias("control_gmv"), total("gmv").alias("output_gmv"))
        .withColumn("allowed_difference", decimal_literal(tolerance))
        .withColumn(
            "passed", F.expr("abs(control_gmv - output_gmv) <= allowed_difference")
        )
    )


def assert_reconciled(checks: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless every check passed."""
    failure = checks.filter("NOT passed").orderBy("cat").first()
    if failure:
        category_checks = (
            checks.filter(F.col("cat") == failure.cat)
            .orderBy("check_name")
            .take(len(CHECKS))
        )
        raise ReconciliationError([check.asDict() for check in category_checks])


def compute_sku_gmv(fact: DataFrame) -> DataFrame:
    """Compute GMV per category and SKU, used as the row-level control for a scorecard."""
    return fact.groupBy("cat", *SKU_KEY).agg(total("price").alias("gmv"))


def find_scorecard_mismatches(
    control: DataFrame, scorecard: DataFrame, tolerance: float
) -> DataFrame:
    """Return the SKUs whose scorecard GMV differs from ``compute_sku_gmv`` by more than ``tolerance``.

    ``break_kind`` is ``missing`` if the SKU is absent from the scorecard, and ``amount`` otherwise.
    """
    tagged_dfs = [
        df.select(
            "cat",
            *SKU_KEY,
            F.col("gmv").cast(MONEY_TYPE),
            F.lit(is_published).alias("published"),
        )
        for df, is_published in [(control, False), (scorecard, True)]
    ]
    is_published = F.col("published")
    return (
        union_all(tagged_dfs)
        .groupBy("cat", *SKU_KEY)
        .agg(
            total("gmv", ~is_published).alias("control_gmv"),
            total("gmv", is_published).alias("published_gmv"),
            (total("gmv", ~is_published) - total("gmv", is_published)).alias(
                "difference"
            ),
            F.when(F.bool_or(is_published), "amount")
            .otherwise("missing")
            .alias("break_kind"),
        )
        .filter(F.abs("difference") > decimal_literal(tolerance))
    )

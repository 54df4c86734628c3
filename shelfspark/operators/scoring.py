"""SKU scorecard. A SKU is a unique combination of product, seller and price band.

Every step is computed per category, so a single pass can score one category or all of them.
"""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.dates import month_index
from shelfspark.functions.numbers import safe_divide
from shelfspark.functions.rounding import (
    half_away,
    half_even,
    mean_amount,
    round_with_tiebreak,
)
from shelfspark.policy import ScoreWeights

SKU_KEY = ["product_id", "seller_id", "price_band"]
METRIC_COLUMNS = [
    "items",
    "gmv",
    "avg_price",
    "avg_review",
    "freight_ratio",
    "months_active",
    "velocity",
]

# Added to the min-max denominator, so that a constant column normalises to 0.
RANGE_EPSILON = 1e-9

_IMPUTED_METRICS = ["avg_review", "freight_ratio"]
_MIN_MAX_STATS = [
    (name, stat)
    for name in ["gmv", "velocity", *_IMPUTED_METRICS]
    for stat in ["min", "max"]
]

# Category-level statistics: a DataFrame with one row per category, or literal columns for a single category.
CategoryStats = DataFrame | Mapping[str, Column]


def add_category_stats(skus: DataFrame, stats: CategoryStats) -> DataFrame:
    """Add the category-level statistics to each row."""
    if isinstance(stats, DataFrame):
        return join_skewed_lookup(skus, stats, "cat")
    return skus.withColumns(
        {name: value for name, value in stats.items() if name != "cat"}
    )


def compute_sku_metrics(fact: DataFrame) -> DataFrame:
    """Compute units, GMV, mean price, mean review, freight ratio and sales velocity per category and SKU."""
    totals = fact.groupBy("cat", *SKU_KEY).agg(
        F.count("*").alias("items"),
        F.sum("price").alias("gmv"),
        mean_amount("price").alias("avg_price"),
        half_away(F.avg("review_score"), 2).alias("avg_review"),
        half_away(F.avg(safe_divide("freight_value", "price")), 3).alias(
            "freight_ratio"
        ),
        F.min("ts").alias("first_sale"),
        F.max("ts").alias("last_sale"),
    )
    return add_sku_velocity(totals).select("cat", *SKU_KEY, *METRIC_COLUMNS)


def add_sku_velocity(totals: DataFrame) -> DataFrame:
    """Add the calendar months from ``first_sale`` to ``last_sale``, including idle months, and units per month."""
    months_active = month_index("last_sale") - month_index("first_sale") + 1
    with_months = totals.withColumn("months_active", months_active.cast("long"))
    return with_months.withColumn(
        "velocity", half_even(safe_divide("items", "months_active"), 3)
    )


def compute_score_statistics(metrics: DataFrame) -> DataFrame:
    """Compute each category's min and max of every scored metric, and the medians used to impute nulls.

    Exact medians are computed from value frequencies. The metrics are already rounded, so a category's task
    handles a few hundred distinct review scores and a few thousand freight ratios, regardless of SKU count.
    """
    # Each grouping set has nulls in the other set's column, which the second aggregation ignores.
    counts = metrics.groupingSets(
        [["cat", name] for name in _IMPUTED_METRICS], "cat", *_IMPUTED_METRICS
    ).agg(
        F.expr("count(*) AS skus"),
        *[F.expr(f"{stat}({name}) AS {name}_{stat}") for name, stat in _MIN_MAX_STATS],
    )
    return counts.groupBy("cat").agg(
        *[
            F.expr(f"{stat}({name}_{stat}) AS {name}_{stat}")
            for name, stat in _MIN_MAX_STATS
        ],
        *[
            F.expr(f"percentile({name}, 0.5, skus) AS {name}_median")
            for name in _IMPUTED_METRICS
        ],
    )


def median_impute(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Add each column in ``outputs`` as a copy of its source metric, with nulls replaced by ``<metric>_median``."""
    return df.withColumns(
        {
            output: F.coalesce(metric, f"{metric}_median")
            for output, metric in outputs.items()
        }
    )


def minmax_normalize(value: str, metric: str, inverse: bool = False) -> Column:
    """Scale ``value`` from ``<metric>_min`` (0) to ``<metric>_max`` (1), or the reverse if ``inverse`` is set."""
    scaled = F.expr(
        f"double({value} - {metric}_min) / (double({metric}_max - {metric}_min) + {RANGE_EPSILON}D)"
    )
    return 1 - scaled if inverse else scaled


def _epsilon_correction(value: str, metric: str) -> Column:
    """Return how much ``RANGE_EPSILON`` lowers ``minmax_normalize``; on wide ranges this is below double precision."""
    return F.zeroifnull(
        safe_divide(
            minmax_normalize(value, metric) * RANGE_EPSILON,
            F.expr(f"{metric}_max - {metric}_min"),
        )
    )


def add_score_components(metrics: DataFrame, stats: CategoryStats) -> DataFrame:
    """Add the imputed inputs, the four normalised score components, and their epsilon offsets in ``padding``."""
    imputed = median_impute(
        add_category_stats(metrics, stats),
        {"review_filled": "avg_review", "freight_filled": "freight_ratio"},
    )
    return imputed.select(
        *metrics.columns,
        "review_filled",
        "freight_filled",
        F.expr("avg_review IS NULL OR freight_ratio IS NULL").alias("imputed"),
        minmax_normalize("gmv", "gmv").alias("gmv_norm"),
        minmax_normalize("velocity", "velocity").alias("velocity_norm"),
        minmax_normalize("review_filled", "avg_review").alias("review_norm"),
        minmax_normalize("freight_filled", "freight_ratio", inverse=True).alias(
            "freight_norm"
        ),
        F.struct(
            (-_epsilon_correction("gmv", "gmv")).alias("gmv"),
            (-_epsilon_correction("velocity", "velocity")).alias("velocity"),
            (-_epsilon_correction("review_filled", "avg_review")).alias("review"),
            _epsilon_correction("freight_filled", "freight_ratio").alias("freight"),
        ).alias("padding"),
    )


def weighted_score(weights: ScoreWeights) -> Column:
    """Return the weighted sum of the components from ``add_score_components``; null if any component is null."""
    weight_items = asdict(weights).items()
    score = sum(F.col(f"{name}_norm") * weight for name, weight in weight_items)
    return round_with_tiebreak(
        score,
        sum(F.col(f"padding.{name}") * weight for name, weight in weight_items),
        4,
    )


def sku_scorecard(components: DataFrame, weights: ScoreWeights) -> DataFrame:
    """Return each SKU's metrics and score. Imputed values only affect the score; the metrics keep their nulls."""
    return components.select(
        "cat", *SKU_KEY, *METRIC_COLUMNS, weighted_score(weights).alias("score")
    )


def count_skus_by_score(scored_skus: DataFrame, group_col: str = "cat") -> DataFrame:
    """Count ``skus`` per score. This yields at most 10,001 rows per group, enough for exact ranks and quantiles."""
    return scored_skus.groupBy(group_col, "score").agg(F.count("*").alias("skus"))


def compute_score_ranks(scorecard: DataFrame) -> DataFrame:
    """Return ``cat, score, score_rank``, where the rank is 1 plus the number of higher-scoring SKUs in the category."""
    counts = count_skus_by_score(scorecard).filter("score IS NOT NULL")
    higher_scores = (
        Window.partitionBy("cat")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.select(
        "cat",
        "score",
        (F.zeroifnull(F.sum("skus").over(higher_scores)) + 1).alias("score_rank"),
    )

"""Assortment decisions: which SKUs to delist and which sellers to grow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.bands import band_rank
from shelfspark.functions.numbers import column, safe_divide, total
from shelfspark.functions.rounding import half_even, round_double
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.operators.scoring import (
    CategoryStats,
    count_skus_by_score,
    add_category_stats,
)
from shelfspark.policy import PriceBands, Thresholds

POOR_REVIEWS = "poor_reviews"
LOW_SCORE = "low_score"


def score_quantile(quantile: float) -> Column:
    """Return the exact, linearly interpolated score quantile over the output of ``count_skus_by_score``.

    Rounding well beyond the scores' four decimal places removes floating-point error from the interpolation,
    which could otherwise put the cutoff just below a score that it should equal.
    """
    return round_double(F.percentile("score", quantile, F.col("skus")), 10)


def compute_score_cutoffs(scorecard: DataFrame, quantile: float) -> DataFrame:
    """Return ``cat, cutoff``: the score at or below which a category's SKUs are delisted."""
    return (
        count_skus_by_score(scorecard)
        .groupBy("cat")
        .agg(score_quantile(quantile).alias("cutoff"))
    )


def is_poorly_reviewed(thresholds: Thresholds) -> Column:
    """Check the hard delist rule: a low ``avg_review`` with enough ``items`` to be reliable. Null if unreviewed."""
    return (F.col("avg_review") < thresholds.hard_review_floor) & (
        F.col("items") >= thresholds.hard_review_min_items
    )


def delist_reason(
    score: Column | str, cutoff: Column | str, thresholds: Thresholds
) -> Column:
    """Return a SKU's delist reason, or null if it is kept. Poor reviews take precedence; the cutoff is inclusive."""
    return F.when(is_poorly_reviewed(thresholds), POOR_REVIEWS).when(
        column(score) <= column(cutoff), LOW_SCORE
    )


def flag_delisted(
    scorecard: DataFrame, cutoffs: CategoryStats, thresholds: Thresholds
) -> DataFrame:
    """Add each SKU's delist ``reason``, which is null for retained SKUs."""
    reason = delist_reason("score", "cutoff", thresholds)
    return add_category_stats(scorecard, cutoffs).select(
        *scorecard.columns, reason.alias("reason")
    )


def delist_list(flagged_skus: DataFrame) -> DataFrame:
    """Return the SKUs that have a delist reason."""
    return flagged_skus.filter(F.col("reason").isNotNull())


def opportunity_skus(
    scorecard: DataFrame, verdicts: DataFrame, review_floor: float
) -> DataFrame:
    """Return the well-reviewed SKUs in undersupplied bands. The review floor applies per SKU, not per seller."""
    undersupplied = verdicts.filter(F.col("band_verdict") == "undersupplied")
    well_reviewed = scorecard.filter(F.col("avg_review") >= review_floor)
    return join_skewed_lookup(
        well_reviewed, undersupplied, ["cat", "price_band"], "left_semi"
    ).select(scorecard.columns)


def select_intro_candidates(
    opportunities: DataFrame, limit: int, bands: PriceBands
) -> DataFrame:
    """Return each category's top ``limit`` sellers by opportunity GMV, with the band of their highest-scoring SKU."""
    sort_key = F.struct(
        F.isnull("score"), -F.col("score"), "product_id", band_rank("price_band", bands)
    )
    sellers = opportunities.groupBy("cat", "seller_id").agg(
        F.count("*").alias("skus"),
        total("gmv").alias("gmv"),
        half_even(F.avg("avg_review"), 2).alias("avg_review"),
        F.min_by("price_band", sort_key).alias("band"),
    )
    top_sellers = top_n_per_group(sellers, ["cat"], [F.desc("gmv"), "seller_id"], limit)
    return top_sellers.drop("position").withColumn("action", F.lit("expand_range"))


def flag_shortlisted(df: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Add a ``shortlisted`` flag indicating whether each row's seller is on its category's shortlist."""
    shortlist_lookup = shortlist.select(
        "cat", "seller_id", F.lit(True).alias("shortlisted")
    )
    joined = join_skewed_lookup(df, shortlist_lookup, ["cat", "seller_id"], "left")
    return joined.select(*df.columns, F.isnotnull("shortlisted").alias("shortlisted"))


def delist_impact(flagged_skus: DataFrame) -> DataFrame:
    """Return the share of SKUs and GMV removed by delisting, with one row per reason plus a total row."""
    reason = F.col("reason")
    conditions = {
        POOR_REVIEWS: reason == POOR_REVIEWS,
        LOW_SCORE: reason == LOW_SCORE,
        "total": reason.isNotNull(),
    }
    reason_aggs = [
        F.struct(
            F.lit(name).alias("reason"),
            F.count_if(condition).alias("skus"),
            total("gmv", condition).alias("gmv"),
        )
        for name, condition in conditions.items()
    ]
    totals = flagged_skus.agg(
        F.array(*reason_aggs).alias("removed"),
        F.count("*").alias("range"),
        F.sum("gmv").alias("sales"),
    )
    return totals.select(F.inline("removed"), "range", "sales").select(
        "reason",
        "skus",
        "gmv",
        safe_divide("skus", "range").alias("sku_share"),
        safe_divide("gmv", "sales").alias("gmv_share"),
    )


def compute_seller_exposure(flagged_skus: DataFrame) -> DataFrame:
    """Return total and delisted SKU counts and GMV per category and seller."""
    is_delisted = F.col("reason").isNotNull()
    sellers = flagged_skus.groupBy("cat", "seller_id").agg(
        F.count("*").alias("skus"),
        total("gmv").alias("gmv"),
        F.count_if(is_delisted).alias("delisted_skus"),
        total("gmv", is_delisted).alias("delisted_gmv"),
    )
    return sellers.withColumns(
        {
            "gmv_at_risk": safe_divide("delisted_gmv", "gmv"),
            "loses_all": F.col("delisted_skus") == F.col("skus"),
        }
    )

"""Transformations from the raw tables to the six decision tables, shared by batch jobs and standalone queries."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import (
    as_literals,
    broadcast_bounded,
    broadcast_if_small,
    checkpointed,
    map_concurrently,
    run_concurrently,
)
from shelfspark.operators import (
    assortment,
    pricing,
    promotion,
    reconciliation,
    scoring,
    structure,
)
from shelfspark.operators.fact import (
    build_catalogue,
    get_delivered_orders,
    order_reviews,
    price_bands,
    join_review_means,
    get_in_scope_items,
)
from shelfspark.policy import Period, Policy, PriceBands
from shelfspark.sources.marketplace import Marketplace

RECONCILED_TABLES = (
    "price_band_matrix",
    "sku_scorecard",
    "pricing_scenarios",
    "promo_review",
)
# These are derived from the scorecard, so its reconciliation covers them.
SCORECARD_EXTRACTS = ("delist_list", "seller_shortlist")
DECISION_TABLES = (*RECONCILED_TABLES, *SCORECARD_EXTRACTS)


def build_fact(
    market: Marketplace,
    bands: PriceBands,
    categories: Sequence[str] | None = None,
    periods: Sequence[Period] = (),
    review_means: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table for the given categories, or all translated categories, optionally limited to ``periods``.

    If given, ``review_means`` (one ``review_score`` per ``order_id``) is used instead of ``market.reviews``. Its
    other columns are added to the fact table.
    """
    catalogue = build_catalogue(market.products, market.translation, categories)
    mean_scores = (
        order_reviews(market.reviews) if review_means is None else review_means
    )
    orders = join_review_means(get_delivered_orders(market.orders), mean_scores)
    return price_bands(
        get_in_scope_items(market.items, orders, catalogue, periods), bands
    )


def filter_main_category(df: DataFrame, policy: Policy) -> DataFrame:
    """Return the rows in the policy's main category."""
    return df.filter(F.col("cat") == policy.main_category)


class Assortment:
    """The scorecard for each category in a fact table, and the decisions derived from it.

    The constructor scans the fact table once and checkpoints the per-SKU metrics that everything else builds on.
    With ``one_category``, the statistics are known to be small, so they are inlined or broadcast without a size check.
    """

    def __init__(
        self, fact: DataFrame, policy: Policy, one_category: bool = False
    ) -> None:
        self.policy = policy
        self._as_figures = as_literals if one_category else broadcast_if_small
        self._as_lookup = broadcast_bounded if one_category else broadcast_if_small
        self.metrics = checkpointed(scoring.compute_sku_metrics(fact))
        statistics = self._as_figures(scoring.compute_score_statistics(self.metrics))
        self.components = scoring.add_score_components(self.metrics, statistics)
        self.scorecard = scoring.sku_scorecard(self.components, policy.scoring_weights)

    @classmethod
    def of_main_category(cls, fact: DataFrame, policy: Policy) -> "Assortment":
        """Build the assortment for the policy's main category only."""
        return cls(filter_main_category(fact, policy), policy, one_category=True)

    @cached_property
    def cutoffs(self) -> scoring.CategoryStats:
        return self._as_figures(
            assortment.compute_score_cutoffs(
                self.scorecard, self.policy.thresholds.delist_percentile
            )
        )

    @cached_property
    def flagged(self) -> DataFrame:
        return assortment.flag_delisted(
            self.scorecard, self.cutoffs, self.policy.thresholds
        )

    @cached_property
    def delist(self) -> DataFrame:
        return assortment.delist_list(self.flagged)

    @cached_property
    def supply(self) -> DataFrame:
        return self._as_lookup(
            structure.compute_supply_verdicts(
                self.metrics, self.policy.thresholds.gap_ratio
            )
        )

    @cached_property
    def opportunities(self) -> DataFrame:
        return assortment.opportunity_skus(
            self.scorecard, self.supply, self.policy.thresholds.intro_review_floor
        )

    @cached_property
    def shortlist(self) -> DataFrame:
        limit = self.policy.thresholds.intro_seller_limit
        return assortment.select_intro_candidates(
            self.opportunities, limit, self.policy.price_bands
        )


def band_structure(fact: DataFrame, policy: Policy) -> DataFrame:
    """Build the band matrix for each category in the fact table."""
    return structure.band_matrix(
        structure.compute_band_metrics(fact), policy.thresholds.gap_ratio
    )


def build_pricing_scenarios(
    sales: DataFrame, policy: Policy, amount: str = "gmv"
) -> DataFrame:
    """Build the pricing scenarios and verdicts for each category, using the ``amount`` column as revenue."""
    profits = pricing.compute_band_gross_profit(sales, policy.price_bands, amount)
    return pricing.add_pricing_verdict(
        pricing.pricing_scenarios(profits, policy.pricing)
    )


def build_promotion_review(fact: DataFrame, policy: Policy) -> DataFrame:
    """Build the promotion review for each category, scanning the fact table once and only for the two windows."""
    windows = policy.promotion_windows
    required_cols = ["cat", "price_band", "order_id", "product_id", "price", "ts"]
    sales = checkpointed(
        promotion.filter_promo_windows(fact, windows).select(required_cols)
    )
    event = promotion.promo_window(sales, windows.event)
    baseline = promotion.compute_promo_baseline(sales, windows)
    lift = promotion.compute_promo_lift(event, baseline, policy.price_bands)
    return promotion.promo_roi(
        lift, promotion.compute_promo_discount_cost(sales, windows)
    )


def build_decision_tables(
    fact: DataFrame,
    policy: Policy,
    names: Collection[str] = DECISION_TABLES,
    *,
    every_category: bool = False,
    windowed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the named decision tables concurrently, from checkpoints so that reading them doesn't rescan ``fact``.

    The matrix covers all of ``fact``; the other tables cover only the main category unless ``every_category`` is set.
    ``windowed`` is an optional, cheaper source for the fact rows in the promotion windows.
    """
    spark = fact.sparkSession

    def build_requested(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        requested = [name for name in builders if name in names]
        return dict(
            zip(
                requested,
                map_concurrently(spark, lambda name: builders[name](), requested),
            )
        )

    def build_sales_tables() -> dict[str, DataFrame]:
        sales = fact if windowed is None else windowed
        promo_sales = sales if every_category else filter_main_category(sales, policy)
        return build_requested(
            price_band_matrix=lambda: checkpointed(band_structure(fact, policy)),
            promo_review=lambda: checkpointed(
                build_promotion_review(promo_sales, policy)
            ),
        )

    def build_sku_tables() -> dict[str, DataFrame]:
        if set(names) <= {"price_band_matrix", "promo_review"}:
            return {}
        sku_assortment = (
            Assortment(fact, policy)
            if every_category
            else Assortment.of_main_category(fact, policy)
        )
        # The scorecard and delist list are projections of the assortment's checkpoint, so they don't need their own.
        return build_requested(
            sku_scorecard=lambda: sku_assortment.scorecard,
            delist_list=lambda: sku_assortment.delist,
            seller_shortlist=lambda: checkpointed(sku_assortment.shortlist),
            pricing_scenarios=lambda: checkpointed(
                build_pricing_scenarios(sku_assortment.metrics, policy)
            ),
        )

    sales_tables, sku_tables = run_concurrently(
        spark, build_sales_tables, build_sku_tables
    )
    return sales_tables | sku_tables


def reconcile_tables(
    fact: DataFrame,
    tables: Mapping[str, DataFrame],
    policy: Policy,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the given decision tables against control totals computed from the fact table.

    If ``categories`` is given, only those are checked, even if they have no sales. Otherwise every category present is.
    """
    control_totals = reconciliation.compute_control_totals(
        fact, policy.promotion_windows.event, always=categories
    )
    output_amounts = reconciliation.get_output_amounts(
        *[tables.get(name) for name in RECONCILED_TABLES]
    )
    checks = reconciliation.reconcile(
        control_totals, output_amounts, policy.reconciliation_tolerance
    )
    return checkpointed(
        checks.filter(F.col("cat").isin(*categories)) if categories else checks
    )

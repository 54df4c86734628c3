"""Batch what-if evaluation: apply a price move, a delisting and a promotion in order, then recommend an action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.bands import band_margin
from shelfspark.functions.numbers import finite_or_null, percent_change, safe_divide
from shelfspark.functions.rounding import round_double
from shelfspark.functions.text import concat_matching_labels
from shelfspark.policy import PROBE_PRICE_MOVE, PriceBands

# Default values for scenario inputs that are left null.
SCENARIO_DEFAULTS = {
    "price_move": 0.0,
    "elasticity": -1.2,
    "delist_share": 0.156,
    "affected_gmv_share": 0.096,
    "traffic_lift": 0.0,
    "promo_discount": 0.0,
}
INPUT_COLUMNS = ["base_gmv", "margin_rate", *SCENARIO_DEFAULTS]

# The valid range of each input, in the order that errors are reported.
VALID_RANGES = {
    "base_gmv": "base_gmv > 0",
    "margin_rate": "margin_rate > 0 AND margin_rate < 0.9",
    "affected_gmv_share": "affected_gmv_share BETWEEN 0 AND 1",
    "delist_share": "delist_share BETWEEN 0 AND 0.5",
    "promo_discount": "promo_discount BETWEEN 0 AND 0.5",
}

OUTCOME_COLUMNS = [
    "volume_factor",
    "scenario_gmv",
    "base_gp",
    "scenario_gp",
    "volume_delta",
    "gmv_delta",
    "gp_delta",
    "retained_gmv",
    "efficiency",
    "promo_gmv",
    "promo_gp",
    "decision",
    "cautious",
]

# Minimum ratio of SKU share removed to GMV share lost for a delisting to be worthwhile.
DELIST_EFFICIENCY_THRESHOLD = 1.4

# Values compared by the decision rules are rounded so that floating-point noise such as -2e-14 can't flip a decision.
DECISION_DECIMAL_PLACES = 9


def build_preset_scenarios(
    delist_impact: DataFrame, promo_review: DataFrame, bands: PriceBands
) -> DataFrame:
    """Build the three preset scenarios, using measured values in place of the defaults.

    The delisting inputs come from the total row of ``delist_impact``, and the promotion scenario's traffic lift
    is the overall lift in ``promo_review``. Inputs that couldn't be measured are left null.
    """
    lift = promo_review.agg(
        percent_change(F.sum("gmv"), F.sum("gmv_wk")) / 100
    ).scalar()
    fields = [
        "scenario_name",
        "price_band",
        "price_move",
        "elasticity",
        "traffic_lift",
        "promo_discount",
    ]
    presets = [
        ("premium", bands.names[-1], PROBE_PRICE_MOVE, -1.2, 0.0, 0.0),
        ("traffic", bands.names[0], 0.0, -1.6, 0.0, 0.0),
        ("promotion", bands.names[-1], 0.0, -1.2, F.col("lift"), 0.02),
    ]
    scenarios = F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in zip(fields, preset)])
            for preset in presets
        ]
    )
    return (
        delist_impact.filter("reason = 'total'")
        .withColumn("lift", lift)
        .select(
            F.inline(scenarios),
            F.col("sku_share").alias("delist_share"),
            F.col("gmv_share").alias("affected_gmv_share"),
            *[
                F.lit(None).cast("double").alias(name)
                for name in ["base_gmv", "margin_rate"]
            ],
        )
    )


def resolve_scenario_inputs(
    scenarios: DataFrame, baselines: DataFrame, bands: PriceBands
) -> DataFrame:
    """Fill each scenario's null inputs from its band's ``gmv`` in ``baselines``, its band's margin and the defaults."""
    joined = scenarios.join(baselines.select("price_band", "gmv"), "price_band", "left")
    return _fill_defaults(
        joined.withColumn(
            "base_gmv", F.coalesce("base_gmv", F.col("gmv").cast("double"))
        ),
        bands,
    )


def resolve_scenario_inputs_per_entity(
    scenarios: DataFrame, baselines: DataFrame, bands: PriceBands
) -> DataFrame:
    """Join each baseline, such as a seller's, to every scenario in its band, always using the baseline's ``gmv``."""
    joined = baselines.join(scenarios, "price_band")
    return _fill_defaults(
        joined.withColumn("base_gmv", F.col("gmv").cast("double")), bands
    )


def _fill_defaults(scenarios: DataFrame, bands: PriceBands) -> DataFrame:
    # Unlike fillna, coalesce preserves NaN so that validation can flag it.
    filled_cols = {
        name: F.coalesce(name, F.lit(default))
        for name, default in SCENARIO_DEFAULTS.items()
    }
    filled_cols["margin_rate"] = F.coalesce(
        "margin_rate", band_margin("price_band", bands).cast("double")
    )
    return scenarios.drop("gmv").withColumns(filled_cols)


def validate_scenarios(scenarios: DataFrame, bands: PriceBands) -> DataFrame:
    """Add ``errors``, listing every failed check, and ``is_valid``. Non-finite inputs become null."""
    sanitized = scenarios.withColumns(
        {name: finite_or_null(name) for name in INPUT_COLUMNS}
    )
    error_conditions = {
        "price_band": F.isnull("price_band") | ~F.col("price_band").isin(*bands.names),
        "not_finite": F.expr(" OR ".join(f"{name} IS NULL" for name in INPUT_COLUMNS)),
        **{name: ~F.expr(condition) for name, condition in VALID_RANGES.items()},
    }
    return sanitized.withColumn(
        "errors", concat_matching_labels(error_conditions)
    ).withColumn("is_valid", F.col("errors") == "")


def apply_price_move(scenarios: DataFrame) -> DataFrame:
    """Add the effect of the price move. Volume responds linearly and is floored at zero; unit cost is fixed."""
    with_volume = scenarios.withColumn(
        "volume_factor", F.expr("greatest(0D, 1 + elasticity * price_move)")
    )
    change_factors = {
        "volume_delta": "volume_factor",
        "gmv_delta": "volume_factor * (1 + price_move)",
        "gp_delta": "volume_factor * try_divide(margin_rate + price_move, margin_rate)",
    }
    return with_volume.withColumns(
        {
            "scenario_gmv": F.expr("base_gmv * (1 + price_move) * volume_factor"),
            "base_gp": F.expr("base_gmv * margin_rate"),
            "scenario_gp": F.expr(
                "base_gmv * volume_factor * (margin_rate + price_move)"
            ),
            **{
                name: round_double((F.expr(factor) - 1) * 100, DECISION_DECIMAL_PLACES)
                for name, factor in change_factors.items()
            },
        }
    )


def apply_delisting(scenarios: DataFrame) -> DataFrame:
    """Add the GMV retained after delisting, and the ratio of SKU share removed to GMV share lost."""
    retention = 1 - F.col("affected_gmv_share")
    return scenarios.withColumns(
        {
            "retention": retention,
            "retained_gmv": F.col("scenario_gmv") * retention,
            "efficiency": round_double(
                F.zeroifnull(safe_divide("delist_share", "affected_gmv_share")),
                DECISION_DECIMAL_PLACES,
            ),
        }
    )


def apply_promotion(scenarios: DataFrame) -> DataFrame:
    """Add GMV and gross profit after the promotion's traffic lift and discount."""
    volume = F.expr("base_gmv * volume_factor * retention * (1 + traffic_lift)")
    price_factor = F.expr("(1 + price_move) * (1 - promo_discount)")
    profit = volume * (price_factor - 1 + F.col("margin_rate"))
    return scenarios.withColumns(
        {
            "promo_gmv": volume * price_factor,
            "promo_gp": round_double(profit, DECISION_DECIMAL_PLACES),
        }
    )


def add_recommendation(evaluated: DataFrame, bands: PriceBands) -> DataFrame:
    """Add the ``decision`` from the first matching rule, and a ``cautious`` flag."""
    band = F.col("price_band")
    is_price_increase = F.col("price_move") > 0
    decision = (
        F.when(
            (band == bands.names[-1]) & is_price_increase & (F.col("gp_delta") > 0),
            "raise_and_monitor",
        )
        .when((band == bands.names[0]) & is_price_increase, "hold_for_traffic")
        .when(F.least("gp_delta", "promo_gp") < 0, "margin_erosion")
        .when(F.col("traffic_lift") > 0, "traffic_first")
        .when(F.col("efficiency") >= DELIST_EFFICIENCY_THRESHOLD, "delist")
        .otherwise("pilot_first")
    )
    is_cautious = F.col("decision").isin(
        "hold_for_traffic", "margin_erosion", "pilot_first"
    )
    return evaluated.withColumn("decision", decision).withColumn(
        "cautious", is_cautious
    )


def _compute_outcomes(scenarios: DataFrame, bands: PriceBands) -> DataFrame:
    return add_recommendation(
        apply_promotion(apply_delisting(apply_price_move(scenarios))), bands
    )


def evaluate_valid_scenarios(validated: DataFrame, bands: PriceBands) -> DataFrame:
    """Return the valid scenarios with their ``OUTCOME_COLUMNS``."""
    return _compute_outcomes(validated.filter("is_valid"), bands)


def evaluate_all_scenarios(validated: DataFrame, bands: PriceBands) -> DataFrame:
    """Return every scenario with its ``OUTCOME_COLUMNS``, which are null for invalid scenarios."""
    evaluated = _compute_outcomes(validated, bands)
    return evaluated.withColumns(
        {name: F.when(F.col("is_valid"), F.col(name)) for name in OUTCOME_COLUMNS}
    )

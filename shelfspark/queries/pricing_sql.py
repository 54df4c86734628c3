"""DuckDB SQL equivalents of the ``pricing`` queries under the default policy."""

from shelfspark.queries.assortment_sql import DELIST_IMPACT, EXACT_GMV, FLAGGED_SKUS
from shelfspark.queries.inputs_sql import (
    FULL_FACT,
    MAIN_FACT,
    MARGIN,
    POLICY_FACT,
    round_half_even_sql,
)
from shelfspark.queries.promotions_sql import PROMO_REVIEW
from shelfspark.queries.structure_sql import matrix

# Price changes and margins are in percent and elasticities in tenths, so all arithmetic uses integers.
PRICING_SCENARIOS = f"""
WITH bands AS (
    SELECT price_band, coalesce(sum(cents), 0) AS cents, (100 * {MARGIN})::INT AS m
        FROM ({MAIN_FACT}) GROUP BY price_band),
grid AS (
    SELECT price_band, printf('%+d%%', d) AS price_move, e / 10 AS elasticity, cents / 100 AS base_gmv,
        {round_half_even_sql("cents * m", "10000", 2)} AS base_gp,
        CASE WHEN cents <> 0 THEN {round_half_even_sql("(100 + d) * (1000 + e * d) - 100000", "1000", 1)} END AS gmv_chg_pct,
        CASE WHEN cents <> 0 THEN {round_half_even_sql("(m + d) * (1000 + e * d) - 1000 * m", "10 * m", 1)} END AS gp_chg_pct
    FROM (SELECT *, unnest([-8, -12, -16]) AS e FROM (SELECT *, unnest([-5, 0, 5]) AS d FROM bands)))
SELECT *, CASE WHEN count(*) FILTER (price_move = '+5%' AND gp_chg_pct > 0) OVER (PARTITION BY price_band) = 3
    THEN 'room_to_raise' ELSE 'price_sensitive' END AS verdict
FROM grid"""

_PIVOT_COLUMNS = ", ".join(
    f"max(gp_chg_pct) FILTER (price_move = '{price_move}' AND elasticity = {elasticity}) AS {direction}_{suffix}"
    for direction, price_move in {"down": "-5%", "flat": "+0%", "up": "+5%"}.items()
    for suffix, elasticity in {"e08": -0.8, "e12": -1.2, "e16": -1.6}.items()
)
PRICING_PIVOT = f"SELECT price_band, verdict, {_PIVOT_COLUMNS} FROM ({PRICING_SCENARIOS}) GROUP BY ALL"

PRICING_POLICY = f"""
SELECT DISTINCT price_band, band_verdict, verdict,
    CASE WHEN price_band = 'low' THEN 'hold_for_traffic'
        WHEN band_verdict = 'undersupplied' AND verdict = 'room_to_raise' THEN 'raise' ELSE 'hold' END AS policy
FROM ({PRICING_SCENARIOS}) JOIN ({matrix(MAIN_FACT)}) USING (price_band)"""

MARGIN_WATERFALL = f"""
WITH bands AS (
    SELECT price_band, policy, {MARGIN} AS m, CASE WHEN policy = 'raise' THEN 0.05 ELSE 0.00 END AS d,
        coalesce(sum({EXACT_GMV}), 0) AS whole, coalesce(sum({EXACT_GMV}) FILTER (reason IS NOT NULL), 0) AS gone
    FROM ({FLAGGED_SKUS}) JOIN ({PRICING_POLICY}) USING (price_band) GROUP BY price_band, policy),
steps AS (
    SELECT price_band, e::DOUBLE AS elasticity, policy, whole * m AS base_gp, -gone * m AS delist_effect,
        (whole - gone) * d AS price_effect, (whole - gone) * (m + d) * e * d AS volume_effect
    FROM (SELECT *, unnest([-0.8, -1.2, -1.6]) AS e FROM bands))
SELECT price_band, elasticity, policy, COLUMNS('_gp|_effect')::DOUBLE,
    (base_gp + delist_effect + price_effect + volume_effect)::DOUBLE AS plan_gp
FROM steps"""

GROSS_PROFIT_ROLLUP = f"""
SELECT (3 - grouping(c) - grouping(b) - grouping(m))::INT AS depth, coalesce(c, 'ALL') AS cat,
    coalesce(b, 'ALL') AS price_band, coalesce(m, 'ALL') AS sale_month, count(*) AS items,
    count(DISTINCT order_id) AS orders, coalesce(sum(price), 0)::DOUBLE AS gmv, coalesce(sum(profit), 0)::DOUBLE AS gp
FROM (SELECT cat AS c, price_band AS b, strftime(ts, '%Y-%m') AS m, order_id, price, price * {MARGIN} AS profit
    FROM ({FULL_FACT}))
GROUP BY ROLLUP (c, b, m) HAVING count(*) > 0"""

TRAILING_PRICE_DISCOUNTS = f"""
SELECT order_id, order_item_id, product_id, ts, price, n AS history_items, past / n / 100 AS reference_price,
    {round_half_even_sql("greatest(past - cents * n, 0)", "100 * n", 2)} AS discount
FROM (SELECT *, count(*) OVER history AS n, sum(cents) OVER history AS past
    FROM ({POLICY_FACT}) WHERE price IS NOT NULL
    WINDOW history AS (PARTITION BY product_id ORDER BY ts
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))"""


def _validate_scenarios_sql(scenarios_sql: str) -> str:
    """Return SQL that applies defaults to the scenarios and validates them, using ``gmv`` as the base GMV."""
    input_exprs = {
        "base_gmv": "gmv",
        "margin_rate": f"coalesce(margin_rate, {MARGIN})",
        "price_move": "coalesce(price_move, 0)",
        "elasticity": "coalesce(elasticity, -1.2)",
        "delist_share": "coalesce(delist_share, 0.156)",
        "affected_gmv_share": "coalesce(affected_gmv_share, 0.096)",
        "traffic_lift": "coalesce(traffic_lift, 0)",
        "promo_discount": "coalesce(promo_discount, 0)",
    }
    finite_cols = ", ".join(
        f"CASE WHEN isfinite({expr}) THEN {expr} END AS {name}"
        for name, expr in input_exprs.items()
    )
    return f"""
    SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors FROM (
        SELECT *, concat_ws(';',
            CASE WHEN {MARGIN} IS NULL THEN 'price_band' END,
            CASE WHEN list_count([{", ".join(input_exprs)}]) < 8 THEN 'not_finite' END,
            CASE WHEN base_gmv <= 0 THEN 'base_gmv' END,
            CASE WHEN margin_rate <= 0 OR margin_rate >= 0.9 THEN 'margin_rate' END,
            CASE WHEN affected_gmv_share < 0 OR affected_gmv_share > 1 THEN 'affected_gmv_share' END,
            CASE WHEN delist_share < 0 OR delist_share > 0.5 THEN 'delist_share' END,
            CASE WHEN promo_discount < 0 OR promo_discount > 0.5 THEN 'promo_discount' END) AS errors
        FROM (SELECT * EXCLUDE (gmv) REPLACE ({finite_cols}) FROM ({scenarios_sql})))"""


def _evaluate_scenarios_sql(validated_sql: str, id_cols: str) -> str:
    """Return SQL that selects ``id_cols`` followed by the outcomes of each valid scenario."""
    return f"""
    WITH inputs AS (
        SELECT *, base_gmv AS g, margin_rate AS m, price_move AS d, affected_gmv_share AS a,
            greatest(0, 1 + elasticity * price_move) AS q, (1 + price_move) * (1 - promo_discount) AS p
        FROM ({validated_sql}) WHERE is_valid),
    outcomes AS (
        SELECT {id_cols}, d, traffic_lift AS t, q AS volume_factor, g * (1 + d) * q AS scenario_gmv, g * m AS base_gp,
            g * q * (m + d) AS scenario_gp, round(100 * (q - 1), 9) AS volume_delta,
            round(100 * (scenario_gmv / g - 1), 9) AS gmv_delta,
                round(100 * (scenario_gp / base_gp - 1), 9) AS gp_delta,
            scenario_gmv * (1 - a) AS retained_gmv,
                CASE WHEN a = 0 THEN 0 ELSE round(delist_share / a, 9) END AS efficiency,
            g * q * (1 - a) * (1 + traffic_lift) * p AS promo_gmv,
            round(g * q * (1 - a) * (1 + traffic_lift) * (p - 1 + m), 9) AS promo_gp
        FROM inputs)
    SELECT * EXCLUDE (d, t),
        CASE WHEN price_band = 'high' AND d > 0 AND gp_delta > 0 THEN 'raise_and_monitor'
            WHEN price_band = 'low' AND d > 0 THEN 'hold_for_traffic'
            WHEN gp_delta < 0 OR promo_gp < 0 THEN 'margin_erosion'
            WHEN t > 0 THEN 'traffic_first'
            WHEN efficiency >= 1.4 THEN 'delist' ELSE 'pilot_first' END AS decision,
        decision IN ('hold_for_traffic', 'margin_erosion', 'pilot_first') AS cautious
    FROM outcomes"""


WHATIF_VALIDATION = _validate_scenarios_sql(
    f"""SELECT s.* EXCLUDE (scenario_name), coalesce(base_gmv, sold::DOUBLE) AS gmv FROM whatif_scenarios s
    LEFT JOIN (SELECT price_band, sum(price) AS sold FROM ({MAIN_FACT}) GROUP BY ALL) USING (price_band)"""
)

WHATIF_DECISIONS = _evaluate_scenarios_sql(WHATIF_VALIDATION, "scenario_id, price_band")

_SELLER_SCENARIOS = f"""
SELECT * FROM whatif_scenarios
JOIN (SELECT seller_id, price_band, coalesce(sum(price), 0)::DOUBLE AS gmv FROM ({MAIN_FACT}) GROUP BY ALL)
USING (price_band)"""
WHATIF_BY_SELLER = _evaluate_scenarios_sql(
    _validate_scenarios_sql(_SELLER_SCENARIOS),
    "seller_id, scenario_id, price_band, base_gmv",
)

_PRESET_SCENARIOS = f"""
SELECT *, NULL::DOUBLE AS base_gmv, NULL::DOUBLE AS margin_rate,
    (SELECT sku_share FROM ({DELIST_IMPACT}) WHERE reason = 'total') AS delist_share,
    (SELECT gmv_share FROM ({DELIST_IMPACT}) WHERE reason = 'total') AS affected_gmv_share,
    CASE WHEN scenario_name = 'promotion' THEN (SELECT sum(gmv) / nullif(sum(gmv_wk), 0) - 1 FROM ({PROMO_REVIEW}))
        END AS traffic_lift
FROM (VALUES ('premium', 'high', 5e-2, -12e-1, 0e0), ('traffic', 'low', 0, -1.6, 0),
    ('promotion', 'high', 0, -1.2, 0.02)) plays(scenario_name, price_band, price_move, elasticity, promo_discount)
LEFT JOIN (SELECT price_band, sum(price)::DOUBLE AS gmv FROM ({MAIN_FACT}) GROUP BY ALL) USING (price_band)"""
WHATIF_PRESETS = f"""
WITH plays AS MATERIALIZED (
    SELECT scenario_name, price_band, base_gmv, margin_rate, price_move, elasticity, delist_share, affected_gmv_share,
        traffic_lift, promo_discount, is_valid, errors
    FROM ({_validate_scenarios_sql(_PRESET_SCENARIOS)}))
SELECT * FROM plays
LEFT JOIN ({_evaluate_scenarios_sql("FROM plays", "scenario_name, price_band")}) USING (scenario_name, price_band)"""

"""DuckDB SQL equivalents of the ``promotions`` queries under the default policy."""

from shelfspark.queries.inputs_sql import (
    BAND_RANK,
    FULL_FACT,
    IN_BASELINE,
    IN_EVENT,
    MAIN_FACT,
    MARGIN,
    POLICY_FACT,
    round_half_even_sql,
)


def _product_window_totals_sql(fact_sql: str) -> str:
    return f"""
    SELECT cat, product_id, count(*) FILTER ({IN_EVENT}) AS event_items,
        count(cents) FILTER ({IN_EVENT}) AS n1, sum(cents) FILTER ({IN_EVENT}) AS s1,
        count(cents) FILTER ({IN_BASELINE}) AS n0, sum(cents) FILTER ({IN_BASELINE}) AS s0
    FROM ({fact_sql}) GROUP BY ALL HAVING n0 + n1 > 0"""


def _discounts_sql(fact_sql: str) -> str:
    return f"""
    SELECT cat, product_id, s0 / n0 / 100 AS baseline_price, s1 / n1 / 100 AS event_price, event_items,
        (s0 * n1 - s1 * n0) * event_items / (100 * n0 * n1) AS discount_cost
    FROM ({_product_window_totals_sql(fact_sql)}) WHERE s1 * n0 < s0 * n1"""


def review(fact_sql: str) -> str:
    """Return SQL for each category's promotion review."""

    def band_totals_sql(condition: str) -> str:
        return f"""
        SELECT cat, price_band, count(*) AS items, sum(cents) AS cents, count(DISTINCT order_id) AS orders
        FROM ({fact_sql}) WHERE {condition} GROUP BY ALL"""

    return f"""
    WITH lifts AS (
        SELECT cat, price_band, e.items, e.cents / 100 AS gmv, e.orders, b.items / 4 AS items_wk,
            b.cents / 400 AS gmv_wk, b.orders / 4 AS orders_wk, ({MARGIN})::DOUBLE AS assumed_margin_rate,
            {round_half_even_sql("100 * (4 * e.cents - b.cents)", "b.cents", 1)} AS gmv_lift_pct,
            {round_half_even_sql("4 * e.cents - b.cents", "400", 2)} AS incr_gmv
        FROM ({band_totals_sql(IN_EVENT)}) e LEFT JOIN ({band_totals_sql(IN_BASELINE)}) b USING (cat, price_band)),
    profits AS (
        SELECT *, {round_half_even_sql("round(100 * incr_gmv) * round(100 * assumed_margin_rate)", "10000", 2)} AS incr_gp
            FROM lifts)
    SELECT * EXCLUDE (spent), CASE WHEN spent IS NULL THEN 'inf'::DOUBLE
        ELSE round_even(round(100 * coalesce(sum(incr_gp) OVER (PARTITION BY cat), 0) / spent, 8), 0) / 100
        END AS promo_roi_total
    FROM profits
        LEFT JOIN (SELECT cat, sum(discount_cost) AS spent FROM ({_discounts_sql(fact_sql)}) GROUP BY cat) USING (cat)"""


PROMO_REVIEW = f"SELECT * EXCLUDE (cat) FROM ({review(MAIN_FACT)})"

PROMO_DISCOUNT_COST = f"SELECT * EXCLUDE (cat) FROM ({_discounts_sql(MAIN_FACT)})"

WEEKLY_PROMO_SCAN = f"""
WITH sold AS (SELECT cat, date_trunc('week', ts)::DATE AS monday, sum(cents) AS cents FROM ({FULL_FACT}) GROUP BY ALL),
calendar AS (
    SELECT cat, unnest((SELECT generate_series(min(monday) + 28, max(monday), INTERVAL 7 DAYS) FROM sold))::DATE
        AS week_start
    FROM (SELECT DISTINCT cat FROM sold)),
weeks AS (
    SELECT calendar.cat, week_start, coalesce(sum(cents) FILTER (monday = week_start), 0) AS this_week,
        coalesce(sum(cents) FILTER (monday < week_start), 0) AS earlier
    FROM calendar LEFT JOIN sold ON sold.cat = calendar.cat AND monday BETWEEN week_start - 28 AND week_start
    GROUP BY ALL)
SELECT cat, week_start, this_week / 100 AS gmv, earlier / 400 AS baseline_gmv,
    {round_half_even_sql("100 * (4 * this_week - earlier)", "earlier", 1)} AS lift_pct,
        coalesce(lift_pct >= 50, false) AS is_spike
FROM weeks"""

_EFFECTS_IN_CENTS = {
    "incr_gmv": "coalesce(s1, 0) - coalesce(s0, 0) / 4",
    "volume_effect": "CASE WHEN n0 * n1 > 0 THEN (n1 - n0 / 4) * s0 / n0 END",
    "price_effect": "CASE WHEN n0 * n1 > 0 THEN (s1 / n1 - s0 / n0) * n1 END",
    "new_effect": "CASE WHEN n0 = 0 THEN s1::DOUBLE END",
    "lost_effect": "CASE WHEN n1 = 0 THEN -s0 / 4 END",
}
_EFFECT_COLUMNS = ", ".join(
    f"round_even(round(coalesce(fsum({expr}), 0), 6), 0) / 100 AS {name}"
    for name, expr in _EFFECTS_IN_CENTS.items()
)
PROMO_LIFT_DECOMPOSITION = f"SELECT cat, {_EFFECT_COLUMNS} FROM ({_product_window_totals_sql(FULL_FACT)}) GROUP BY cat"

PROMO_NET_OF_BENCHMARKS = f"""
SELECT price_band, e / 100 AS gmv, b / 400 AS gmv_wk, other_e / 100 AS benchmark_gmv, other_b / 400 AS benchmark_gmv_wk,
    {round_half_even_sql("b * other_e", "100 * other_b", 2)} AS expected_gmv,
    {round_half_even_sql("e * other_b - b * other_e", "100 * other_b", 2)} AS net_gmv
FROM (SELECT price_band,
        coalesce(sum(cents) FILTER (cat = 'housewares' AND {IN_EVENT}), 0) AS e,
        coalesce(sum(cents) FILTER (cat = 'housewares' AND {IN_BASELINE}), 0) AS b,
        coalesce(sum(cents) FILTER (cat <> 'housewares' AND {IN_EVENT}), 0) AS other_e,
        coalesce(sum(cents) FILTER (cat <> 'housewares' AND {IN_BASELINE}), 0) AS other_b
    FROM ({POLICY_FACT}) GROUP BY price_band HAVING bool_or(cat = 'housewares' AND {IN_EVENT}))"""

PROMO_LIFT_INTERVAL = f"""
WITH order_values AS (
    SELECT cat, order_id, {IN_EVENT} AS in_event, sum(price)::DOUBLE AS worth FROM ({FULL_FACT})
    WHERE price > 0 AND ({IN_EVENT} OR {IN_BASELINE}) GROUP BY ALL),
sides AS (
    SELECT cat, in_event, count(*) AS n, sum(worth) AS gmv, sum(worth ^ 2) / sum(worth) ^ 2 AS spread
    FROM order_values GROUP BY ALL)
SELECT cat, e.n AS event_orders, b.n AS baseline_orders, 4 * e.gmv / b.gmv AS lift_ratio,
    lift_ratio / exp(1.959963984540054 * sqrt(e.spread + b.spread)) AS ratio_low,
    lift_ratio * exp(1.959963984540054 * sqrt(e.spread + b.spread)) AS ratio_high
FROM sides e JOIN sides b USING (cat) WHERE e.in_event AND NOT b.in_event"""

ENTRY_BAND_REPURCHASE = f"""
WITH bought AS (
    SELECT f.*, customer_unique_id AS shopper
    FROM ({FULL_FACT}) f JOIN order_headers USING (order_id) JOIN order_customers USING (customer_id)),
entries AS (
    SELECT shopper, ts AS entered, date_trunc('month', ts)::DATE AS cohort_month, price_band AS entry_band,
        {IN_EVENT} AS from_event
    FROM bought QUALIFY row_number() OVER (PARTITION BY shopper ORDER BY ts, order_id, {BAND_RANK}) = 1)
SELECT cohort_month, entry_band, from_event, count(DISTINCT entries.shopper) AS shoppers,
    count(DISTINCT later.shopper) AS returned, returned / shoppers AS return_rate,
    coalesce(sum(price), 0)::DOUBLE AS later_gmv
FROM entries LEFT JOIN bought later ON later.shopper = entries.shopper
    AND ts > entered AND ts <= entered + INTERVAL 90 DAYS
GROUP BY cohort_month, entry_band, from_event"""

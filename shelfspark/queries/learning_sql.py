"""DuckDB reference SQL for the ``learning`` queries that have exact results, with iterations unrolled into CTEs."""

from shelfspark.queries.inputs_sql import FULL_FACT, MAIN_FACT, MARGIN, price_band_sql

_ELASTICITIES = f"""
WITH months AS (
    SELECT cat, product_id, date_trunc('month', ts) AS sale_month, count(*) AS units, sum(cents) AS cents
    FROM ({FULL_FACT}) WHERE price > 0 GROUP BY ALL),
points AS (SELECT *, ln(cents / units) AS x, ln(units / sum(units) OVER (PARTITION BY sale_month)) AS y FROM months),
deviations AS (
    SELECT cat, product_id, x - avg(x) OVER p AS dx, y - avg(y) OVER p AS dy,
        {price_band_sql("(sum(cents) OVER p) / (100 * sum(units) OVER p)")} AS price_band
    FROM points WINDOW p AS (PARTITION BY product_id)
    QUALIFY min(cents / units) OVER p < max(cents / units) OVER p)
SELECT cat, price_band, count(*) AS products, sum(months)::BIGINT AS observations, round(max(slope), 9) AS elasticity,
    CASE WHEN products > 1 THEN round(sqrt(greatest(
        sum(squares) / (observations - products - 1) / sum(spread),
        sum(pull * pull) / pow(sum(spread), 2) * products / (products - 1))), 4) END AS standard_error
FROM (SELECT cat, price_band, slope, count(*) AS months, sum(dx * dx) AS spread,
        sum(pow(dy - slope * dx, 2)) AS squares, sum(dx * (dy - slope * dx)) AS pull
    FROM (SELECT *, sum(dx * dy) OVER b / sum(dx * dx) OVER b AS slope
        FROM deviations WINDOW b AS (PARTITION BY cat, price_band))
    GROUP BY cat, price_band, slope, product_id)
GROUP BY cat, price_band"""

PRICE_ELASTICITY_FIT = f"SELECT * EXCLUDE (standard_error) FROM ({_ELASTICITIES})"

PRICE_RISE_HEADROOM = f"""
SELECT * EXCLUDE (m, gain, verdict), CASE WHEN verdict <> 'inconclusive' THEN round(100 * gain, 1) END AS gp_chg_pct,
    verdict
FROM (SELECT *, ({MARGIN})::DOUBLE AS m, greatest(1 + 0.05 * elasticity, 0) * (m + 0.05) / m - 1 AS gain,
        elasticity - 2.262 * standard_error AS elasticity_low, elasticity + 2.262 * standard_error AS elasticity_high,
        (m / (m + 0.05) - 1) / 0.05 AS break_even_elasticity,
        CASE WHEN products < 10 OR elasticity_high >= 0 THEN 'inconclusive'
            WHEN elasticity_low > break_even_elasticity THEN 'room_to_raise'
            WHEN elasticity_high < break_even_elasticity THEN 'price_sensitive' ELSE 'inconclusive' END AS verdict
    FROM ({_ELASTICITIES}))"""

_KMEANS_ITERATION_CTES = "".join(f""", groups_{i + 1} AS MATERIALIZED (
    SELECT cat, price, units, first(centre ORDER BY round(abs(ln(price) - centre), 12), centre) AS label
    FROM groups_{i} JOIN (SELECT cat, sum(ln(price) * units) / sum(units) AS centre FROM groups_{i} GROUP BY cat, label)
    USING (cat) GROUP BY cat, price, units)""" for i in range(10))
NATURAL_PRICE_BANDS = f"""
WITH priced AS MATERIALIZED (SELECT * FROM ({FULL_FACT}) WHERE price > 0),
groups_0 AS (SELECT cat, price, price_band AS label, count(*) AS units FROM priced GROUP BY ALL){_KMEANS_ITERATION_CTES}
SELECT cat, row_number() OVER (PARTITION BY cat ORDER BY label)::INT AS band_no, min(price) AS min_price,
    max(price) AS max_price, count(*) AS items, count(DISTINCT product_id) AS skus, sum(price)::DOUBLE AS gmv
FROM priced JOIN groups_10 USING (cat, price) GROUP BY cat, label"""

_REFIT_ITERATION_CTES = "".join(
    f""", products_{i + 1} AS MATERIALIZED (
    SELECT product_id, count(*) AS n, sum(y - mu - effect) / (count(*) + 5) AS effect
    FROM seen JOIN sellers_{i} USING (seller_id) GROUP BY product_id),
sellers_{i + 1} AS MATERIALIZED (
    SELECT seller_id, count(*) AS n, sum(y - mu - effect) / (count(*) + 5) AS effect
    FROM seen JOIN products_{i + 1} USING (product_id) GROUP BY seller_id)"""
    for i in range(10)
)
PRODUCT_SELLER_REVIEW_EFFECTS = f"""
WITH seen AS MATERIALIZED (
    SELECT *, avg(y) OVER () AS mu
    FROM (SELECT DISTINCT order_id, product_id, seller_id, review_score AS y FROM ({MAIN_FACT})) WHERE y IS NOT NULL),
sellers_0 AS (SELECT DISTINCT seller_id, 0 AS effect FROM seen){_REFIT_ITERATION_CTES}
SELECT entity_kind, entity_id, n AS observations, (SELECT max(mu) FROM seen) + effect AS adjusted_review
FROM (SELECT 'product', * FROM products_10 UNION ALL SELECT 'seller', * FROM sellers_10)
    effects(entity_kind, entity_id)"""

"""DuckDB reference SQL for the ``delisting`` queries under the default policy."""

from shelfspark.queries.assortment_sql import (
    DELIST_LIST,
    EXACT_GMV,
    FLAGGED_SKUS,
    SKU_KEY,
    flagged,
)
from shelfspark.queries.inputs_sql import (
    FULL_FACT,
    MAIN_FACT,
    round_half_away_sql,
    sales,
)


def flagged_as_of_sql(as_of: str) -> str:
    """Return SQL for the main category's flagged SKUs, using only data from before ``as_of``."""
    return flagged(f"SELECT * FROM ({sales(as_of)}) WHERE cat = 'housewares'")


_WEIGHTINGS = {
    "standard": (0.35, 0.25, 0.25, 0.15),
    "equal": (0.25, 0.25, 0.25, 0.25),
    "sales_led": (0.5, 0.3, 0.1, 0.1),
    "service_led": (0.2, 0.1, 0.45, 0.25),
}
_POLICIES = " UNION ALL ".join(
    f"SELECT '{name}' AS weighting, {percent} AS delist_pct, * FROM ({flagged('FROM main_sales', weights, percent)})"
    for name, weights in _WEIGHTINGS.items()
    for percent in (5, 10, 15, 25)
)
DELIST_POLICY_SWEEP = f"""
WITH main_sales AS MATERIALIZED ({MAIN_FACT})
SELECT weighting, delist_pct, max(cutoff) AS cutoff, count(reason) AS delisted,
    coalesce(sum({EXACT_GMV}) FILTER (reason IS NOT NULL), 0)::DOUBLE AS delisted_gmv,
    count(reason) FILTER (listed IS NULL) AS added, count(listed) FILTER (reason IS NULL) AS spared
FROM (SELECT *, unnest([5, 10, 15, 25]) AS delist_pct FROM (SELECT unnest({list(_WEIGHTINGS)}) AS weighting))
LEFT JOIN ({_POLICIES}) USING (weighting, delist_pct)
LEFT JOIN (SELECT {SKU_KEY}, true AS listed FROM ({DELIST_LIST})) USING ({SKU_KEY})
GROUP BY weighting, delist_pct"""

DELIST_BACKTEST = f"""
WITH decided AS (SELECT *, coalesce(reason, 'kept') AS outcome FROM ({flagged_as_of_sql("2018-01-01")})),
later AS (
    SELECT outcome, count(DISTINCT ({SKU_KEY})) AS skus_selling, count(*) AS units, sum(price) AS sales,
        avg(review_score) AS review_after
    FROM ({MAIN_FACT}) JOIN decided USING ({SKU_KEY}) WHERE ts >= '2018-01-01' GROUP BY outcome)
SELECT earlier.*, coalesce(skus_selling, 0) AS skus_selling_after, coalesce(units, 0) AS items_after,
    coalesce(sales, 0)::DOUBLE AS gmv_after, review_after
FROM (SELECT outcome, count(*) AS skus, coalesce(sum({EXACT_GMV}), 0)::DOUBLE AS gmv_before
    FROM decided GROUP BY outcome) earlier
LEFT JOIN later USING (outcome)"""

DELIST_SUBSTITUTES = f"""
WITH range_skus AS ({FLAGGED_SKUS})
SELECT gone.product_id, gone.seller_id, gone.price_band, gone.avg_price, kept.product_id AS substitute_product_id,
    kept.seller_id AS substitute_seller_id, kept.avg_price AS substitute_price, kept.score AS substitute_score
FROM range_skus gone
LEFT JOIN range_skus kept ON kept.reason IS NULL AND kept.price_band = gone.price_band
    AND kept.product_id <> gone.product_id AND kept.avg_price - gone.avg_price IS NOT NULL
WHERE gone.reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gone.product_id, gone.seller_id, gone.price_band
    ORDER BY round(100 * abs(kept.avg_price - gone.avg_price)), kept.score DESC NULLS LAST,
        kept.product_id, kept.seller_id) = 1"""

POOR_REVIEW_CAUSES = f"""
WITH units AS (
    SELECT *, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM ({MAIN_FACT}) JOIN order_headers USING (order_id)
    SEMI JOIN (SELECT * FROM ({DELIST_LIST}) WHERE reason = 'poor_reviews') USING ({SKU_KEY}))
SELECT *, CASE WHEN on_time_review >= 3 THEN 'delivery' WHEN on_time_review < 3 THEN 'product'
    ELSE 'unknown' END AS cause
FROM (SELECT {SKU_KEY}, count(*) FILTER (late) AS late_items, count(*) FILTER (NOT late) AS on_time_items,
        {round_half_away_sql("avg(review_score) FILTER (late)", 2)} AS late_review,
        {round_half_away_sql("avg(review_score) FILTER (NOT late)", 2)} AS on_time_review
    FROM units GROUP BY {SKU_KEY})"""

DELIST_BASKET_EXPOSURE = f"""
WITH units AS (SELECT order_id, {SKU_KEY}, price, reason FROM ({FULL_FACT}) LEFT JOIN ({DELIST_LIST}) USING ({SKU_KEY})),
gone AS (
    SELECT order_id, {SKU_KEY}, reason, sum(price) AS own, count(*) OVER (PARTITION BY order_id) AS sharing
    FROM units WHERE reason IS NOT NULL GROUP BY order_id, {SKU_KEY}, reason),
staying AS (SELECT order_id, coalesce(sum(price), 0) AS rest FROM units WHERE reason IS NULL GROUP BY order_id)
SELECT {SKU_KEY}, reason, coalesce(sum(own), 0)::DOUBLE AS gmv, count(*) AS orders, count(rest) AS mixed_orders,
    coalesce(sum(rest), 0)::DOUBLE AS companion_gmv, coalesce(sum(rest::DOUBLE / sharing), 0) AS attributed_gmv
FROM gone LEFT JOIN staying USING (order_id) GROUP BY {SKU_KEY}, reason"""

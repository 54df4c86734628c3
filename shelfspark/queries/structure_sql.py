"""DuckDB SQL equivalents of the ``structure`` queries under the default policy."""

from shelfspark.queries.inputs_sql import (
    FULL_FACT,
    MAIN_FACT,
    POLICY_FACT,
    round_half_away_sql,
    round_half_even_sql,
)


def matrix(
    fact_sql: str, within: str = "cat", band: str = "price_band", extra: str = ""
) -> str:
    """Return SQL for the band matrix of ``fact_sql``, with shares partitioned by the ``within`` columns."""
    return f"""
    WITH totals AS (
        SELECT {within}, {band}, {extra} count(DISTINCT product_id) AS skus, count(*) AS items,
            sum(price)::DOUBLE AS gmv, {round_half_away_sql("avg(review_score)", 2)} AS avg_review, sum(cents) AS cents
        FROM ({fact_sql}) GROUP BY {within}, {band}),
    wholes AS (
        SELECT *, sum(skus) OVER (PARTITION BY {within}) AS all_skus,
            sum(cents) OVER (PARTITION BY {within}) AS all_cents
        FROM totals),
    shares AS (
        SELECT * EXCLUDE (cents, all_skus, all_cents), {round_half_even_sql("skus", "all_skus", 4)} AS sku_share,
            {round_half_even_sql("cents", "all_cents", 4)} AS gmv_share
        FROM wholes),
    gaps AS (
        SELECT *, CASE WHEN sku_share > 0 THEN {round_half_even_sql("gmv_share * 10000", "sku_share * 10000", 2)}
            WHEN gmv_share > 0 THEN 'inf'::DOUBLE WHEN gmv_share < 0 THEN '-inf'::DOUBLE END AS gap_ratio
        FROM shares)
    SELECT *, CASE WHEN gap_ratio > 1.25 THEN 'undersupplied' WHEN gap_ratio < 0.8 THEN 'oversupplied'
        ELSE 'balanced' END AS band_verdict
    FROM gaps"""


PRICE_BAND_MATRIX = matrix(POLICY_FACT)

BENCHMARK_BAND_GAP = f"""
WITH bands AS ({PRICE_BAND_MATRIX})
SELECT benchmark, grid.price_band,
    round(coalesce(main.sku_share, 0) - coalesce(other.sku_share, 0), 4) AS sku_share_gap,
    round(coalesce(main.gmv_share, 0) - coalesce(other.gmv_share, 0), 4) AS gmv_share_gap,
    (main.gmv / main.skus) / (nullif(other.gmv, 0) / other.skus) AS productivity_index
FROM (SELECT benchmark, unnest(['low', 'mid', 'mid_high', 'high']) AS price_band
      FROM (VALUES ('bed_bath_table'), ('furniture_decor')) names(benchmark)) grid
LEFT JOIN bands main ON main.cat = 'housewares' AND main.price_band = grid.price_band
LEFT JOIN bands other ON other.cat = benchmark AND other.price_band = grid.price_band"""

REGIONAL_BAND_MATRIX = matrix(
    f"""SELECT f.*, coalesce(customer_state, 'unknown') AS customer_state
    FROM ({MAIN_FACT}) f JOIN order_headers USING (order_id) LEFT JOIN order_customers USING (customer_id)""",
    within="customer_state",
)

QUANTILE_BAND_MATRIX = matrix(
    f"""SELECT *, 1 + (cents >= edges[1])::INT + (cents >= edges[2])::INT + (cents >= edges[3])::INT AS quartile
    FROM ({FULL_FACT})
    JOIN (SELECT cat, quantile_cont(cents::DOUBLE, [0.25, 0.5, 0.75]) AS edges FROM ({FULL_FACT}) GROUP BY cat)
    USING (cat) WHERE price IS NOT NULL""",
    band="quartile",
    extra="min(price) AS min_price, max(price) AS max_price,",
)

PRODUCT_ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS gmv_rank, sum(gmv) OVER best_first AS so_far,
        sum(gmv) OVER (PARTITION BY cat) AS whole
    FROM (SELECT cat, product_id, sum(price) AS gmv FROM ({FULL_FACT}) WHERE price > 0 GROUP BY ALL)
    WINDOW best_first AS (PARTITION BY cat ORDER BY gmv DESC, product_id))
SELECT cat, product_id, gmv::DOUBLE AS gmv, gmv_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (so_far - ranked.gmv) < 80 * whole THEN 'A'
        WHEN 100 * (so_far - ranked.gmv) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

SELLER_CONCENTRATION = f"""
WITH shares AS (
    SELECT *, sales::DOUBLE / sum(sales) OVER (PARTITION BY cat, price_band)::DOUBLE AS share,
        row_number() OVER (PARTITION BY cat, price_band ORDER BY sales DESC, seller_id) AS place
    FROM (SELECT cat, price_band, seller_id, sum(price) AS sales FROM ({FULL_FACT}) WHERE price > 0 GROUP BY ALL))
SELECT cat, price_band, count(*) AS sellers, sum(sales)::DOUBLE AS gmv, arg_min(seller_id, place) AS top_seller_id,
    max(share) AS top_share, sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS hhi
FROM shares GROUP BY ALL"""

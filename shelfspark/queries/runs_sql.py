"""DuckDB SQL equivalents of the ``runs`` queries under the default policy."""

from shelfspark.queries.assortment_sql import (
    DELIST_LIST,
    EXACT_GMV,
    SELLER_SHORTLIST,
    SKU_SCORECARD,
    flagged,
    shortlist,
)
from shelfspark.queries.inputs_sql import (
    FULL_FACT,
    IN_EVENT,
    MAIN_FACT,
    POLICY_CATEGORIES,
    POLICY_FACT,
)
from shelfspark.queries.pricing_sql import PRICING_SCENARIOS
from shelfspark.queries.promotions_sql import PROMO_REVIEW, review
from shelfspark.queries.structure_sql import PRICE_BAND_MATRIX, matrix

PRICING_BASELINES = (
    f"SELECT DISTINCT price_band, base_gmv AS gmv FROM ({PRICING_SCENARIOS})"
)

_FULL_GMV = f"(SELECT coalesce(sum(price), 0) FROM ({MAIN_FACT}))"
_PROMO_GMV = f"(SELECT coalesce(sum(price), 0) FROM ({MAIN_FACT}) WHERE {IN_EVENT})"


def total_gmv_sql(source_sql: str) -> str:
    """Return a scalar subquery for the exact sum of the ``gmv`` column of ``source_sql``."""
    return f"(SELECT coalesce(sum({EXACT_GMV}), 0) FROM ({source_sql}))"


GMV_RECONCILIATION = f"""
SELECT check_name, control::DOUBLE AS control_gmv, found::DOUBLE AS output_gmv, 0.01::DOUBLE AS allowed_difference,
    abs(control - found) <= 0.01 AS passed
FROM (SELECT 'band_matrix' AS check_name, {_FULL_GMV} AS control, {total_gmv_sql(matrix(MAIN_FACT))} AS found
    UNION ALL SELECT 'scorecard', {_FULL_GMV}, {total_gmv_sql(SKU_SCORECARD)}
    UNION ALL SELECT 'pricing_baseline', {_FULL_GMV}, {total_gmv_sql(PRICING_BASELINES)}
    UNION ALL SELECT 'promo_window', {_PROMO_GMV}, {total_gmv_sql(PROMO_REVIEW)})"""

RUN_MANIFEST = f"""
SELECT 'category-run-v1' AS manifest_version, 'category-decision-v2' AS policy_version, 'housewares' AS main_category,
    'bed_bath_table;furniture_decor' AS benchmark_categories, count(DISTINCT order_id) AS scope_orders,
    count(*) AS fact_rows,
    (SELECT count(*) FROM ({PRICE_BAND_MATRIX})) AS matrix_rows,
    (SELECT count(*) FROM ({SKU_SCORECARD})) AS scorecard_rows,
    (SELECT count(*) FROM ({DELIST_LIST})) AS delist_rows,
    (SELECT count(*) FROM ({SELLER_SHORTLIST})) AS shortlist_rows,
    (SELECT count(*) FROM ({PRICING_SCENARIOS})) AS scenario_rows,
    (SELECT count(*) FROM ({PROMO_REVIEW})) AS promo_rows,
    {_FULL_GMV}::DOUBLE AS full_gmv, {_PROMO_GMV}::DOUBLE AS promo_gmv, true AS reconciled
FROM ({POLICY_FACT})"""

DASHBOARD_KPIS = f"""
SELECT {_FULL_GMV}::DOUBLE AS gmv, (SELECT count(DISTINCT (product_id, price_band)) FROM ({MAIN_FACT})) AS skus,
    (SELECT count(*) FROM ({DELIST_LIST})) AS delisted, max(promo_roi_total) AS promo_roi,
    100 * (coalesce(sum(promo.gmv), 0) / nullif(round(sum(gmv_wk), 4), 0) - 1) AS promo_lift_pct
FROM ({PROMO_REVIEW}) promo"""

ALL_CATEGORY_DECISIONS = f"""
WITH all_sales AS MATERIALIZED ({FULL_FACT})
SELECT cat, gmv, promo_gmv, true AS reconciled, undersupplied_bands, scorecard_rows, delisted,
    coalesce(shortlisted, 0) AS shortlisted, cutoff, promo_roi
FROM (SELECT cat, coalesce(sum(price), 0)::DOUBLE AS gmv,
    coalesce(sum(price) FILTER ({IN_EVENT}), 0)::DOUBLE AS promo_gmv
    FROM all_sales GROUP BY cat)
JOIN (SELECT cat, count(*) FILTER (band_verdict = 'undersupplied') AS undersupplied_bands
    FROM ({matrix("FROM all_sales")}) GROUP BY cat) USING (cat)
JOIN (SELECT cat, count(*) AS scorecard_rows, count(reason) AS delisted, max(cutoff) AS cutoff
    FROM ({flagged("FROM all_sales")}) GROUP BY cat) USING (cat)
LEFT JOIN (SELECT cat, count(*) AS shortlisted FROM ({shortlist("FROM all_sales")}) GROUP BY cat) USING (cat)
LEFT JOIN (SELECT cat, max(promo_roi_total) AS promo_roi FROM ({review("FROM all_sales")}) GROUP BY cat) USING (cat)"""

_OUTPUT_ROWS = {
    "price_band_matrix": matrix("FROM policy_sales"),
    "sku_scorecard": "FROM judged",
    "delist_list": "FROM judged WHERE reason IS NOT NULL",
    "seller_shortlist": shortlist("FROM policy_sales"),
    "pricing_scenarios": """SELECT cat, CASE WHEN scenario = 0 THEN sum(price)::DOUBLE END AS gmv
        FROM policy_sales, range(9) grid(scenario) GROUP BY cat, price_band, scenario""",
    "promo_review": review("FROM policy_sales"),
}
_OUTPUT_SUMMARIES = " UNION ALL ".join(
    f"""SELECT main_category, '{name}' AS output_name, count(cat) AS row_count,
        coalesce(sum({EXACT_GMV}), 0)::DOUBLE AS gmv
    FROM (SELECT unnest(list_value{POLICY_CATEGORIES}) AS main_category)
    LEFT JOIN ({output_sql}) ON cat = main_category GROUP BY main_category"""
    for name, output_sql in _OUTPUT_ROWS.items()
)
STORED_FACT_DECISIONS = f"""
WITH policy_sales AS MATERIALIZED ({POLICY_FACT}), judged AS MATERIALIZED ({flagged("FROM policy_sales")})
{_OUTPUT_SUMMARIES}"""

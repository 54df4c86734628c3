"""DuckDB reference SQL for the ``assortment`` queries under the default policy."""

from shelfspark.queries.inputs_sql import (
    BAND_RANK,
    FULL_FACT,
    MAIN_FACT,
    round_half_away_sql,
    round_half_even_sql,
)
from shelfspark.queries.structure_sql import matrix

SKU_KEY = "product_id, seller_id, price_band"
METRIC_COLUMNS = (
    "items, gmv, avg_price, avg_review, freight_ratio, months_active, velocity"
)
EXACT_GMV = "gmv::DECIMAL(28, 2)"


def metrics(fact_sql: str) -> str:
    """Build SQL that aggregates the rows of ``fact_sql`` into SKU metrics."""
    months_active = "(date_diff('month', date_trunc('month', min(ts)), date_trunc('month', max(ts))) + 1)"
    return f"""
    SELECT cat, {SKU_KEY}, count(*) AS items, sum(price)::DOUBLE AS gmv,
        round(sum(cents)::DOUBLE / count(cents)) / 100 AS avg_price,
        {round_half_away_sql("avg(review_score)", 2)} AS avg_review,
        {round_half_away_sql("avg(freight_value::DOUBLE / nullif(price, 0)::DOUBLE)", 3)} AS freight_ratio,
        {months_active} AS months_active, {round_half_even_sql("count(*)", months_active, 3)} AS velocity
    FROM ({fact_sql}) GROUP BY cat, {SKU_KEY}"""


def components(fact_sql: str) -> str:
    """Build SQL for each SKU's normalised score components."""

    def min_max_scale(column: str) -> str:
        return f"({column} - min({column}) OVER c) / (max({column}) OVER c - min({column}) OVER c + 1e-9)"

    return f"""
    SELECT *, {min_max_scale("gmv")} AS gmv_norm, {min_max_scale("velocity")} AS velocity_norm,
        {min_max_scale("review_filled")} AS review_norm, 1 - {min_max_scale("freight_filled")} AS freight_norm
    FROM (SELECT *, coalesce(avg_review, median(avg_review) OVER (PARTITION BY cat)) AS review_filled,
            coalesce(freight_ratio, median(freight_ratio) OVER (PARTITION BY cat)) AS freight_filled,
            avg_review IS NULL OR freight_ratio IS NULL AS imputed
        FROM ({metrics(fact_sql)}))
    WINDOW c AS (PARTITION BY cat)"""


def flagged(
    fact_sql: str,
    weights: tuple[float, ...] = (0.35, 0.25, 0.25, 0.15),
    percentile: int = 15,
) -> str:
    """Build SQL for the scorecard, with each category's score ``cutoff`` and each SKU's delist ``reason``."""
    norm_columns = ["gmv_norm", "velocity_norm", "review_norm", "freight_norm"]
    score_expr = " + ".join(
        f"{weight} * {column}" for weight, column in zip(weights, norm_columns)
    )
    return f"""
    WITH scored AS (SELECT cat, {SKU_KEY}, {METRIC_COLUMNS}, round(({score_expr}) * 10000)::BIGINT AS ticks FROM ({components(fact_sql)})),
    sorted AS (
        SELECT cat, list(ticks ORDER BY ticks) AS scores, {percentile} * (count(*) - 1) AS place
        FROM scored WHERE ticks IS NOT NULL GROUP BY cat),
    cutoffs AS (
        SELECT cat, (100 - place % 100) * scores[place // 100 + 1]
            + place % 100 * coalesce(scores[place // 100 + 2], 0) AS millionths
        FROM sorted)
    SELECT cat, {SKU_KEY}, {METRIC_COLUMNS}, ticks / 10000 AS score, millionths / 1000000 AS cutoff,
        CASE WHEN avg_review < 3 AND items >= 3 THEN 'poor_reviews'
            WHEN ticks * 100 <= millionths THEN 'low_score' END AS reason
    FROM scored LEFT JOIN cutoffs USING (cat)"""


def opportunities(fact_sql: str) -> str:
    """Build SQL for the highly rated SKUs in undersupplied bands."""
    return f"""
    SELECT * EXCLUDE (cutoff, reason) FROM ({flagged(fact_sql)})
    SEMI JOIN (SELECT * FROM ({matrix(fact_sql)}) WHERE band_verdict = 'undersupplied') USING (cat, price_band)
    WHERE avg_review >= 4.5"""


def shortlist(fact_sql: str) -> str:
    """Build SQL for each category's seller shortlist."""
    return f"""
    SELECT * FROM (
        SELECT cat, seller_id, count(*) AS skus, coalesce(sum({EXACT_GMV}), 0)::DOUBLE AS gmv,
            {round_half_even_sql("sum(round(avg_review * 100))", "count(*) * 100", 2)} AS avg_review,
            first(price_band ORDER BY score DESC NULLS LAST, product_id, {BAND_RANK}) AS band,
            'expand_range' AS action
        FROM ({opportunities(fact_sql)}) GROUP BY cat, seller_id)
    QUALIFY row_number() OVER (PARTITION BY cat ORDER BY gmv DESC, seller_id) <= 15"""


FLAGGED_SKUS = f"SELECT * EXCLUDE (cat, cutoff) FROM ({flagged(MAIN_FACT)})"

SKU_SCORECARD = f"SELECT * EXCLUDE (reason) FROM ({FLAGGED_SKUS})"

SKU_SCORE_COMPONENTS = (
    f"SELECT * EXCLUDE (cat, {METRIC_COLUMNS}) FROM ({components(MAIN_FACT)})"
)

DELIST_LIST = f"SELECT * FROM ({FLAGGED_SKUS}) WHERE reason IS NOT NULL"

DELIST_IMPACT = f"""
WITH range_skus AS ({FLAGGED_SKUS}),
removed AS (
    SELECT label AS reason, count(product_id) AS skus, coalesce(sum({EXACT_GMV}), 0)::DOUBLE AS gmv
    FROM (VALUES ('poor_reviews'), ('low_score'), ('total')) labels(label)
    LEFT JOIN range_skus ON range_skus.reason = label OR (label = 'total' AND range_skus.reason IS NOT NULL)
    GROUP BY label)
SELECT *, skus / (SELECT nullif(count(*), 0) FROM range_skus) AS sku_share,
    gmv / (SELECT nullif(sum({EXACT_GMV}), 0)::DOUBLE FROM range_skus) AS gmv_share
FROM removed"""

SELLER_SHORTLIST = f"SELECT * EXCLUDE (cat) FROM ({shortlist(MAIN_FACT)})"

OPPORTUNITY_SKUS = f"""
SELECT * EXCLUDE (cat), seller_id IN (SELECT seller_id FROM ({SELLER_SHORTLIST})) AS shortlisted
FROM ({opportunities(MAIN_FACT)})"""

SELLER_DELIST_EXPOSURE = f"""
SELECT *, delisted_gmv / nullif(gmv, 0) AS gmv_at_risk, skus = delisted_skus AS loses_all,
    seller_id IN (SELECT seller_id FROM ({SELLER_SHORTLIST})) AS shortlisted
FROM (SELECT seller_id, count(*) AS skus, coalesce(sum({EXACT_GMV}), 0)::DOUBLE AS gmv, count(reason) AS delisted_skus,
        coalesce(sum({EXACT_GMV}) FILTER (reason IS NOT NULL), 0)::DOUBLE AS delisted_gmv
    FROM ({FLAGGED_SKUS}) GROUP BY seller_id)"""

SELLER_FULFILMENT_SCORECARD = f"""
SELECT seller_id, count(*) AS shipments, count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS failed,
    count(*) FILTER (arrived) AS delivered,
    avg((order_delivered_carrier_date > deadline)::INT) FILTER (arrived) AS late_handover_rate,
    avg((order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INT) FILTER (arrived)
        AS late_delivery_rate,
    avg(review) FILTER (arrived) AS avg_review, seller_id IN (SELECT seller_id FROM ({SELLER_SHORTLIST})) AS shortlisted
FROM (SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY ALL)
JOIN (SELECT *, order_status = 'delivered' AS arrived FROM order_headers) USING (order_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS review FROM order_reviews GROUP BY ALL) USING (order_id)
GROUP BY seller_id"""

DECISION_PREVIEW = f"""
SELECT 'delist' AS list_name,
    row_number() OVER (ORDER BY score DESC NULLS LAST, product_id, seller_id, {BAND_RANK})::INT AS list_rank,
    {SKU_KEY}, items, NULL::BIGINT AS skus, gmv, avg_review, score, reason AS note
FROM ({DELIST_LIST}) QUALIFY list_rank <= 10
UNION ALL
SELECT 'sellers', row_number() OVER (ORDER BY gmv DESC, seller_id)::INT AS list_rank,
    NULL, seller_id, band, NULL, skus, gmv, avg_review, NULL, action
FROM ({SELLER_SHORTLIST}) QUALIFY list_rank <= 8"""

ALL_CATEGORY_SCORECARD = f"""
SELECT cat, {SKU_KEY}, items, gmv, score,
    CASE WHEN score IS NOT NULL THEN rank() OVER (PARTITION BY cat ORDER BY score DESC NULLS LAST) END AS score_rank,
    reason
FROM ({flagged(FULL_FACT)})"""

"""DuckDB reference SQL for the ``intake`` queries under the default policy."""

from shelfspark.queries.inputs_sql import POLICY_CATEGORIES, POLICY_FACT
from shelfspark.queries.ledger_sql import blank

FACT_ITEMS = f"SELECT * EXCLUDE (cents) FROM ({POLICY_FACT})"

FACT_SCOPE_FUNNEL = f"""
WITH staged AS (
    SELECT i.order_id, price, CASE
        WHEN h.order_id IS NULL THEN 'unknown_order'
        WHEN order_status <> 'delivered' THEN 'not_delivered'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN p.product_category_name IS NULL THEN 'no_category'
        WHEN t.product_category_name IS NULL THEN 'untranslated'
        WHEN product_category_name_english NOT IN {POLICY_CATEGORIES} THEN 'other_category'
        ELSE 'in_scope' END AS stage
    FROM order_items i
    LEFT JOIN order_headers h ON h.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name)
SELECT stage, count(order_id) AS item_rows, coalesce(sum(price), 0)::DOUBLE AS gmv,
    count(order_id) / (SELECT nullif(count(*), 0) FROM order_items) AS row_share
FROM (SELECT unnest(['unknown_order', 'not_delivered', 'unknown_product', 'no_category', 'untranslated',
    'other_category', 'in_scope']) AS stage)
LEFT JOIN staged USING (stage)
GROUP BY stage"""

_DUPLICATE_CHECKS = {
    "item_repeated": ("order_items", "(order_id, order_item_id)"),
    "review_repeated_id": ("order_reviews", "review_id"),
}
_VIOLATION_CHECKS = {
    "item_unknown_order": (
        "order_items",
        "order_id NOT IN (SELECT order_id FROM order_headers)",
    ),
    "item_unknown_product": (
        "order_items",
        "product_id NOT IN (SELECT product_id FROM products)",
    ),
    "review_unknown_order": (
        "order_reviews",
        "order_id NOT IN (SELECT order_id FROM order_headers)",
    ),
    "review_bad_score": (
        "order_reviews",
        "coalesce(review_score, 0) NOT IN (1, 2, 3, 4, 5)",
    ),
    "order_without_items": (
        "order_headers",
        "order_id NOT IN (SELECT order_id FROM order_items)",
    ),
    "order_unknown_customer": (
        "order_headers",
        "customer_id NOT IN (SELECT customer_id FROM order_customers)",
    ),
    "order_missing_delivery": (
        "order_headers",
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
    ),
    "product_blank_category": ("products", blank("product_category_name")),
    "product_untranslated": (
        "products",
        f"""NOT {blank("product_category_name")}
        AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)""",
    ),
}
_CHECKS = [
    *[
        f"SELECT '{name}', count(*), count(*) - count(DISTINCT {key}) FROM {table}"
        for name, (table, key) in _DUPLICATE_CHECKS.items()
    ],
    *[
        f"SELECT '{name}', count(*), count(*) FILTER ({predicate}) FROM {table}"
        for name, (table, predicate) in _VIOLATION_CHECKS.items()
    ],
]
TRANSACTION_INTEGRITY_AUDIT = f"""
SELECT *, violations = 0 AS passed FROM ({" UNION ALL ".join(_CHECKS)}) checks(check_name, rows_checked, violations)"""

ORDER_ITEMS_QUARANTINE = """
WITH lines AS (
    SELECT order_id, order_item_id, copies, concat_ws(';',
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END,
        CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
        CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN coalesce(freight_value, -1) < 0 THEN 'bad_freight' END) AS reasons
    FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL))
SELECT *, CASE WHEN reasons = 'repeated' THEN copies - 1 ELSE copies END AS quarantined
FROM lines WHERE reasons <> ''"""

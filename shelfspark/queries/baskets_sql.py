"""Brute-force DuckDB reference SQL for the ``baskets`` queries."""

from shelfspark.queries.inputs_sql import FULL_FACT


def components(edges_sql: str) -> str:
    """Return SQL for the connected components (``node, cluster_id``) of an edge query with columns ``a`` and ``b``."""
    return f"""
    WITH RECURSIVE arcs AS (SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM ({edges_sql})),
    reach(node, other) AS (SELECT a, a FROM arcs UNION SELECT node, b FROM reach JOIN arcs ON other = a)
    SELECT node, min(other) AS cluster_id FROM reach GROUP BY node"""


BASKET_PRODUCT_PAIRS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
        FROM (SELECT DISTINCT order_id, product_id FROM ({FULL_FACT})))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2"""

_STRONG_PAIRS = f"""
SELECT product_a AS a, product_b AS b FROM ({BASKET_PRODUCT_PAIRS})
WHERE 10 * pair_orders >= orders_a AND 10 * pair_orders >= orders_b"""
COPURCHASE_CLUSTERS = f"""
SELECT product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    coalesce(sum(gmv) OVER (PARTITION BY cluster_id), 0)::DOUBLE AS cluster_gmv
FROM ({components(_STRONG_PAIRS)})
JOIN (SELECT product_id, sum(price) AS gmv FROM ({FULL_FACT}) GROUP BY ALL) ON node = product_id"""

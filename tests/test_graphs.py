"""Tests for product pairs, connected components and PageRank against brute-force reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from shelfspark.operators.baskets import find_product_pairs
from shelfspark.operators.graph import connected_components, weighted_page_rank
from shelfspark.queries.baskets import anchor_product_rank
from shelfspark.queries.baskets_sql import BASKET_PRODUCT_PAIRS
from tests.builders import create_df, rows, settings
from tests.comparison import run_sql

PURCHASES_SCHEMA = "order_id string, product_id string"


@pytest.mark.parametrize(("products", "block_size"), [(40, 4), (150, 2)])
def test_pair_counts_are_exact_when_baskets_are_split_into_blocks(
    spark, products, block_size
):
    rng = random.Random(3)
    baskets = [
        {f"p{rng.randrange(products)}" for _ in range(rng.choice([1, 2, 3, 3, 30]))}
        for _ in range(40)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    purchases_df = create_df(
        spark,
        PURCHASES_SCHEMA,
        [(str(n), product) for n, basket in enumerate(baskets) for product in basket]
        * 2,
    )
    actual = rows(
        find_product_pairs(purchases_df, block_size),
        "product_a",
        "product_b",
        "pair_orders",
    )
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_bulk_order_is_counted_without_pair_explosion(spark):
    products_df = spark.range(100_000).selectExpr("string(id) AS product_id")
    purchases_df = (
        products_df.selectExpr("'bulk' AS order_id", "product_id")
        .union(products_df.selectExpr("product_id AS order_id", "product_id"))
        .union(create_df(spark, PURCHASES_SCHEMA, [("7", "8")]))
    )
    assert rows(find_product_pairs(purchases_df)) == [
        ("7", "8", 2, 2, 3, pytest.approx(100_001 / 3))
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    shuffled_chain = [f"c{n}" for n in random.Random(1).sample(range(300), 300)]
    sorted_chain = [f"o{n:03}" for n in range(100)]
    star_edges = [(f"s{n}", "sz") for n in range(200)]
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *star_edges,
        *star_edges,
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    component_by_prefix = {"c": "c0", "o": "o000", "s": "s0", "x": "x", "y": "x"}
    nodes = {node for edge in edges for node in edge} - {"alone"}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = rows(
            connected_components(create_df(spark, "a string, b string", edges))
        )
    assert actual == sorted((node, component_by_prefix[node[0]]) for node in nodes)


def reference_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.mark.parametrize(
    "links",
    [
        [(0, 1, 5)],
        [(0, n, n) for n in range(1, 30)]
        + [(n, n + 1, 1 + n % 2 * 900) for n in range(40, 80)],
    ],
    ids=["one link", "star and chain"],
)
def test_weighted_page_rank_matches_reference(spark, links):
    ranks_df = weighted_page_rank(
        create_df(spark, "a long, b long, weight long", links)
    )
    assert dict(rows(ranks_df, "node", "rank")) == pytest.approx(
        reference_pagerank(links), rel=1e-8
    )


def test_anchor_product_rank_matches_reference(spark, sample_dir, empty_dir):
    edges = [
        tuple(pair.values())[:3]
        for pair in run_sql(BASKET_PRODUCT_PAIRS, sample_dir).to_pylist()
    ]
    actual = rows(anchor_product_rank(spark, sample_dir))
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        reference_pagerank(edges), rel=1e-8
    )
    for product, degree, weighted_degree, _ in actual:
        incident_weights = [edge[2] for edge in edges if product in edge]
        assert (degree, weighted_degree) == (
            len(incident_weights),
            sum(incident_weights),
        )
    assert anchor_product_rank(spark, empty_dir).isEmpty()

"""Iterative graph algorithms on undirected edge lists with endpoint columns ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup, stored

STEPS_PER_CHECKPOINT = 7


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for each connected node, labelling each component with its smallest node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until convergence. Long paths shrink geometrically, the edge count never grows,
    and no node's adjacency list is collected in one place.
    """

    def find_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy("high").agg(F.min("low").alias("lowest"))

    edges = stored(
        edge_list.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    while True:
        large_star = join_skewed_lookup(
            edges, find_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = join_skewed_lookup(
            large_star, find_min_neighbours(large_star), "high"
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        edges = stored(
            small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            break
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots)


def weighted_page_rank(
    edge_list: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``node, neighbours, link_weight, rank`` for distinct edges with a ``weight``. Ranks sum to 1.

    Iterates until every node's residual is within ``tolerance``, relative to its rank. A random walk on an
    undirected graph has real eigenvalues, so Chebyshev acceleration applies: each iteration extrapolates by a
    known factor, and convergence takes under a third as many iterations as plain power iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    both_directions = F.expr(
        "array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour))"
    )
    directed_edges = checkpointed(edge_list.filter("a <> b")).select(
        F.inline(both_directions), "weight"
    )
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("link_weight")
    )
    # Iterations shuffle numeric surrogate keys instead of node ids. The checkpoint keeps those keys stable.
    nodes = checkpointed(degrees.withColumn("source", F.monotonically_increasing_id()))
    uniform_rank = 1 / max(nodes.count(), 1)

    targets = nodes.selectExpr("node AS neighbour", "source AS target")
    indexed_edges = join_skewed_lookup(
        join_skewed_lookup(directed_edges, nodes, "node"), targets, "neighbour"
    )
    # Self-loops carry each node's state forward, so an iteration needs only one join and one aggregation.
    self_loops = nodes.selectExpr(
        "source", "source AS target", "CAST(NULL AS DOUBLE) AS share"
    )
    transitions = stored(
        indexed_edges.selectExpr(
            "source", "target", "weight / link_weight AS share"
        ).unionByName(self_loops)
    )
    agg_exprs = [
        (F.expr("sum(share * rank)") * damping + (1 - damping) * uniform_rank).alias(
            "implied"
        ),
        *[
            F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in ["rank", "previous", "factor"]
        ],
    ]

    state = nodes.selectExpr(
        "source",
        f"{uniform_rank}D AS rank",
        "CAST(NULL AS DOUBLE) AS previous",
        "2D AS factor",
    )
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            state = (
                join_skewed_lookup(transitions, state, "source")
                .groupBy("target")
                .agg(*agg_exprs)
                .selectExpr(
                    "target AS source",
                    "coalesce(previous + factor * (implied - previous), implied) AS rank",
                    "rank AS previous",
                    f"1 / (1 - {damping**2 / 4}D * factor) AS factor",
                    "abs(implied - rank) AS residual",
                )
            )
        state = checkpointed(state)
        if state.filter(F.col("residual") > F.col("rank") * tolerance).isEmpty():
            return nodes.join(state, "source").select(*degrees.columns, "rank")

"""Connected components by iterative graph contraction.

Each node is assigned to the lowest-ranked node in its neighbourhood, and the edges are remapped to
those representatives. With new random ranks, each iteration roughly halves the graph, so a chain of
any length converges in a logarithmic number of iterations over a shrinking edge set (Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges (`a`, `b`). Self-loops are not allowed.

    Returns `node` and `component`. Nodes share a label if and only if they are connected.
    """
    edges = materialize(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, broadcast_if_small(mappings[-1])))

    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for representatives in reversed(mappings):
        parent_labels = broadcast_if_small(labels).toDF("component", "merged_into")
        labels = materialize(
            representatives.join(parent_labels, "component", "left").selectExpr(
                "node", "nvl(merged_into, component) AS component"
            )
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_sql(node: str) -> str:
        # Edges usually form stars around their smallest node, which the first iteration collapses.
        return f"xxhash64({node}, {seed})" if seed else node

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, {rank_sql('neighbour')}) AS best"))
        .selectExpr(
            "node",
            f"if({rank_sql('best')} < {rank_sql('node')}, best, node) AS component",
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "new_a"), "a")
        .join(representatives.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("new_a AS a", "new_b AS b")
    )

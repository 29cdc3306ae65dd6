"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free checksum; equal states mean equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; a component is its smallest node.

    Alternates two steps until the edges stop changing: every node first ties
    its larger neighbours, then its smaller ones, to the smallest node it
    knows (the large-star and small-star steps). Both are an aggregate and a
    join, so a node with millions of edges is never gathered into one task,
    and the number of rounds grows with the logarithm of the graph. Each
    round is checkpointed to shared storage. Edges with a null end and edges
    from a node to itself tie nothing.
    """
    checkpoint_root(edges.sparkSession)
    low, high = F.least(a, b), F.greatest(a, b)
    edges = (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(high.alias("u"), low.alias("v")).distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint())
        before, state, edges = state, _state(small), small
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))

"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockframe.operators.tables import write_table


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free digest; equal when two edge sets are equal."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (long columns a, b).

    Alternates the large-star and small-star steps: each hooks the neighbours
    of a node to the smallest one, until all nodes point at the smallest node
    they can reach. No step gathers the neighbours of a node, and every round
    is written to the shared checkpoint folder, so plans stay short and lost
    executors cost one round at most. Self-links and repeated links are
    ignored; an empty table gives an empty result.
    """
    edges = write_table(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        None,
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lows = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lows, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = write_table(small, None, "links")
        before, state = state, _state(edges)
        if before == state:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

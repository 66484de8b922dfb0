"""Connected components by alternating star contractions.

Every round hangs each node below the smallest neighbour of its smaller neighbours, then gathers
all smaller neighbours of a node below the smallest one. Whole stretches of a path fold at once,
so the number of rounds grows with the logarithm of the longest path. Each round is written to
the session's shared work folder and read back: the plan stays small, Spark sizes the next round
by what was really written, and lost executors cost no earlier round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.workspace import new_folder, saved


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest lower neighbour of each node; combined before the shuffle, so a node with
    very many links is no burden to one task."""
    return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))


def _contract(links: DataFrame) -> DataFrame:
    above = _smallest(links)
    links = links.join(above, links.lo == above.node, "left").select(
        "hi", F.coalesce("least", "lo").alias("lo")
    ).distinct()
    least = _smallest(links)
    passed_on = links.join(least, links.hi == least.node).where("lo != least")
    return passed_on.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).unionByName(
        least.select(F.col("node").alias("hi"), F.col("least").alias("lo"))
    ).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component_id`` for every node that an edge links to another one; ``component_id``
    is the smallest node of the component. Edges with a null end and loops link nothing."""
    folder = new_folder(edges.sparkSession, "components")
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, before = saved(links.distinct(), f"{folder}/0"), None
    for turn in count(1):
        state = links.agg(F.count("hi"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        links, before = saved(_contract(links), f"{folder}/{turn}"), state
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
    )


def bipartite_components(
    links: DataFrame, node: str = "node", key: str = "key", nodes: DataFrame | None = None
) -> DataFrame:
    """``node, component_id, component_size`` for every node of ``links`` (and of ``nodes``,
    whose unlinked members form components of their own), where nodes are linked by shared keys.
    Each key links its nodes to its smallest node only, never all pairs of them."""
    known = links.select(F.col(node).alias("node"), F.col(key).alias("key")).where(
        F.col("node").isNotNull() & F.col("key").isNotNull()
    ).distinct()
    first = known.groupBy("key").agg(F.min("node").alias("first"))
    components = connected_components(known.join(first, "key"), "node", "first")
    every = known.select("node")
    if nodes is not None:
        every = every.unionByName(nodes.select(F.col(node).alias("node")))
    labelled = every.distinct().join(components, "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(
        F.col("node").alias(node), "component_id", "component_size"
    )

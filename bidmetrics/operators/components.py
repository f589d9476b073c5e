"""Connected components of large graphs, as a short series of DataFrame jobs.

Links are rewired until every node points at the smallest node of its component. Two steps take
turns:

* outward: every node tells its larger neighbours about the smallest node it knows;
* inward: every node tells its smaller neighbours, and itself, about the smallest of them.

Neither step adds links beyond one per existing link, and paths shorten by a constant factor each
time, so the number of rounds grows with the logarithm of the longest path whatever the order of the
nodes. There is no limit on rounds: they end when nothing changes.

Each step writes its links to the shared checkpoint folder, and reads both sides of its join from
stored tables, so adaptive execution can split the partition of a node with very many neighbours.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bidmetrics.session import cut_lineage, stored_in_checkpoints


def _rewired(links: DataFrame, outward: bool, name: str) -> tuple[DataFrame, tuple]:
    """One step over ``(node, other)`` links with ``other < node``, and a fingerprint of the new links."""
    if outward:
        seen = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        seen = links
    smallest = cut_lineage(seen.groupBy("node").agg(F.min("other").alias("least")))
    least = F.least("node", "least") if outward else F.col("least")
    joined = seen.join(smallest, "node").select("node", "other", least.alias("least"))
    if outward:
        told = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        told = joined.where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        told = told.unionByName(smallest.select("node", F.col("least").alias("other")))
    check = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    hashed = F.xxhash64("node", "other")
    seen_links = told.distinct().observe(
        check,
        F.count(F.lit(1)).alias("links"),
        F.bit_xor(hashed).alias("mark"),
        F.sum(F.pmod(hashed, F.lit(1 << 32))).alias("sum"),
    )
    stored = stored_in_checkpoints(seen_links, name)
    return stored, (check.get["links"], check.get["mark"], check.get["sum"])


def component_labels(links: DataFrame) -> DataFrame:
    """``node, label`` for every node in a link: the smallest node of its component.

    ``links`` has two columns of one orderable type. Repeated links, links in both directions and
    links of a node to itself are fine; links with a null are left out.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = cut_lineage(pairs.distinct())
    current = pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    current = cut_lineage(current.distinct())
    before: tuple | None = None
    while True:
        current, _ = _rewired(current, True, "components-outward")
        current, now = _rewired(current, False, "components-inward")
        if now == before or not now[0]:
            break
        before = now
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(current, "node", "left").select("node", F.coalesce("other", "node").alias("label"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, label`` for every row of ``nodes``; nodes without links are their own component."""
    labels = component_labels(links)
    return nodes.select("node").join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))

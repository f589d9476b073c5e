"""Device identity clusters: device ids and MACs seen in the same request belong to one device.

Identifiers are ``(kind, value)`` pairs; two are linked when they occur in the same row, and clusters
are the connected components of these links (``operators.components``), however long their chains. A
cluster is named by its smallest identifier, ordered by ``(value, kind)``. Labels and cluster sizes are
stored before they are joined, so that adaptive execution can split a cluster holding most identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidmetrics.operators.components import connected_components
from bidmetrics.session import cut_lineage

# Device values that identify no device: placeholders shared by many devices.
NON_IDENTIFIERS = ("", "02:00:00:00:00:00", "00000000-0000-0000-0000-000000000000")


def identifier(column: str) -> F.Column:
    """The column's value when it identifies a device, else NULL."""
    c = F.col(column)
    return F.when(c.isNotNull() & ~c.isin(*NON_IDENTIFIERS), c)


def _node(kind: str, column: str) -> F.Column:
    return F.struct(identifier(column).alias("value"), F.lit(kind).alias("kind"))


def identity_links(log: DataFrame, kinds: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the identity graph.

    ``kinds`` maps an identifier kind to its column, e.g. ``{"did": "did", "mac": "mac"}``. ``nodes``
    has one row per distinct identifier ``node`` (a ``struct(value, kind)``); ``edges`` has one row
    per distinct pair ``(src, dst)`` of identifiers seen in one row, in both directions.
    """
    # Distinct identifier combinations, checkpointed: nodes and edges are both derived from them.
    pairs = cut_lineage(log.select(*[_node(k, c).alias(k) for k, c in kinds.items()]).distinct())
    node_parts = [
        pairs.where(F.col(f"{k}.value").isNotNull()).select(F.col(k).alias("node")) for k in kinds
    ]
    nodes = node_parts[0]
    for part in node_parts[1:]:
        nodes = nodes.unionByName(part)
    nodes = nodes.distinct()
    names = list(kinds)
    edge_parts = []
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            linked = pairs.where(F.col(f"{a}.value").isNotNull() & F.col(f"{b}.value").isNotNull())
            edge_parts.append(linked.select(F.col(a).alias("src"), F.col(b).alias("dst")))
            edge_parts.append(linked.select(F.col(b).alias("src"), F.col(a).alias("dst")))
    edges = edge_parts[0]
    for part in edge_parts[1:]:
        edges = edges.unionByName(part)
    return nodes, edges.distinct()


def device_clusters(log: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """``kind, value, cluster_id, cluster_size, label`` per identifier.

    ``cluster_id`` is the smallest value of the cluster by code point, ``cluster_size`` the number of
    identifiers in it and ``label`` the cluster's smallest identifier, which tells clusters with the
    same smallest value apart.
    """
    nodes, edges = identity_links(log, kinds)
    labels = cut_lineage(connected_components(nodes, edges))
    sizes = cut_lineage(labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")))
    return labels.join(sizes, "label").select(
        F.col("node.kind").alias("kind"),
        F.col("node.value").alias("value"),
        F.col("label.value").alias("cluster_id"),
        "cluster_size",
        "label",
    )

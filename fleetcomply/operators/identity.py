"""Device identity clusters: one physical machine seen under several device ids.

Ids are linked when they share a valid serial, a directory id or a MAC address. A
shared value links its ids to the value's smallest id (a star), never all pairs, so a
value carried by a third of the fleet yields one edge per id. Clusters are the
connected components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.rules import valid_serial
from fleetcomply.functions.text import non_empty
from fleetcomply.operators.components import connected_components
from fleetcomply.operators.conform import conform_child
from fleetcomply.operators.scope import device_id_set
from fleetcomply.session import materialize


def identity_links(devices_c: DataFrame, adapters: DataFrame | None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(rid, key) for every identifying value of every device id, distinct."""
    serial = devices_c.select(F.col("d_rid").alias("rid"),
                              F.concat(F.lit("serial:"), valid_serial(F.col("d_serial"), rules))
                              .alias("key"))
    directory = devices_c.select(
        F.col("d_rid").alias("rid"),
        F.concat(F.lit("directory:"), F.when(F.col("d_directory") != "None",
                                             non_empty(F.col("d_directory")))).alias("key"))
    parts = [serial, directory]
    if adapters is not None:
        macs = conform_child(adapters, {"mac": ("MACAddress0",)})
        parts.append(macs.select("rid", F.concat(F.lit("mac:"), non_empty(F.col("mac")))
                                 .alias("key")))
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    nodes = device_id_set(devices_c)
    return (links.where(F.col("rid").isNotNull() & F.col("key").isNotNull())
            .join(nodes, "rid", "left_semi").distinct())


def star_edges(links: DataFrame, work: str) -> DataFrame:
    """Edges (rid, rep) from each id to the smallest id that shares a key with it.

    ``links`` is a stored table. The smallest ids are stored too, so both join sides come
    straight from a shuffle and a key shared by a large part of the fleet can be split.
    """
    reps = materialize(links.groupBy("key").agg(F.min("rid").alias("rep"), F.max("rid").alias("last"))
                       .where("rep != last").drop("last"), f"{work}/reps")
    return links.join(reps, "key").where("rid != rep").select("rid", "rep")


def identity_clusters(devices_c: DataFrame, adapters: DataFrame | None, work: str,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """resource_id, cluster_id (smallest id of its cluster) and cluster_size.

    ``work`` is a new shared folder for the tables of each round. A device that shares
    nothing is a cluster of its own.
    """
    links = materialize(identity_links(devices_c, adapters, rules), f"{work}/links")
    labels = connected_components(star_edges(links, work), f"{work}/components")
    clusters = materialize(
        device_id_set(devices_c).join(labels, F.col("rid") == F.col("node"), "left")
        .select("rid", F.coalesce("component", "rid").alias("cluster_id")), f"{work}/clusters")
    sizes = materialize(clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")),
                        f"{work}/sizes")
    return clusters.join(sizes, "cluster_id").select(
        F.col("rid").alias("resource_id"), "cluster_id", "cluster_size")

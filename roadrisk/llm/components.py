"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.batches import Columns, map_groups
from roadrisk.operators.joins import join_results_by_key
from roadrisk.workspace import materialize


def connected_components(
    links: DataFrame, links_per_group: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected edges (``node``, ``root``).

    The smallest node has no row of its own. Each iteration contracts the edges within hash buckets of bounded
    size, then merges the results with a large-star and a small-star operation (Kiveris et al., 2014).
    Every step is materialized to shared storage.
    """
    while True:
        num_groups = links.count() // links_per_group + 1
        grouped = links.select(
            "node",
            "root",
            F.pmod(F.xxhash64("node", "root"), F.lit(num_groups)).alias("group"),
        )
        links = materialize(
            map_groups(grouped, "group", _contract_edges, "node long, root long"),
            "components",
        )
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _contract_edges(links: pa.Table) -> Columns:
    """Link each node directly to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(
        np.concatenate([links["node"], links["root"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[root] != nodes
    return {"node": nodes[has_parent], "root": nodes[root[has_parent]]}


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.where("has_root = 1 AND links > 1").count() == 0


def _with_smallest_neighbor(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    min_neighbors = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return join_results_by_key(links, min_neighbors, ["node"], "inner"), min_neighbors


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    symmetric_links, _ = _with_smallest_neighbor(
        links.union(links.select("root", "node"))
    )
    new_links = (
        symmetric_links.where("root > node")
        .select("root", F.least("node", "smallest"))
        .toDF("node", "root")
    )
    return materialize(new_links.distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    directed_links, min_neighbors = _with_smallest_neighbor(links)
    new_links = min_neighbors.union(
        directed_links.where("root > smallest").select("root", "smallest")
    ).toDF("node", "root")
    return materialize(new_links.distinct(), "links")

"""Connected components by iterative graph contraction.

Each iteration labels every node with the first node within two hops, under a new pseudo-random
ordering (based on Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018). One iteration collapses a star and shrinks a path to a third of its length.
Fully contracted components drop out. Adjacency lists and component members are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize, temporary_folder


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component."""
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges, label_history = (
            materialize(_canonicalize_edges(edges, src_col, dst_col), temp_dir),
            [],
        )
        while not label_history or not edges.isEmpty():
            label_history.append(
                materialize(
                    _label_by_neighbourhood(edges, seed=len(label_history)), temp_dir
                )
            )
            edges = materialize(_contract_edges(edges, label_history[-1]), temp_dir)
        roots = label_history.pop().toDF("node", "root")
        for labels in reversed(label_history):
            roots = _propagate_roots(labels, roots)
        return materialize(
            _relabel_with_min_node(
                materialize(roots, temp_dir) if label_history else roots
            )
        )


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and orient edges from the larger endpoint (``node``) to the smaller (``root``)."""
    return edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )


def _label_by_neighbourhood(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each ``node``'s label (``name``) from its two-hop neighbourhood, including itself."""

    def select_min_hash_labels(candidate_labels: DataFrame) -> DataFrame:
        label_hash = xxhash64(lit(seed), "name")
        return candidate_labels.groupBy("node").agg(
            min_by("name", label_hash).alias("name")
        )

    endpoints = explode(array("node", "root"))
    symmetric_edges = edges.union(edges.select("root", "node"))
    one_hop_labels = select_min_hash_labels(
        symmetric_edges.select("node", endpoints.alias("name"))
    )
    return select_min_hash_labels(
        lookup_join(symmetric_edges, one_hop_labels.toDF("root", "name"), "root")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("node", "root"):
        edges = lookup_join(edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return _canonicalize_edges(edges, "new_node", "new_root").distinct()


def _propagate_roots(labels: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each node the root of its label; an unmatched label is itself a root."""
    joined = lookup_join(labels, roots.toDF("name", "root"), "name", "left")
    return joined.select("node", coalesce("root", "name").alias("root"))


def _relabel_with_min_node(roots: DataFrame) -> DataFrame:
    """Replace each component's arbitrary root with its minimum node."""
    min_nodes = roots.groupBy("root").agg(F.min("node").alias("least"))
    return _canonicalize_edges(lookup_join(roots, min_nodes, "root"), "node", "least")

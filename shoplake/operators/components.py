"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize, release, materialize_and_release

# Number of Arrow batches a task processes at a time: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the edges ``(a, b)`` a ``label``: an arbitrary representative node of its component.

    Each iteration relabels every node with the lowest-hash node reachable within any single chunk of
    edges. This covers all of its neighbours, so an iteration contracts at least a constant fraction of
    the nodes, and a fully contracted component has no edges left. Even a long path therefore needs only
    O(log n) iterations, each on a smaller graph. Nodes with only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    contractions = []
    while edge_count := edges.count():
        # Larger chunks contract more nodes, so coalesce to fewer partitions as the graph shrinks.
        step_labels = _compute_contraction_labels(
            edges.coalesce(-(-edge_count // _EDGES_PER_TASK)), seed=len(contractions)
        )
        contractions.append(step_labels)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", step_labels), "b", step_labels
        )
        edges = materialize_and_release(edges, _normalize_edges(contracted), "edges")

    if not contractions:
        return edges.toDF("node", "label")
    release(edges)
    labels = contractions.pop()
    for step_labels in reversed(contractions):
        labels = _relabel_nodes(step_labels, "label", labels)
    return labels


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, for in-memory edges ``(a, b)`` over nodes numbered from 0."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def generate_candidate_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_tables(
                pa.table({"node": table[end], "hash": table[f"{end}_hash"]})
                for end in "ab"
            )
            nodes = endpoints.sort_by("hash")["node"].unique()
            a, b = (pc.index_in(table[end], nodes).to_numpy() for end in "ab")
            yield pa.record_batch(
                {
                    "node": nodes,
                    "name": nodes.take(local_connected_components(a, b, len(nodes))),
                }
            )

    hashed = edges.withColumns(
        {f"{end}_hash": xxhash64(lit(seed), end) for end in "ab"}
    )
    candidates = hashed.mapInArrow(
        generate_candidate_labels, edges.toDF("node", "name").schema
    )
    min_hash_label = F.min(struct(xxhash64(lit(seed), "name"), "name"))["name"]
    return materialize(
        candidates.groupBy("node").agg(min_hash_label.alias("label")), "contraction"
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_name"), [column], "left")
    return labelled.withColumn(column, coalesce("_name", column)).drop("_name")

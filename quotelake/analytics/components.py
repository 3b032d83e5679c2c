"""Connected components of a graph with string or numeric node ids."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from quotelake.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000
_BATCHES_IN_MEMORY = 200


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Roots themselves get no row. Edges are rewritten until every component is a star centered on its root.
    Each task contracts its own partition, and large-star and small-star steps (Kiveris et al., 2014) merge
    components that span partitions. No step increases the edge count, and path lengths shrink geometrically.
    """
    edges = _contract_partitions(edge_list.toDF("node", "root"), edges_per_task)
    while not _is_star_forest(edges):
        edges = _contract_partitions(
            _small_star(materialize(_large_star(edges))), edges_per_task
        )
    return edges


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Repartition the edges evenly and replace each partition's edges with stars that connect the same nodes."""

    def find_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
        roots = np.arange(n_nodes)
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
        return roots

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.chunked_array(
                [batch[side] for side in ("node", "root") for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            roots = find_roots(
                pc.index_in(endpoints, nodes)
                .to_numpy()
                .astype(np.int64)
                .reshape(2, -1),
                len(nodes),
            )
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
            )

    materialized, metrics = materialize_with_metrics(edges)
    node_type = edges.schema["node"].dataType.simpleString()
    repartitioned = materialized.repartition(metrics["rows"] // edges_per_task + 1)
    return materialize(
        repartitioned.mapInArrow(
            contract_batches, f"node {node_type}, root {node_type}"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_smaller"), count("*").alias("degree")
    )
    return nodes.filter("has_smaller = 1 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    # Materializing the aggregate leaves a plain join, in which Spark can split the skewed partition of a high-degree node.
    min_neighbours = materialize(
        edges.groupBy(col("node").alias("via")).agg(F.min("root").alias("smallest"))
    )
    joined = edges.withColumnRenamed("root", "via").join(min_neighbours, "via", "left")
    return joined.select("node", coalesce("smallest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )

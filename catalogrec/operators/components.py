"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from catalogrec.operators.joins import lookup_join
from catalogrec.storage.scratch import materialize_with_count, materialize, tidy

# Number of Arrow batches (10,000 edges each by default) that a task processes at a time.
BATCHES_PER_CHUNK = 100
EDGES_PER_TASK = 1_000_000


@tidy
def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected ``node`` with its component's ``group_id`` (min node) and ``group_size``.

    ``edges`` has two columns. The number of iterations is logarithmic in the longest path. No
    iteration adds edges, and the edges of high-degree nodes are combined before the shuffle.
    """
    endpoints = edges.toDF("one", "other").filter(col("one") != col("other"))
    parent_edges, count = materialize_with_count(
        endpoints.selectExpr("greatest(one, other) node", "least(one, other) lead")
    )
    # A few large partitions compress far more paths locally than many small ones.
    parent_edges = _compress_local_paths(
        parent_edges.coalesce(math.ceil(count / task_links) or 1)
    )
    while not _is_star_forest(parent_edges):
        parent_edges = _compress_local_paths(
            _small_star(materialize(_large_star(parent_edges)))
        )
    sizes = parent_edges.groupBy("lead").agg((F.count("*") + 1).alias("group_size"))
    return (
        lookup_join(parent_edges, sizes, "lead")
        .union(sizes.select(col("lead").alias("node"), "lead", "group_size"))
        .withColumnRenamed("lead", "group_id")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its parent (``lead``)."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("lead").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("lead", "via"), min_parents, "via", "left"
    )
    return joined.select("node", coalesce("least", "via").alias("lead"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its other parents at the node's smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("lead").alias("least"))
    child = when(col("lead") == col("least"), col("node")).otherwise(col("lead"))
    return lookup_join(edges, min_parents, "node").select(child, "least").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, lead, false) AS (node, follows)")
    unconverged = bool_or("follows") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition to reduce the number of global iterations."""
    edges = edges.toDF("node", "lead")
    return materialize(edges.mapInArrow(_find_local_components, edges.schema))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        )
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        children = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "lead": nodes.take(parent[children])}
        )

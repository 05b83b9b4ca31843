"""Connected components of a document graph, computed with partition-local union-find.

Documents are hash-partitioned. In each iteration, a task runs union-find on the edges incident to its
partition and rewrites every local component as a two-level tree: each document points to the component's
smallest document in its own partition, and those point to the smallest overall. The algorithm converges
when an iteration changes nothing, at which point every component is a single such tree.

The intermediate level bounds a document's degree by the size of its partition plus the number of
partitions. This limits skew: even a component with a third of the corpus is never collected in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, explode, lit, pmod, xxhash64

from goose_egg.session import scratch_table

EDGES_PER_TASK = 500_000

_MIN_PARTITIONS = 4
_TREE_SCHEMA = "child long, parent long, root long, at_home boolean, moved boolean"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the smallest id reachable over ``child``-``parent`` edges.

    The smallest document in each component is omitted. Edge direction, duplicate edges and self-loops are ignored.
    """
    links = scratch_table(links.select("child", "parent").filter("child != parent"))
    num_partitions = _MIN_PARTITIONS + links.count() // links_per_task

    def hash_partition(*columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(num_partitions)).cast("int")

    def run_local_union_find(edges: DataFrame, task: Column) -> DataFrame:
        partition_cols = [
            hash_partition(endpoint).alias(f"{endpoint}_part")
            for endpoint in ("child", "parent")
        ]
        assigned_edges = edges.select(
            "child", "parent", *partition_cols, task.alias("task")
        )
        return (
            assigned_edges.repartitionById(num_partitions, "task")
            .groupBy("task")
            .applyInArrow(_build_local_forest, _TREE_SCHEMA)
        )

    # Partition the first pass by edge to avoid skew, since a single document may have most of the edges.
    trees = run_local_union_find(links, hash_partition("child", "parent"))
    while True:
        trees = scratch_table(
            run_local_union_find(
                trees,
                explode(
                    array_distinct(
                        array(hash_partition("child"), hash_partition("parent"))
                    )
                ),
            )
        )
        if trees.filter("moved").isEmpty():
            return trees.filter("at_home").selectExpr(
                "child AS doc_id", "root AS component_id"
            )


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by the ``left``-``right`` edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _build_local_forest(task: tuple[pa.Scalar, ...], links: pa.Table) -> pa.Table:
    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [links[f"child{suffix}"].to_numpy(), links[f"parent{suffix}"].to_numpy()]
        )

    ids, first_indices, endpoints = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    partitions = concat_endpoints("_part")[first_indices]
    children, old_parents = np.split(endpoints, 2)
    nodes = np.arange(len(ids))
    roots = union_find(len(ids), children, old_parents)
    _, subtree_roots, subtree_ids = np.unique(
        roots * (partitions.max() + 1) + partitions,
        return_index=True,
        return_inverse=True,
    )
    parents = np.where(
        subtree_roots[subtree_ids] == nodes, roots, subtree_roots[subtree_ids]
    )
    trees = {
        "child": ids,
        "parent": ids[parents],
        "root": ids[roots],
        "at_home": partitions == task[0].as_py(),
        "moved": np.full(len(ids), (parents[children] != old_parents).any()),
    }
    return pa.table(trees).filter(parents != nodes)

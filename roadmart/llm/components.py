"""Connected components using alternating large-star/small-star (Kiveris et al., 2014) with per-task contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.shuffles import salted_join, with_group_aggregates
from roadmart.runtime import written, written_for_now

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, with one edge from each `node` to its component's smallest node, the `root`."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent][is_leaf]})


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges into stars, buffering about `at_once` edges at a time."""
    buffer, edge_count = [], 0
    for endpoints in edges:
        buffer.append(endpoints)
        if (edge_count := edge_count + len(endpoints[0])) >= at_once:
            yield to_star_edges(*np.concatenate(buffer, axis=1))
            buffer, edge_count = [], 0
    if buffer:
        yield to_star_edges(*np.concatenate(buffer, axis=1))


def _contract_batches(
    batches: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
        at_once,
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees_df.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_roots_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = salted_join(edges_df, min_roots_df, ["root"], ["node"], "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    grouped_df = with_group_aggregates(
        edges_df, ["node"], ["root"], least=(F.min, "root")
    )
    return grouped_df.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges from a `node` to a smaller `root`, map every non-root node to the smallest node in its component."""
    with ExitStack() as stack:
        while True:
            edges_df = stack.enter_context(written_for_now(edges_df))
            coalesced_df = edges_df.coalesce(edges_df.count() // links_per_task + 1)
            contracted_df = coalesced_df.mapInArrow(
                partial(_contract_batches, at_once=links_per_task), EDGE_SCHEMA
            )
            edges_df = stack.enter_context(written_for_now(contracted_df))
            if _is_star_forest(edges_df):
                return written(edges_df)
            edges_df = _small_star(_large_star(edges_df))

"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.scratch import ScratchSpace
from barloom.operators.skew import lookup_join


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in ``edges`` (``node``, ``other``) to ``root``, the smallest node in its component.

    Each iteration merges every node into its smallest neighbour. Node ids should be hashes, so that the graph shrinks
    by a roughly constant factor; a long chain of increasing ids would lose only one edge per iteration.
    """
    edges = scratch.keep(_deduplicate_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("other", "node"))
        mappings.append(
            scratch.keep(
                symmetric_edges.groupBy("node").agg(
                    F.least("node", F.min("other")).alias("root")
                )
            )
        )
        contracted = scratch.keep(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
                )
            )
        )
        scratch.discard(edges)
        edges = contracted

    roots = mappings.pop()
    for mapping in reversed(mappings):
        previous_roots = roots
        roots = scratch.keep(_relabel_nodes(mapping, "root", roots))
        scratch.discard(mapping, previous_roots)
    return roots.select("node", "root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("new"))
    return (
        lookup_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("new", column))
        .drop("new")
    )


def union_edges(roots: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Merge edges in place into ``roots``, a task-local union-find array of the smallest node in each node's component."""
    while (unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

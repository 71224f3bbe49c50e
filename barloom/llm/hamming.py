"""Link 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each fingerprint gets a row of Hamming distances to fixed reference fingerprints, the pivots. By the triangle
inequality, two rows cannot differ in any column by more than the distance between their fingerprints. Candidate pairs
are pruned with this lower bound, and the remaining pairs are verified with the exact distance.

The tables are built for *cells* of bounded size. The bits are split round-robin into ``max_distance + 1`` bands. By
the pigeonhole principle, two fingerprints within ``max_distance`` match on at least one whole band, so they share the
cell for that band's value. Oversized cells are split recursively on their remaining bits. No link is lost, however
densely the fingerprints are clustered.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import mix64
from barloom.llm.components import union_edges
from barloom.llm.frames import group_round_robin, compute_group_count
from barloom.llm.scratch import ScratchSpace
from barloom.operators.skew import lookup_join

NUM_PIVOTS = 32
MAX_CELL_ROWS = 1024
TABLE_ROWS = 1 << 18


def find_spanning_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_cell_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return links (``node``, ``other``) between the distinct values of ``fingerprint``.

    The links form the same connected components as the set of all pairs within ``max_distance``. A node is the
    ``xxhash64`` of a fingerprint, which is collision-free on 64-bit integers.
    """
    cells_df, num_rows = _assign_cells(
        fingerprints_df, max_distance, max_cell_rows, scratch
    )
    num_tables = compute_group_count(fingerprints_df.sparkSession, num_rows, TABLE_ROWS)
    cell_id = F.xxhash64("free", "fixed")
    table_id = F.pmod(cell_id, F.lit(num_tables)).cast("int").alias("table")
    members_df = cells_df.select(
        "fingerprint",
        F.xxhash64("fingerprint").alias("node"),
        cell_id.alias("cell"),
        table_id,
    )
    by_table = group_round_robin(members_df, "table", num_tables)
    return by_table.applyInArrow(
        lambda group: _link_within_cells(group, max_distance), "node long, other long"
    )


def _assign_cells(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_cell_rows: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int]:
    """Return one row per fingerprint and cell, along with the row count.

    A cell is keyed by ``free``, the mask of unconstrained bits, and ``fixed``, the value of the other bits.
    """
    num_bands = max_distance + 1
    free_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("free", bit) == 1
    )
    bit_masks = F.transform(
        free_bits, lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    )
    subcell_masks = F.transform(
        F.sequence(F.lit(0), F.lit(max_distance)),
        lambda band: F.aggregate(
            F.filter(bit_masks, lambda _, index: index % num_bands != band),
            F.lit(0).cast("long"),
            lambda acc, bit_mask: acc.bitwiseOR(bit_mask),
        ),
    )
    cell_keys = ["free", "fixed"]
    assigned_dfs = []
    num_rows = fingerprints_df.count()
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(-1).cast("long").alias("free")
    )
    while True:
        pending_df = pending_df.withColumn(
            "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )
        should_split = (F.col("count") > max_cell_rows) & (
            F.bit_count("free") >= num_bands
        )
        oversized_df = scratch.keep(
            pending_df.groupBy(cell_keys)
            .count()
            .filter(should_split)
            .withColumn("parts", subcell_masks)
        )
        num_split_rows = oversized_df.agg(F.sum("count")).first()[0]
        if not num_split_rows:
            return reduce(DataFrame.unionByName, assigned_dfs, pending_df), num_rows
        num_rows += num_split_rows * max_distance
        assigned_dfs.append(
            lookup_join(pending_df, oversized_df, cell_keys, "left_anti")
        )
        subcells_df = lookup_join(pending_df, oversized_df, cell_keys).select(
            "fingerprint", F.explode("parts").alias("free")
        )
        pending_df = scratch.keep(subcells_df)


def _link_within_cells(members: pa.Table, max_distance: int) -> pa.Table:
    """Sweep each cell by distance to the first pivot, and link each node to the smallest other one in its component.

    The smallest node of a component is its root and gets no link of its own.
    """
    fingerprints, cells = (
        members["fingerprint"].to_numpy().view(np.uint64),
        members["cell"].to_numpy(),
    )
    pivots = mix64(np.arange(1, NUM_PIVOTS + 1, dtype=np.uint64))
    order = np.lexsort((np.bitwise_count(fingerprints ^ pivots[0]), cells))
    fingerprints, cells = fingerprints[order], cells[order]
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)
    nodes, node_indices = np.unique(
        members["node"].to_numpy()[order], return_inverse=True
    )

    roots = np.arange(len(nodes))
    sweep_keys = distances[:, 0].copy()
    active = np.arange(len(cells))
    for lag in count(1):
        active = active[: np.searchsorted(active, len(cells) - lag)]
        active = active[
            (cells[active + lag] == cells[active])
            & (sweep_keys[active + lag] - sweep_keys[active] <= max_distance)
        ]
        if not len(active):
            break
        differences = np.abs(
            distances.take(active, axis=0) - distances.take(active + lag, axis=0)
        )
        candidates = active[differences.max(axis=1) <= max_distance]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + lag])
            <= max_distance
        ]
        union_edges(roots, node_indices[matches], node_indices[matches + lag])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "other": nodes[roots[has_parent]]})

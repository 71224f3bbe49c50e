"""Run several vectorised kernels over sorted series in a single streaming Arrow pass."""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.text import quoted
from barloom.operators.segments import SegmentedSeries

# Kernel input: the 1-based row number within each segment.
POSITION = "_place"


class ScanKernel(Protocol):
    """A stateful kernel that computes double columns over consecutive batches of one partition."""

    @property
    def inputs(self) -> Mapping[str, str]:
        """Input array names mapped to the SQL expressions that define them. Nulls are passed as NaN."""

    @property
    def outputs(self) -> Sequence[str]:
        """Output array names."""

    def advance(self, batch: Mapping[str, np.ndarray]) -> Mapping[str, np.ndarray]:
        """Process the next batch, which may contain many segments or part of one."""


def scan(
    df: DataFrame,
    series: SegmentedSeries,
    kernels: Sequence[ScanKernel],
    columns: Sequence[str],
    predicate: str,
) -> DataFrame:
    """Return ``columns`` from ``df`` plus the kernel outputs. ``df`` must already be distributed by ``series``.

    The kernels process every row, but only rows matching the SQL ``predicate`` are returned. The scan reuses
    the shuffle and sort of the series' windows, and holds at most one batch in memory.
    """
    inputs = {name: sql for kernel in kernels for name, sql in kernel.inputs.items()}
    outputs = [name for kernel in kernels for name in kernel.outputs]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_kernels = copy.deepcopy(kernels)
        for batch in batches:
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in (POSITION, *inputs)
            }
            with np.errstate(all="ignore"):
                computed = {
                    name: array
                    for kernel in local_kernels
                    for name, array in kernel.advance(arrays).items()
                }
            result = [
                *batch.select(columns).columns,
                *(computed[name] for name in outputs),
            ]
            yield pa.record_batch(result, [*columns, *outputs]).filter(batch["_keep"])

    fields = [
        *(df.schema[name] for name in columns),
        *(StructField(n, DoubleType(), False) for n in outputs),
    ]
    return (
        df.selectExpr(
            "*", f"row_number() {series.over()} AS {POSITION}", f"{predicate} AS _keep"
        )
        .sortWithinPartitions(*series.partition, *series.order)
        .selectExpr(
            *map(quoted, columns),
            POSITION,
            "_keep",
            *(f"double({v}) AS {k}" for k, v in inputs.items()),
        )
        .mapInArrow(scan_partition, StructType(fields))
    )

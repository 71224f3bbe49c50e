"""Regression tree ensembles and batch scoring of feature DataFrames.

Saved and newly trained models share this representation, so both use the same scoring path. Model inputs are
resolved by name: ``stock_<symbol>`` is a one-hot indicator for that symbol, a known feature uses its column
value (0 if missing), and any other name defaults to 0.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.features.frame import get_numeric_feature_columns
from barloom.functions.text import quoted

INDICATOR_PREFIX = "stock_"
PREDICTION = "predicted_return"


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays, with split 0 as the root.

    A row goes left if its input in slot ``split_feature`` is at most ``threshold``. A non-negative child is a
    split index; a negative child c refers to leaf ``-c - 1``. A tree without splits has a single leaf.
    """

    split_feature: Sequence[int]
    threshold: Sequence[float]
    left_child: Sequence[int]
    right_child: Sequence[int]
    leaf_value: Sequence[float]

    def predict(self, inputs: Mapping[int, np.ndarray], num_rows: int) -> np.ndarray:
        """Return the leaf value for each row of a batch, using one vectorised comparison per split."""
        leaf_type = np.min_scalar_type(len(self.leaf_value)).type
        leaf_indices = np.zeros(num_rows, leaf_type)
        stack = [(0 if self.split_feature else -1, np.ones(num_rows, bool))]
        while stack:
            node, mask = stack.pop()
            if node < 0:
                leaf_indices += mask.view(np.uint8) * leaf_type(-node - 1)
            elif mask.any():
                left_mask = mask & (
                    inputs[self.split_feature[node]] <= self.threshold[node]
                )
                stack += [
                    (self.left_child[node], left_mask),
                    (self.right_child[node], mask ^ left_mask),
                ]
        return np.take(self.leaf_value, leaf_indices)


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of regression trees.

    ``inputs`` maps only the slots used by a split, so the model size does not grow with the number of symbols.
    """

    trees: Sequence[Tree]
    inputs: Mapping[int, str]
    version: int | None = None

    def without(self, features: Collection[str]) -> TreeEnsemble:
        """Return a copy of the model that treats ``features`` as 0."""
        return replace(
            self,
            inputs={
                slot: "" if name in features else name
                for slot, name in self.inputs.items()
            },
        )

    def columns_read(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` required for scoring."""
        used_features = set(self.inputs.values())
        return [
            "stock",
            *(
                name
                for name in get_numeric_feature_columns(df)
                if name in used_features
            ),
        ]

    def tree_outputs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the score. ``batch`` must contain exactly :meth:`columns_read`."""
        inputs = _encode_stock_indicators(batch, self.inputs)
        inputs |= {
            slot: _get_finite_column(batch, name)
            for slot, name in self.inputs.items()
            if slot not in inputs
        }
        return (tree.predict(inputs, batch.num_rows) for tree in self.trees)

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the sum of :meth:`tree_outputs` for each row."""
        return sum(self.tree_outputs(batch), np.zeros(batch.num_rows))


def score(
    df: DataFrame, models: Mapping[str, TreeEnsemble], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` from ``df`` plus one score column per model, named by its key in ``models``.

    Thousands of splits would make an expression too large for Spark to compile, so batches are scored in Arrow.
    """
    model_cols = {name: model.columns_read(df) for name, model in models.items()}
    keep_cols = list(keep_cols)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                model.predict(batch.select(model_cols[name]))
                for name, model in models.items()
            )
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *scores], [*keep_cols, *models]
            )

    required_cols = dict.fromkeys(
        [*keep_cols, *(column for columns in model_cols.values() for column in columns)]
    )
    fields = [
        *(df.schema[name] for name in keep_cols),
        *(StructField(name, DoubleType()) for name in models),
    ]
    return df.selectExpr(*map(quoted, required_cols)).mapInArrow(
        score_partition, StructType(fields)
    )


def _encode_stock_indicators(
    batch: pa.RecordBatch, inputs: Mapping[int, str]
) -> dict[int, np.ndarray]:
    """One-hot encode the stock indicators in ``inputs`` as uint8 arrays, with a single symbol lookup per row."""
    symbols = {
        slot: name.removeprefix(INDICATOR_PREFIX)
        for slot, name in inputs.items()
        if name.startswith(INDICATOR_PREFIX)
    }
    if not symbols:
        return {}
    symbol_ids = {symbol: index for index, symbol in enumerate(set(symbols.values()))}
    encoded = (
        pc.index_in(batch["stock"], pa.array(list(symbol_ids), batch["stock"].type))
        .fill_null(-1)
        .to_numpy()
    )
    return {
        slot: (encoded == symbol_ids[symbol]).view(np.uint8)
        for slot, symbol in symbols.items()
    }


def _get_finite_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    if batch.schema.get_field_index(name) < 0:
        return np.zeros(batch.num_rows)
    values = batch[name].cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, 0.0)

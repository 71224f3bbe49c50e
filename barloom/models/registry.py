"""Model registry: persistence, versioning and promotion to Production.

A feature list is a DataFrame of ``slot`` and ``feature``. It has an entry per stock, so it is kept distributed.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import astuple, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import InputError, NoProductionModelError
from barloom.models.ensemble import Tree, TreeEnsemble
from barloom.session import MAX_MODEL_TREES, run_concurrently, create_local_df
from barloom.sources.batches import BatchTable

PRODUCTION, ARCHIVED = "Production", "Archived"

FEATURE_LIST_SCHEMA = "slot int, feature string"
_TREES_SCHEMA = (
    "tree_no int, split_feature array<int>, threshold array<double>, "
    "left_child array<int>, right_child array<int>, leaf_value array<double>"
)
_VERSIONS_SCHEMA = "model_version bigint, stage string, created_at timestamp, artifact string, data_key string"


def save_model(
    model: TreeEnsemble,
    feature_list: DataFrame,
    path: str,
    details: Mapping[str, Any] | None = None,
) -> None:
    """Write the trees, the ordered feature list and ``details`` such as settings and metrics to a new directory."""
    spark = feature_list.sparkSession
    trees_df = create_local_df(
        spark,
        [(i, *astuple(tree)) for i, tree in enumerate(model.trees)],
        _TREES_SCHEMA,
    )
    details_df = create_local_df(
        spark, [(json.dumps(dict(details or {})),)], "value string"
    )
    run_concurrently(
        spark,
        lambda: trees_df.coalesce(1).write.parquet(f"{path}/trees"),
        lambda: feature_list.write.parquet(f"{path}/features"),
        lambda: details_df.coalesce(1).write.text(f"{path}/details"),
    )


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> TreeEnsemble:
    """Load the model that :func:`save_model` wrote to ``path``."""
    return _collect_ensemble(
        _read_trees(spark, path), load_feature_list(spark, path), version
    )


def load_feature_list(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved model's feature list as ``slot`` and ``feature`` columns."""
    return spark.read.schema(FEATURE_LIST_SCHEMA).parquet(f"{path}/features")


def load_details(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the settings and metrics saved with a model."""
    return json.loads(spark.read.text(f"{path}/details").first().value)


class ModelCatalog(ABC):
    """Read access to published model versions."""

    _production: TreeEnsemble | None = None

    @abstractmethod
    def versions(self) -> DataFrame:
        """Return ``model_version``, ``stage`` and ``created_at`` for every version."""

    @abstractmethod
    def feature_list(self, version: int) -> DataFrame:
        """Return the version's feature list as ``slot`` and ``feature`` columns."""

    @abstractmethod
    def trees(self, version: int) -> DataFrame:
        """Return the version's trees, one per row."""

    def load(self, version: int) -> TreeEnsemble:
        """Load the given model version."""
        return _collect_ensemble(
            self.trees(version), self.feature_list(version), version
        )

    def production_version(self) -> int | None:
        """Return the highest version in the Production stage, which may not be the newest version overall."""
        production_df = (
            self.versions().filter(F.col("stage") == PRODUCTION).select("model_version")
        )
        latest = production_df.orderBy(F.desc("model_version")).first()
        return latest.model_version if latest else None

    def require_production_version(self) -> int:
        """Return :meth:`production_version`, or raise :class:`NoProductionModelError` if there is none."""
        version = self.production_version()
        if version is None:
            raise NoProductionModelError(
                "No model version is in the Production stage; train one first."
            )
        return version

    def production(self) -> TreeEnsemble:
        """Return the Production model, cached until the Production version changes."""
        version = self.require_production_version()
        if self._production is None or self._production.version != version:
            self._production = self.load(version)
        return self._production


class ModelTables(ModelCatalog):
    """A catalog backed by exported ``model_versions`` and ``model_trees`` tables."""

    def __init__(self, versions: DataFrame, trees: DataFrame) -> None:
        self._versions = versions
        self._trees = trees

    def versions(self) -> DataFrame:
        return self._versions.select("model_version", "stage", "created_at")

    def feature_list(self, version: int) -> DataFrame:
        version_df = self._versions.filter(F.col("model_version") == version)
        return version_df.select(
            F.posexplode("feature_columns").alias("slot", "feature")
        )

    def trees(self, version: int) -> DataFrame:
        return self._trees.filter(F.col("model_version") == version)


class ModelStore(ModelCatalog):
    """A writable, directory-backed catalog that can extend the version history of ``base_catalog``.

    Publishing saves the model artifact first and replaces the version index last,
    so an interrupted publish leaves the previous Production model in place.
    """

    def __init__(
        self, spark: SparkSession, path: str, base_catalog: ModelCatalog | None = None
    ) -> None:
        self._spark = spark
        self._folder = path.rstrip("/")
        self._earlier = base_catalog
        self._index = BatchTable(spark, f"{self._folder}/versions", _VERSIONS_SCHEMA)

    def versions(self) -> DataFrame:
        index_df = self._index.read_latest()
        if self._earlier is None or self._index.paths():
            return index_df
        return index_df.unionByName(self._earlier.versions(), allowMissingColumns=True)

    def feature_list(self, version: int) -> DataFrame:
        path = self._artifact_folder(version)
        return (
            load_feature_list(self._spark, path)
            if path
            else self._earlier.feature_list(version)
        )

    def trees(self, version: int) -> DataFrame:
        path = self._artifact_folder(version)
        return _read_trees(self._spark, path) if path else self._earlier.trees(version)

    def details(self, version: int) -> dict[str, Any]:
        """Return the version's settings and metrics, or an empty dict if it belongs to the base catalog."""
        path = self._artifact_folder(version)
        return load_details(self._spark, path) if path else {}

    def version_trained_on(self, data_key: str) -> int | None:
        """Return the version published with ``data_key``, if any, so a restarted job can skip completed work."""
        row = self.versions().filter(F.col("data_key") == data_key).first()
        return row.model_version if row else None

    def publish(
        self,
        model: TreeEnsemble,
        feature_list: DataFrame,
        details: Mapping[str, Any],
        data_key: str | None = None,
    ) -> int:
        """Publish the model to Production, archive previous Production versions and return the new version."""
        artifact_id = uuid.uuid4().hex
        save_model(
            model, feature_list, f"{self._folder}/artifacts/{artifact_id}", details
        )
        existing_df = self.versions()
        version = (existing_df.agg(F.max("model_version")).first()[0] or 0) + 1
        new_df = create_local_df(
            self._spark,
            [(version, PRODUCTION, None, artifact_id, data_key)],
            _VERSIONS_SCHEMA,
        )
        archived_df = existing_df.replace(PRODUCTION, ARCHIVED, "stage")
        self._index.write(
            archived_df.unionByName(
                new_df.withColumn("created_at", F.current_timestamp())
            ).coalesce(1)
        )
        return version

    def _artifact_folder(self, version: int) -> str | None:
        """Return the version's artifact path, or None if it belongs to the base catalog."""
        row = self.versions().filter(F.col("model_version") == version).first()
        if row is None or (row.artifact is None and self._earlier is None):
            raise InputError(f"{self._folder} does not hold model version {version}.")
        return row.artifact and f"{self._folder}/artifacts/{row.artifact}"


def build_ensemble(
    trees: Sequence[Tree], feature_list: DataFrame, version: int | None = None
) -> TreeEnsemble:
    """Build an ensemble from ``trees``, collecting feature names only for the slots they use."""
    used_slots = sorted({slot for tree in trees for slot in tree.split_feature})
    feature_rows = (
        feature_list.filter(f"slot IN ({', '.join(map(str, used_slots))})").collect()
        if used_slots
        else []
    )
    return TreeEnsemble(trees, {row.slot: row.feature for row in feature_rows}, version)


def _read_trees(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TREES_SCHEMA).parquet(f"{path}/trees")


def _collect_ensemble(
    trees: DataFrame, feature_list: DataFrame, version: int | None
) -> TreeEnsemble:
    rows = MAX_MODEL_TREES.collect(
        trees.orderBy("tree_no").select(*(field.name for field in fields(Tree))),
        "trees",
    )
    return build_ensemble([Tree(*row) for row in rows], feature_list, version)

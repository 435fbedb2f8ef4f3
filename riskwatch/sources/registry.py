"""Table-backed model registry. Jobs publish an updated copy rather than modify it in place."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.errors import MissingInputError, RegistryConflictError
from riskwatch.models.model import Model
from riskwatch.schema import TABLE_SCHEMAS, to_ddl
from riskwatch.session import current_utc_time, create_small_dataframe
from riskwatch.sources.storage import Location, VersionedOutput
from riskwatch.sources.tables import find_source_folder

_TABLE_NAMES = ("model_versions", "run_metrics", "model_trees", "training_runs")
_REGISTRY_SCHEMAS = {name: TABLE_SCHEMAS[name] for name in _TABLE_NAMES} | {
    "origin": {"digest": "string"}
}


@dataclass(frozen=True)
class Registry:
    """Registered model versions, their trees, and the metrics and records of their training runs.

    In a workspace copy, ``origin`` holds a digest of the source registry it is based on.
    """

    model_versions: DataFrame
    run_metrics: DataFrame
    model_trees: DataFrame
    training_runs: DataFrame
    origin: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Registry:
        """Read the registry from a folder of tables or a workspace's latest ``registry`` run.

        Only ``model_versions`` is required; other missing tables are treated as empty.
        """
        folder = find_source_folder(spark, source, ["model_versions.parquet"])

        def read_or_empty(name: str) -> DataFrame:
            location = folder / f"{name}.parquet"
            if not location.exists():
                return create_small_dataframe(spark, [], _REGISTRY_SCHEMAS[name])
            return spark.read.schema(to_ddl(_REGISTRY_SCHEMAS[name])).parquet(
                location.path
            )

        return cls(*map(read_or_empty, _REGISTRY_SCHEMAS))

    @classmethod
    def current(
        cls,
        source: str,
        root: Location,
        override: str | None = None,
        retry_run_id: str | None = None,
    ) -> Registry:
        """Resolve the base registry: ``override`` if given, else the newer of workspace and source.

        The source is newer if it has changed since the workspace copy was made. If the copy also
        has versions missing from the source, other than those from ``retry_run_id``, either choice
        would lose history, so ``RegistryConflictError`` is raised and the caller must choose.
        """
        spark = root.spark
        latest_run = VersionedOutput(root / "registry").newest()
        candidate = (
            cls.read(spark, override or latest_run.folder.path)
            if override or latest_run
            else None
        )
        try:
            upstream = cls.read(spark, source)
        except MissingInputError:
            if candidate is None:
                raise
            return candidate
        source_digest = upstream._digest()
        if candidate and (
            override or candidate.origin.first() == source_digest.first()
        ):
            return replace(candidate, origin=source_digest)
        if candidate:
            local_runs = candidate.model_versions.select("run_id").subtract(
                upstream.model_versions[["run_id"]]
            )
            if not local_runs.filter(
                ~F.col("run_id").eqNullSafe(retry_run_id)
            ).isEmpty():
                raise RegistryConflictError(
                    f"Both the registry in {source} and its copy in {latest_run.folder} have changed; "
                    "name the one to use as the job's registry."
                )
        return replace(upstream, origin=source_digest)

    def _digest(self) -> DataFrame:
        """Compute a content hash of versions, stages and metrics, independent of file layout."""
        row_hash = (
            F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)").alias("hash")
        )
        hashes = self.model_versions.select(row_hash).union(
            self.run_metrics.select(row_hash)
        )
        return hashes.agg(F.sum("hash").cast("string").alias("digest"))

    def write(self, folder: Location) -> None:
        """Write all tables to ``folder`` in the layout that ``read`` expects."""
        for name in _REGISTRY_SCHEMAS:
            (folder / f"{name}.parquet").write_table(getattr(self, name))

    def holds(self, run_id: str) -> bool:
        """Return whether any model version was registered from this training run."""
        return not self.model_versions.filter(F.col("run_id") == run_id).isEmpty()

    def _highest(self, model_name: str, stage: str | None) -> Row:
        versions = self.model_versions.filter(F.col("model_name") == model_name)
        if stage:
            versions = versions.filter(F.col("stage") == stage)
        version = versions.orderBy(F.desc("version_no"), F.desc("version_id")).first()
        if version is None:
            raise MissingInputError(
                f"The registry has no {stage or 'registered'} version of '{model_name}'"
            )
        return version

    def serving_version(self, model_name: str = policy.MODEL_NAME) -> Row:
        """Return the model's highest version in the Production stage."""
        return self._highest(model_name, "Production")

    def newest_version(self, model_name: str = policy.MODEL_NAME) -> Row:
        """Return the model's highest version in any stage."""
        return self._highest(model_name, None)

    @staticmethod
    def label(version: Row) -> str:
        """Return the label that identifies a model version in scores and logs."""
        return f"{version.model_name}_v{version.version_no}"

    def next_label(self, model_name: str = policy.MODEL_NAME) -> str:
        """Return the label for the model's next version."""
        next_version_no = (
            F.zeroifnull(
                F.max(F.when(F.col("model_name") == model_name, F.col("version_no")))
            )
            + 1
        )
        version_columns = [
            F.lit(model_name).alias("model_name"),
            next_version_no.alias("version_no"),
        ]
        return self.label(self.model_versions.agg(*version_columns).first())

    def trees_of(self, version: Row) -> DataFrame:
        """Return the stored trees of a model version."""
        return self.model_trees.filter(F.col("version_id") == version.version_id)

    def load(self, version: Row) -> Model:
        """Load a model version for scoring."""
        model = Model.from_tree_table(
            self.trees_of(version),
            version=self.label(version),
            features=tuple(name for name in version.features if name is not None),
        )
        if not model.trees:
            raise MissingInputError(f"The registry holds no trees for {model.version}")
        return model

    def serving_model(self, model_name: str = policy.MODEL_NAME) -> Model:
        """Load the production model."""
        return self.load(self.serving_version(model_name))

    def with_run(self, record: Mapping[str, Any]) -> Registry:
        """Return a registry with the training run and its ``metrics`` added, if the run is new."""
        spark = self.run_metrics.sparkSession
        run_id = record["run_id"]
        if not self.training_runs.filter(F.col("run_id") == run_id).isEmpty():
            return self
        now = current_utc_time()
        metric_rows = (
            {
                "run_id": run_id,
                "metric": name,
                "metric_value": float(value),
                "logged_at": now,
            }
            for name, value in record["metrics"].items()
            if value is not None
        )
        metrics = self.run_metrics.union(
            create_small_dataframe(spark, metric_rows, TABLE_SCHEMAS["run_metrics"])
        )
        runs = self.training_runs.union(
            create_small_dataframe(spark, [record], TABLE_SCHEMAS["training_runs"])
        )
        return replace(
            self, run_metrics=metrics.coalesce(1), training_runs=runs.coalesce(1)
        )

    def with_version(
        self,
        model: Model,
        run_id: str,
        metrics: Mapping[str, Any],
        stage: str,
        model_name: str = policy.MODEL_NAME,
    ) -> Registry:
        """Return a copy with a boosted model added as the next version; others are unchanged."""
        if not model.log_odds or model.classes is not None:
            raise ValueError(
                "The registry stores only boosted models on the standard features"
            )
        spark = self.model_versions.sparkSession
        max_version_id, max_version_no, max_tree_id = self.model_versions.agg(
            F.greatest(
                F.max("version_id"), self.model_trees.agg(F.max("version_id")).scalar()
            ),
            F.max(F.when(F.col("model_name") == model_name, F.col("version_no"))),
            self.model_trees.agg(F.max("tree_id")).scalar(),
        ).first()
        version = {
            "version_id": (max_version_id or 0) + 1,
            "model_name": model_name,
            "version_no": (max_version_no or 0) + 1,
            "stage": stage,
            "aliases": [],
            "run_id": run_id,
            "created_at": current_utc_time(),
            "features": list(model.features),
            "metrics_json": json.dumps(dict(metrics)),
        }
        trees = model.tree_table(spark).select(
            F.col("tree_no").cast("bigint") + (max_tree_id or 0),
            F.lit(version["version_id"]).cast("bigint"),
            "tree_no",
            "nodes",
        )
        version_df = create_small_dataframe(
            spark, [version], TABLE_SCHEMAS["model_versions"]
        )
        versions = self.model_versions.union(version_df)
        trees = self.model_trees.union(trees)
        return replace(self, model_versions=versions, model_trees=trees)


def serving_model(
    spark: SparkSession, source: str, model_name: str = policy.MODEL_NAME
) -> Model:
    """Load the production model from the registry at ``source``."""
    return Registry.read(spark, source).serving_model(model_name)

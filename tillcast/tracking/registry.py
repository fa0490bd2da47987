"""Model registry that tracks saved forecasters by name, version and alias."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, explode, max_by

from tillcast.models import FittedModel
from tillcast.runtime import create_small_dataframe
from tillcast.sources import files
from tillcast.sources.stored_table import append, read_or_empty
from tillcast.sources.tables import MODEL_ARTIFACTS
from tillcast.tracking.rankings import DEFAULT_ALIAS
from tillcast.tracking.runs import stable_id

MANIFEST_SCHEMA = f"{MODEL_ARTIFACTS.schema}, version int, location string"

BEST_MODEL = "best-model"
CANDIDATE = (DEFAULT_ALIAS, "candidate")
PRODUCTION = (DEFAULT_ALIAS, "production")

# Serialises version assignment across threads that publish concurrently.
_manifest_lock = threading.Lock()


class UnknownModelError(LookupError):
    """Raised when no registered version matches the requested name and alias."""


@dataclass(frozen=True)
class ModelVersion:
    """A single manifest entry."""

    name: str
    version: int
    path: str
    metadata: dict[str, Any]

    def load(self, spark: SparkSession) -> FittedModel:
        """Load the saved forecaster."""
        return FittedModel.load(spark, self.path)


@dataclass(frozen=True)
class Registry:
    """The model registry of an output folder.

    A model is saved to its own folder first, then registered by adding a single file to the append-only manifest.
    A partially saved model can therefore never be resolved, and registered versions are immutable.
    """

    spark: SparkSession
    folder: str

    def publish(
        self,
        model: FittedModel,
        names: Mapping[str, Sequence[str]],
        metadata: Mapping[str, Any] | None = None,
        run_id: int | None = None,
    ) -> None:
        """Save `model` once and register it as the next version of each name. `names` maps each name to its aliases."""
        metadata = dict(metadata or {})
        location = f"models/{uuid.uuid4().hex}"
        model.save(self.spark, f"{self.folder}/{location}")
        files.write_json(
            self.spark, f"{self.folder}/{location}/metadata.json", metadata
        )
        with _manifest_lock:
            self._register(location, names, json.dumps(metadata), run_id)

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per model name and version."""
        return read_or_empty(self.spark, self._manifest_path, MANIFEST_SCHEMA)

    def holds(self, name: str) -> bool:
        """Return whether any version of `name` is registered."""
        return not self.manifest().filter(col("artifact_name") == name).isEmpty()

    def runs_by_alias(self, name: str) -> dict[str, int | None]:
        """Map each alias of `name` to the run ID of the version it points to."""
        aliases = (
            self.manifest()
            .filter(col("artifact_name") == name)
            .withColumn("alias", explode("aliases"))
        )
        return dict(aliases.groupBy("alias").agg(max_by("run_id", "version")).collect())

    def resolve(self, name: str, alias: str = DEFAULT_ALIAS) -> ModelVersion:
        """Return the highest version of `name` tagged with `alias`."""
        matches = self.manifest().filter(
            (col("artifact_name") == name) & array_contains("aliases", alias)
        )
        entry = matches.orderBy(
            desc("version"), desc("logged_at"), desc("artifact_id")
        ).first()
        if entry is None:
            raise UnknownModelError(
                f"no model {name}:{alias} is registered in {self.folder}"
            )
        return ModelVersion(
            name,
            entry.version,
            f"{self.folder}/{entry.location}",
            json.loads(entry.metadata_json),
        )

    def restore(self, name: str, alias: str = DEFAULT_ALIAS) -> FittedModel:
        """Load the forecaster registered under `name` and `alias`, ready to score raw requests."""
        return self.resolve(name, alias).load(self.spark)

    def _register(
        self,
        location: str,
        names: Mapping[str, Sequence[str]],
        metadata: str,
        run_id: int | None,
    ) -> None:
        existing = (
            self.manifest()
            .filter(col("artifact_name").isin(list(names)))
            .groupBy("artifact_name")
        )
        next_versions = dict.fromkeys(names, 0) | dict(
            existing.agg(F.max("version") + 1).collect()
        )
        aliases = {
            name: requested or [DEFAULT_ALIAS] for name, requested in names.items()
        }
        now = datetime.now(UTC)
        entries = [
            (
                stable_id(name, location),
                name,
                run_id,
                aliases[name],
                metadata,
                now,
                next_versions[name],
                location,
            )
            for name in names
        ]
        append(
            create_small_dataframe(self.spark, entries, MANIFEST_SCHEMA).coalesce(1),
            self._manifest_path,
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/{MODEL_ARTIFACTS.name}.parquet"

"""Common forecaster interfaces: fitting on a `Panel`, predicting from raw requests, and model persistence."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from dataclasses import dataclass, fields
from pkgutil import resolve_name
from typing import Any, ClassVar, Protocol

from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.panel import Panel
from tillcast.runtime import map_concurrently
from tillcast.sources import files

_DESCRIPTION = "model.json"
_PICKLED = "pickle"


class NotFittedError(RuntimeError):
    """Raised when a folder does not contain a fully saved, fitted model."""


class FittedModel(ABC):
    """Base class for fitted forecasters. Subclasses are dataclasses.

    State that grows with the data is held in DataFrame fields and saved as Parquet, and MLlib models use their own
    writers. All other fields are plain values whose size is fixed by the settings, and are saved as JSON. Only custom
    models that are not `MLWritable` are pickled; load those only from a trusted folder.
    """

    _kinds: ClassVar[dict[str, type[FittedModel]]] = {}

    def __init_subclass__(cls) -> None:
        FittedModel._kinds[cls.__name__] = cls

    @abstractmethod
    def predict(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per distinct request, with all its columns and the forecast `yhat`.

        Requests must have `store`, `dept`, `ds` and `is_holiday`, and need no preprocessing. Extra columns, such as the
        caller's row number, are passed through.
        """

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The metadata file is written last and acts as the completion marker."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        tables = {
            name: value
            for name, value in values.items()
            if isinstance(value, DataFrame)
        }
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )
        models = {
            name: value
            for name, value in values.items()
            if isinstance(value, Transformer)
        }
        metadata = {
            "kind": type(self).__name__,
            "tables": {name: df.schema.jsonValue() for name, df in tables.items()},
            "models": {
                name: save_transformer(spark, model, f"{folder}/{name}")
                for name, model in models.items()
            },
            "values": {
                name: value
                for name, value in values.items()
                if name not in tables | models
            },
        }
        files.write_json(spark, f"{folder}/{_DESCRIPTION}", metadata)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> FittedModel:
        """Load a model of any type from a folder written by `save`."""
        if not files.exists(spark, f"{folder}/{_DESCRIPTION}"):
            raise NotFittedError(f"{folder} holds no fitted model")
        metadata = files.read_json(spark, f"{folder}/{_DESCRIPTION}")
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/{name}"
            )
            for name, schema in metadata["tables"].items()
        }
        type_tags = metadata["models"]
        models = {
            name: load_transformer(spark, type_tag, f"{folder}/{name}")
            for name, type_tag in type_tags.items()
        }
        return FittedModel._kinds[metadata["kind"]](
            **tables, **models, **metadata["values"]
        )


@dataclass(frozen=True)
class ChainModel(FittedModel):
    """Wraps a fitted `pyspark.ml` forecasting pipeline so it can be registered and served like any other model."""

    chain: Transformer

    def predict(self, requests_df: DataFrame) -> DataFrame:
        """Run the requests through all pipeline stages."""
        return self.chain.transform(requests_df)


class Forecaster(Protocol):
    """A reusable model configuration; each fit is independent of earlier ones."""

    def fit(self, panel: Panel) -> FittedModel:
        """Fit a model using only the data in `panel`."""

    def settings(self) -> dict[str, Any]:
        """Return the settings as plain values for run tracking."""


def save_transformer(spark: SparkSession, model: Transformer, path: str) -> str:
    """Save an MLlib model and return the type tag that `load_transformer` needs to load it."""
    if isinstance(model, MLWritable):
        model.write().session(spark).save(path)
        return f"{type(model).__module__}:{type(model).__qualname__}"
    files.write_bytes(spark, path, cloudpickle.dumps(model))
    return _PICKLED


def load_transformer(spark: SparkSession, type_tag: str, path: str) -> Transformer:
    """Load a model saved by `save_transformer`."""
    if type_tag == _PICKLED:
        return pickle.loads(files.read_bytes(spark, path))
    return resolve_name(type_tag).read().session(spark).load(path)

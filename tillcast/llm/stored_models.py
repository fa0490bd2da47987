"""Fitted classifiers as small Parquet tables, so that a model is fitted once and scores every later crawl alike.

A model is a dataclass of arrays, dictionaries of arrays and plain values. Each array is a row in NumPy's own format and
the rest is JSON, so loading a model never runs code.
"""

from __future__ import annotations

import io
import json
from dataclasses import fields
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tillcast.runtime import create_small_dataframe

_SCHEMA = "name string, content binary"
_DESCRIPTION = "description"
# Stands for an array in the JSON. No tag, class or weight has a name with a blank in it.
_ARRAY_KEY = "stored array"


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Write `LanguageFilters`, a `BlockLabeller` or a `ToxicityModel` to a new `folder`, anywhere Spark can write."""
    rows: dict[str, bytes] = {}

    def set_aside(array: np.ndarray) -> dict[str, str]:
        name, buffer = f"array-{len(rows)}", io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        rows[name] = buffer.getvalue()
        return {_ARRAY_KEY: name}

    values = {field.name: getattr(model, field.name) for field in fields(model)}
    rows[_DESCRIPTION] = json.dumps(
        {"kind": type(model).__name__, "values": values}, default=set_aside
    ).encode()
    create_small_dataframe(spark, rows.items(), _SCHEMA).coalesce(1).write.parquet(
        folder, compression="zstd"
    )


def load_model[Model](spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The model that `save_model` wrote, exactly as it was. A model of another `kind` is refused."""
    rows = dict(spark.read.schema(_SCHEMA).parquet(folder).collect())
    if _DESCRIPTION not in rows:
        raise FileNotFoundError(f"{folder} holds no finished model")

    def restore(entry: dict[str, Any]) -> Any:
        return (
            np.load(io.BytesIO(rows[entry[_ARRAY_KEY]]), allow_pickle=False)
            if _ARRAY_KEY in entry
            else entry
        )

    description = json.loads(rows[_DESCRIPTION], object_hook=restore)
    if description["kind"] != kind.__name__:
        raise TypeError(
            f"{folder} holds a {description['kind']}, not a {kind.__name__}"
        )
    values = description["values"].items()
    return kind(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values
        }
    )

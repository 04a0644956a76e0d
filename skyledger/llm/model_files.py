"""Save and load fitted classifiers so that later jobs score new documents consistently.

A model is a dataclass of arrays, numbers, tuples and nested dataclasses. It is stored as a Parquet
table with one array per field. Pickle is not used, so loading a model cannot execute arbitrary code.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import TypeVar, get_origin

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.types import BinaryType, StringType, StructType

from skyledger.runtime import create_lookup_table

Model = TypeVar("Model")

_MODEL_SCHEMA = StructType().add("name", StringType()).add("array", BinaryType())


def save_classifier(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``LanguageModel`` or ``QualityModel`` to a new directory on any Spark filesystem."""
    create_lookup_table(
        spark, _serialise_fields(model, type(model).__name__), _MODEL_SCHEMA
    ).write.parquet(path)


def load_classifier(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the ``model_class`` instance that ``save_classifier`` wrote to ``path``."""
    serialised = dict(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    try:
        return _deserialise_fields(model_class, model_class.__name__, serialised)
    except KeyError as exc:
        raise ValueError(f"{path} holds no {exc.args[0]}") from None


def _serialise_fields(value: object, name: str) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _serialise_fields(
                getattr(value, field.name), f"{name}.{field.name}"
            )
    else:
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialise_fields(cls: type, name: str, serialised: Mapping[str, bytes]):
    if is_dataclass(cls):
        return cls(
            *(
                _deserialise_fields(field.type, f"{name}.{field.name}", serialised)
                for field in fields(cls)
            )
        )
    array = np.load(io.BytesIO(serialised[name]), allow_pickle=False)
    if get_origin(cls) is tuple:
        return tuple(array if array.ndim > 1 else array.tolist())
    return array if cls is np.ndarray else array.item()

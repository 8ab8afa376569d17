"""Persistence for models fitted on a `Grid`, so that later jobs can apply or extend them.

Codes need their codebooks to be decoded, and whitened vectors are only comparable under the same
whitener. Each model is stored at full precision as one JSON file on any file system Spark supports.
"""

import json
from dataclasses import asdict
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from hireledger.llm.grid import Grid
from hireledger.sources.files import Location


class Saveable:
    """JSON persistence mixin for dataclasses that hold a `grid`, numbers and arrays."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model atomically. Fails if `model_dir` already has a model of this type."""
        payload = json.dumps(asdict(self), default=_as_json)
        Location(spark, model_dir).create_text(self._file_name(), payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        location = Location(spark, model_dir)
        if not location.holds(cls._file_name()):
            raise FileNotFoundError(f"no {cls._file_name()} in {model_dir}")
        fields = json.loads(
            location.read_text(cls._file_name()), object_hook=_from_json
        )
        return cls(**fields | {"grid": Grid(**fields["grid"])})

    @classmethod
    def _file_name(cls) -> str:
        return f"{cls.__name__.lower()}.json"


def _as_json(array: np.ndarray) -> dict:
    return {
        "dtype": array.dtype.name,
        "shape": array.shape,
        "values": array.ravel().tolist(),
    }


def _from_json(fields: dict) -> dict | np.ndarray:
    if "dtype" not in fields:
        return fields
    return np.array(fields["values"], fields["dtype"]).reshape(fields["shape"])

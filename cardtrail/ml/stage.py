"""Base class and persistence helpers for this package's ML pipeline stages."""

from __future__ import annotations

import json
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWriter,
    MLWritable,
)

from cardtrail.storage.files import SharedFolder


def declare_param(name: str, doc: str) -> Param:
    """Declare a class-level ``Param`` for a pipeline stage."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, MLWritable):
    """Base pipeline stage that accepts its params as keyword arguments and supports saving and loading them.

    ``tables`` maps DataFrame attribute names to their schemas. These DataFrames are saved alongside the params.
    """

    defaults: dict[str, Any] = {}
    tables: dict[str, str] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def settings(self) -> dict[str, Any]:
        """Return all param values, keyed by name."""
        return {param.name: value for param, value in self.extractParamMap().items()}

    def write(self) -> StageWriter:
        """Return a writer that saves the stage's params and tables."""
        return StageWriter(self)

    @classmethod
    def read(cls) -> StageReader:
        """Return a reader that loads a stage saved with ``write``."""
        return StageReader(cls)


class StageReader(DefaultParamsReader):
    """Loads a stage's params with Spark's default reader, then loads its tables."""

    def load(self, path: str) -> Stage:
        stage = super().load(path)
        for name, schema in stage.tables.items():
            setattr(
                stage,
                name,
                self.sparkSession.read.schema(schema).parquet(f"{path}/{name}"),
            )
        return stage


class StageWriter(DefaultParamsWriter):
    """Saves a stage, writing Spark's one-line metadata file directly to avoid launching a job and Python workers."""

    def saveImpl(self, path: str) -> None:
        stage = self.instance
        for name in stage.tables:
            getattr(stage, name).write.parquet(f"{path}/{name}")
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": stage.settings(),
            "defaultParamMap": {},
        }
        SharedFolder(self.sparkSession, path).write_text(
            "metadata/part-00000", json.dumps(metadata)
        )

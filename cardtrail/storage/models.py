"""Versioned model storage with atomic commits, so a partially saved model is never loaded."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count, takewhile
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable
from pyspark.sql import SparkSession

from cardtrail.storage.files import SharedFolder

M = TypeVar("M", bound=MLReadable)


class ModelStore:
    """A directory with one immutable subdirectory per model version.

    Each stage of a ``PipelineModel`` is saved separately in Spark ML's native format.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether a committed model version exists."""
        return bool(self._folder.committed())

    def save(self, model: MLWritable) -> None:
        """Save the model as a new version."""
        version_number = max(
            (int(name.partition(".")[0]) + 1 for name in self._folder.committed()),
            default=0,
        )
        version = f"{version_number:06d}.{uuid.uuid4().hex}"
        for index, stage in enumerate(
            model.stages if isinstance(model, PipelineModel) else [model]
        ):
            stage.write().session(self._spark).save(
                f"{self._folder.path}/{version}/stage-{index}"
            )
        self._folder.commit(version)

    def load(self, model_class: type[M]) -> M:
        """Load the latest committed version."""
        if not (versions := self._folder.committed()):
            raise FileNotFoundError(f"no model is saved at {self._folder.path}")
        stage_dirs = takewhile(
            self._folder.exists, (f"{versions[-1]}/stage-{index}" for index in count())
        )
        paths = [f"{self._folder.path}/{stage_dir}" for stage_dir in stage_dirs]
        if model_class is PipelineModel:
            return PipelineModel(
                [
                    DefaultParamsReader.loadParamsInstance(path, self._spark)
                    for path in paths
                ]
            )
        return model_class.read().session(self._spark).load(paths[0])

    def load_or_fit(self, model_class: type[M], fit: Callable[[], MLWritable]) -> M:
        """Load the latest version, first saving the result of ``fit`` if none exists. Always reads from storage."""
        if not self.exists():
            self.save(fit())
        return self.load(model_class)

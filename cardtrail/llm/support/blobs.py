"""Binary file I/O on shared storage from within Spark tasks."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from cardtrail.storage.files import SharedFolder


@dataclass(frozen=True)
class BlobFolder:
    """A folder on an Arrow-supported file system: a shared mount, HDFS, S3, Google Cloud Storage or Azure.

    Each task attempt writes to unique file names. Readers look up the names in a table committed by Spark, so they
    never see partial files left by a lost executor.
    """

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> BlobFolder:
        """Return the folder at ``path``, as resolved by Spark."""
        return cls(re.sub(r"^s3[an]:", "s3:", SharedFolder(spark, path).uri()))

    def create(self, number: int, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file for this task and return its name and stream. Names sort by partition, then by ``number``."""
        name = f"part-{TaskContext.get().partitionId():010d}-{number:06d}-{uuid.uuid4().hex}{suffix}"
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        return name, filesystem.open_output_stream(f"{folder}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{folder}/{name}")

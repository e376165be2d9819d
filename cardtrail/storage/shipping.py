"""Distribute this library to executors so Python workers can import it without installing it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cardtrail.storage.files import TemporaryFolder
from cardtrail.storage.scratch import get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "cardtrail-sources.zip"

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and distribute them to all current and future executors, once per application.

    No-op if the library was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    temp_dir.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{temp_dir.uri()}/{_ARCHIVE_NAME}")
    _shipped_app_ids.add(sc.applicationId)

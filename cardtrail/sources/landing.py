"""Landing table for exactly-once ingestion of raw files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.frames import union_all
from cardtrail.schema import Roles
from cardtrail.skew.joins import filter_by_keys
from cardtrail.sources.deliveries import (
    DECODERS,
    FILE_METADATA_COLUMNS,
    is_manifest_entry,
)
from cardtrail.sources.splitting import VERDICT, is_readable
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import StoredTable

SOURCE = "source"

_ENTRY = "entry"
_RECEIPT, _RECORD = "receipt", "record"

# Far more tasks than Spark can run in one job.
_MAX_TASKS = 2**23


class LandingTable:
    """Stores the typed records of all loaded files, with their manifest entries in a separate partition.

    Each load commits its records and manifest entries in one write. After an interruption, a file is either fully
    loaded and in the manifest, or neither, and the next load processes exactly the files missing from the manifest.
    """

    def __init__(self, spark: SparkSession, path: str, roles: Roles = Roles()):
        self._table = StoredTable(spark, path, partition_by=[_ENTRY])
        self._row_id = roles.row_id

    def load(
        self,
        raw_files: Mapping[str, DataFrame],
        decoders: Mapping[str, Callable[[DataFrame], DataFrame]] = DECODERS,
        label: str = "",
    ) -> LandingTable:
        """Load the files that are not yet in the manifest. ``raw_files`` and ``decoders`` are keyed by source.

        Every record gets a unique row ID, which is assigned at write time and never changes.
        """
        decoded = union_all(
            decoders[source](self._unseen(source, files)).select(
                F.lit(source).alias(SOURCE), "*"
            )
            for source, files in raw_files.items()
        )
        metadata_columns = {
            self._row_id: self._new_ids(),
            _ENTRY: F.when(is_manifest_entry(), _RECEIPT).otherwise(_RECORD),
        }
        self._table.append(decoded.withColumns(metadata_columns), label)
        return self

    def records(self) -> DataFrame:
        """Return all loaded records."""
        return self._entries(_RECORD).drop(*VERDICT)

    def receipts(self) -> DataFrame:
        """Return one manifest entry per file or archive member, with its ``status``, ``reason`` and ``record_count``."""
        entries = self._entries(_RECEIPT)
        return entries.select(
            SOURCE,
            *(name for name in FILE_METADATA_COLUMNS if name in entries.columns),
            *VERDICT,
        )

    def set_aside(self) -> DataFrame:
        """Return the manifest entries of files and archive members quarantined as unreadable."""
        return self.receipts().filter(~is_readable()).drop("record_count")

    def report(self) -> LandingTable:
        """Log a warning with the number of quarantined files by status, if there are any."""
        if counts := sorted(self.set_aside().groupBy("status").count().collect()):
            summary = ", ".join(f"{count} {status}" for status, count in counts)
            logging.getLogger(__name__).warning(
                "set aside %s; the reasons are kept in %s", summary, self._table.path
            )
        return self

    def _entries(self, entry_type: str) -> DataFrame:
        return self._table.read().filter(F.col(_ENTRY) == entry_type).drop(_ENTRY)

    def _unseen(self, source: str, files: DataFrame) -> DataFrame:
        if not self._table.exists():
            return files
        # Anti-join only the IDs against the manifest, which mostly avoids reading the content of already loaded files.
        new_file_ids = files.select("file_id").join(
            self.receipts().filter(F.col(SOURCE) == source), "file_id", "left_anti"
        )
        return materialize(
            filter_by_keys(files, materialize(new_file_ids), ["file_id"])
        )

    def _new_ids(self) -> Column:
        """Generate unique row IDs greater than all existing ones.

        ``monotonically_increasing_id`` alone would consume 2 ** 33 IDs per task on every load. Interleaving IDs across
        tasks exhausts the ID space far more slowly.
        """
        index_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        return (
            self._highest_id()
            + 1
            + index_in_partition * _MAX_TASKS
            + F.spark_partition_id()
        )

    def _highest_id(self) -> int:
        if not self._table.exists():
            return -1
        max_id = F.coalesce(F.max(self._row_id), F.lit(-1))
        # The max manifest ID comes from the latest load, so filtering on it lets the scan skip all earlier loads.
        (max_manifest_id,) = self._entries(_RECEIPT).agg(max_id).first()
        return (
            self._table.read()
            .filter(F.col(self._row_id) >= max_manifest_id)
            .agg(max_id)
            .first()[0]
        )

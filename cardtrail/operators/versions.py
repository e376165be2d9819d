"""Deduplicate and merge change feeds in which each message is a full version of a transaction.

The latest version is the one with the greatest ``sent_at``, with ties broken by the greatest ``message_id``. Duplicate
and out-of-order messages do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import named
from cardtrail.schema import Roles
from cardtrail.skew.joins import filter_by_keys
from cardtrail.storage.table import StoredTable

MESSAGE_ID, SENT_AT = "message_id", "sent_at"
ORIGIN, REPLACED = "origin", "replaced"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def version() -> Column:
    """Return the sort key that orders the versions of a transaction."""
    return F.struct(SENT_AT, MESSAGE_ID)


def latest_version_struct(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that selects ``columns`` from the latest version as a struct."""
    return F.max_by(F.struct(*map(named, columns)), version())


def latest_versions(feed_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the latest message per transaction. Older versions are dropped before the shuffle where possible."""
    latest_struct = latest_version_struct(feed_df.drop(roles.row_id).columns).alias(
        "_winner"
    )
    return (
        feed_df.groupBy(roles.row_id)
        .agg(latest_struct)
        .select(roles.row_id, "_winner.*")
    )


def add_baseline_version(history_df: DataFrame) -> DataFrame:
    """Add null version columns to historical rows so that any feed message supersedes them."""
    return history_df.withColumns(
        {
            MESSAGE_ID: F.lit(None).cast("long"),
            SENT_AT: F.lit(None).cast("timestamp_ntz"),
        }
    )


def current_state(
    history_df: DataFrame, feed_df: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Return the history with the feed's latest versions upserted. Only upserted rows have a ``message_id``."""
    latest_df = latest_versions(
        feed_df.select(*map(named, history_df.columns), MESSAGE_ID, SENT_AT), roles
    )
    return add_baseline_version(
        history_df.join(feed_df.select(roles.row_id), roles.row_id, "left_anti")
    ).unionByName(latest_df)


def newer_versions(
    target_df: DataFrame, feed_df: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Return the latest messages that are new or supersede a target row, with that row in the ``replaced`` struct."""
    affected_df = filter_by_keys(target_df, feed_df, [roles.row_id])
    existing_df = affected_df.select(
        roles.row_id, version().alias("_rival"), F.struct("*").alias(REPLACED)
    )
    joined_df = latest_versions(feed_df, roles).join(existing_df, roles.row_id, "left")
    return joined_df.filter(
        F.col("_rival").isNull() | (version() > F.col("_rival"))
    ).drop("_rival")


def init_history_table(table: StoredTable, history_df: DataFrame) -> None:
    """Initialize the ``merge_feed`` target table from the history if it does not exist yet."""
    if not table.exists():
        table.replace(add_baseline_version(history_df).withColumn(ORIGIN, F.lit(KEPT)))


def merge_feed(table: StoredTable, feed_df: DataFrame, roles: Roles = Roles()) -> None:
    """Upsert each transaction's latest version if it is newer than the stored one. The merge is idempotent.

    ``origin`` is set to ``updated`` for transactions from the initial history and ``inserted`` for all others.
    """
    target_df = table.read()
    changes_df = newer_versions(
        target_df.select(roles.row_id, MESSAGE_ID, SENT_AT, ORIGIN), feed_df, roles
    )
    origin = F.when(F.col(REPLACED)[ORIGIN].isin(KEPT, UPDATED), UPDATED).otherwise(
        INSERTED
    )
    table.upsert(
        changes_df.withColumn(ORIGIN, origin).select(*map(named, target_df.columns))
    )

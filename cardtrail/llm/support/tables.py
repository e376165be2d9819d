"""DataFrame helpers for document tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Groups are hash-partitioned, so each partition needs several groups to keep partition sizes balanced.
_GROUPS_PER_PARTITION = 4


def choose_group_count(
    spark: SparkSession, total_size: int, target_group_size: int
) -> int:
    """Return a group count that bounds the group size and gives every shuffle partition some work."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(total_size / target_group_size),
        _GROUPS_PER_PARTITION * num_partitions,
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_columns: Sequence[str]
) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row with the greatest values in ``order_columns``.

    The id column is checked for duplicates first, which avoids shuffling full rows when ids are already unique.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy(id_column)
        .agg(F.max_by(F.struct("*"), F.struct(*order_columns)).alias("row"))
        .select("row.*")
    )

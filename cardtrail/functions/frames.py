"""Helpers for creating, reshaping and partitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardtrail.functions.columns import quoted


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted statistics, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def only(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, ignoring duplicates in ``names``."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def stack_columns(
    columns: Mapping[str | int, Column], key_col: str, value_col: str
) -> Column:
    """Build a generator expression that unpivots ``columns`` into one (``key_col``, ``value_col``) row per entry."""
    stack_args = [
        arg for key, column in columns.items() for arg in (F.lit(key), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(key_col, value_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep the cluster fully utilised."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a scan to at most ``get_target_task_count`` partitions, limiting the partial results to merge."""
    return df.coalesce(get_target_task_count(df.sparkSession))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has at most half as many partitions as cores. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df

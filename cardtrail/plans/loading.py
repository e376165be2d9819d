"""Jobs for ingesting, validating and inferring the schema of raw export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cardtrail.functions.frames import union_all
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CORE_COLUMNS,
    TIME,
    TXN_ID,
    store_path,
)
from cardtrail.schema import RECORD_SCHEMA
from cardtrail.sources.deliveries import (
    DECODERS,
    RECORD_NO,
    decode_archives,
    decode_json_lines,
    validate,
)
from cardtrail.sources.inference import infer_csv_fields, infer_json_fields
from cardtrail.sources.landing import SOURCE, LandingTable
from cardtrail.sources.tables import read_table

_TABLES = {"csv": "csv_files", "json": "json_files", "zip": "zip_archives"}


def load_csv_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed landing table, quarantining unreadable files."""
    landing = LandingTable(spark, store_path(spark, store, "csv_landing")).load(
        _read_raw_files(spark, data_dir, "csv")
    )
    return landing.report().records().select("file_id", RECORD_NO, *RECORD_SCHEMA.names)


def load_json_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the JSON Lines exports into a typed landing table, quarantining any file with a malformed line.

    The nested ``terminal`` and ``tags`` fields that some senders include are kept as JSON strings.
    """
    schema = (
        StructType(list(RECORD_SCHEMA))
        .add("terminal", StringType())
        .add("tags", StringType())
    )
    landing = LandingTable(spark, store_path(spark, store, "json_landing"))
    landing.load(
        _read_raw_files(spark, data_dir, "json"),
        {"json": partial(decode_json_lines, schema=schema)},
    )
    return landing.report().records().select("file_id", RECORD_NO, *schema.names)


def load_zip_archives(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the first member of each ZIP archive into a typed landing table, quarantining unreadable archives."""
    landing = LandingTable(spark, store_path(spark, store, "zip_landing")).load(
        _read_raw_files(spark, data_dir, "zip")
    )
    return landing.report().records().select("file_id", RECORD_NO, *RECORD_SCHEMA.names)


def load_zip_all_members(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load every readable member of each archive, and record a reason for each skipped archive or member."""
    landing = LandingTable(spark, store_path(spark, store, "member_landing"))
    landing.load(
        _read_raw_files(spark, data_dir, "zip"),
        {"zip": partial(decode_archives, all_members=True)},
    )
    return (
        landing.report()
        .records()
        .select("file_id", "member_no", RECORD_NO, "member_name", *RECORD_SCHEMA.names)
    )


def ingest_all_sources(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest all three formats into one landing table with stable row IDs. Reruns load only new files."""
    return (
        _ingest(spark, data_dir, store)
        .records()
        .select(SOURCE, "file_id", RECORD_NO, TXN_ID, *CORE_COLUMNS)
    )


def set_aside_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest all three formats and list the quarantined files, each with an actionable reason for its sender."""
    return (
        _ingest(spark, data_dir, store)
        .set_aside()
        .select(SOURCE, "file_id", "file_name", "status", "reason")
    )


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file before loading, and count its records with a missing account, timestamp or amount."""
    required_schema = StructType(
        [RECORD_SCHEMA[name] for name in (ACCOUNT, TIME, AMOUNT)]
    )
    decoded_df = union_all(
        DECODERS[source](files_df, required_schema).withColumn(SOURCE, F.lit(source))
        for source, files_df in _read_raw_files(spark, data_dir, *_TABLES).items()
    )
    return validate(decoded_df, [SOURCE, "file_id"], required_schema.names).drop(
        "reason"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types across all CSV exports, with counts that show why a column is not numeric."""
    return infer_csv_fields(read_table(spark, data_dir, _TABLES["csv"]))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of all JSON Lines exports, reporting conflicts between senders."""
    return infer_json_fields(read_table(spark, data_dir, _TABLES["json"]))


def _read_raw_files(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    return {source: read_table(spark, data_dir, _TABLES[source]) for source in sources}


def _ingest(spark: SparkSession, data_dir: str, store: str | None) -> LandingTable:
    return (
        LandingTable(spark, store_path(spark, store, "landing"))
        .load(_read_raw_files(spark, data_dir, *_TABLES))
        .report()
    )

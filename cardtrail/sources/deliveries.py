"""Decode raw files into typed records and one manifest entry per file.

Records have a 1-based ``record_no``. A manifest entry has ``record_no`` 0 and holds the file's ``status``, the failure
``reason`` if it is unreadable, and its ``record_count``. Both are produced in one pass so they can be written together.

Loading is all-or-nothing per file. A value that cannot be cast to its type becomes null without failing the file.
Source files use camelCase versions of the declared schema's column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardtrail.functions.columns import all_not_null
from cardtrail.functions.parsing import camel_case, parse_as
from cardtrail.schema import RECORD_SCHEMA
from cardtrail.sources.csv_text import NULL_TOKENS, CsvFormat
from cardtrail.sources.json_lines import JsonFields
from cardtrail.sources.splitting import (
    OFFSET,
    VERDICT,
    is_readable,
    split_archives,
    split_files,
)

RECORD_NO = "record_no"
FILE_METADATA_COLUMNS = ("file_id", "file_name", "member_no", "member_name")


def decode_csv(
    files: DataFrame,
    schema: StructType = RECORD_SCHEMA,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Decode CSV files into records and manifest entries."""
    csv_format = CsvFormat([camel_case(name) for name in schema.names], null_tokens)
    return to_typed_entries(split_files(files, csv_format), csv_format, schema)


def decode_json_lines(
    files: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Decode JSON Lines files into records and manifest entries."""
    json_format = _json_fields(schema)
    return to_typed_entries(split_files(files, json_format), json_format, schema)


def decode_archives(
    archives: DataFrame, schema: StructType = RECORD_SCHEMA, all_members: bool = False
) -> DataFrame:
    """Decode zipped JSON Lines into records and manifest entries, reading each archive's first member or all members."""
    json_format = _json_fields(schema)
    return to_typed_entries(
        split_archives(archives, json_format, all_members), json_format, schema
    )


DECODERS = {"csv": decode_csv, "json": decode_json_lines, "zip": decode_archives}


def to_typed_entries(
    split_df: DataFrame, text_format: CsvFormat | JsonFields, schema: StructType
) -> DataFrame:
    """Explode split files into manifest entries and records, casting the format's selected fields to ``schema``."""
    manifest_entry = F.array(
        F.lit(None).cast(split_df.schema["records"].dataType.elementType)
    )
    records = F.when(is_readable(), F.col("records")).otherwise(F.array())
    is_first_chunk = F.col(OFFSET) == 0
    entries = F.when(is_first_chunk, F.concat(manifest_entry, records)).otherwise(
        records
    )
    record_no = F.col("_place") + F.when(is_first_chunk, 0).otherwise(F.col(OFFSET) + 1)
    exploded = split_df.select(
        "*", F.posexplode(entries).alias("_place", "_record")
    ).withColumns(
        {
            RECORD_NO: record_no.cast("long"),
            "_wanted": text_format.wanted(F.col("_record")),
        }
    )
    text_columns = {
        f"_text{i}": text_format.text(F.col("_wanted"), i) for i in range(len(schema))
    }
    return exploded.withColumns(text_columns).select(
        *(name for name in FILE_METADATA_COLUMNS if name in split_df.columns),
        RECORD_NO,
        *(F.when(is_manifest_entry(), F.col(name)).alias(name) for name in VERDICT),
        *(
            parse_as(F.col(name), field.dataType).alias(field.name)
            for name, field in zip(text_columns, schema)
        ),
    )


def is_manifest_entry() -> Column:
    """Return a predicate on decoded rows that is true for manifest entries and false for records."""
    return F.col(RECORD_NO) == 0


def validate(
    decoded: DataFrame, file_keys: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return each file's status columns and ``incomplete_count``, the number of records missing a ``required`` value."""
    incomplete_count = F.count_if(~is_manifest_entry() & ~all_not_null(required))
    return decoded.groupBy(*file_keys).agg(
        *(F.max(name).alias(name) for name in VERDICT),
        F.when(F.max("record_count").isNotNull(), incomplete_count).alias(
            "incomplete_count"
        ),
    )


def _json_fields(schema: StructType) -> JsonFields:
    return JsonFields(map(camel_case, schema.names))

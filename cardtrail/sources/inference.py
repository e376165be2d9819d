"""Infer field names and types across all readable files, with the value counts supporting each inferred type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardtrail.functions.columns import total
from cardtrail.functions.parsing import BOOLEAN_PATTERN, NUMBER_PATTERN, parse_as
from cardtrail.sources.csv_text import CsvFormat
from cardtrail.sources.json_lines import STRING_PREFIX, JsonEntries
from cardtrail.sources.splitting import is_readable, split_files
from cardtrail.storage.scratch import materialize

# A field gets the first type that covers all its observed value kinds, falling back to string.
_KINDS_BY_TYPE = {
    "bigint": ("integer",),
    "double": ("integer", "number"),
    "boolean": ("boolean",),
    "nested": ("nested",),
}


def infer_csv_fields(
    files: DataFrame, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Infer each CSV column's type and count its missing, integer, other numeric, boolean and text values.

    A column with no values is inferred as double, so it can hold nulls now and numbers later.
    """
    split_df = split_files(files, csv_format)
    # Prepend a null placeholder record so the columns of header-only files are included.
    entries = F.when(
        is_readable(), F.array_prepend("records", F.lit(None).cast("array<string>"))
    )
    names = F.array_distinct("header")
    positions = F.transform(
        names,
        lambda n: F.struct(n.alias("field"), F.array_position("header", n).alias("at")),
    )
    records = split_df.withColumn("_columns", positions).select(
        "_columns", F.explode(entries).alias("record")
    )
    # With a non-outer explode, Spark would infer a filter on the array size and reparse each file to evaluate it.
    cells = records.select(
        "record", F.posexplode_outer("_columns").alias("place", "column")
    )

    cell = F.get("record", F.col("column.at").cast("int") - 1)
    kind = (
        F.when(cell.isNull() | csv_format.is_missing(cell), None)
        .when(parse_as(cell, LongType()).isNotNull(), "integer")
        .when(cell.rlike(NUMBER_PATTERN), "number")
        .when(cell.rlike(BOOLEAN_PATTERN), "boolean")
        .otherwise("text")
    )
    is_first_cell = F.col("record").isNotNull() & (F.col("place") == 0)
    kinds = ("integer", "number", "boolean", "text")
    classified = cells.select(
        "column.field", kind.alias("kind"), is_first_cell.alias("first")
    )
    return _count_by_kind(classified, "missing", kinds, "double")


def infer_json_fields(files: DataFrame) -> DataFrame:
    """Infer each top-level key's type and count its absent, null, boolean, integer, number, string and nested values.

    If an object has duplicate keys, only the last value is counted.
    """
    split_df = split_files(files, JsonEntries())
    objects = split_df.select(
        F.explode(F.when(is_readable(), F.col("records"))).alias("record")
    )
    reversed_entries = objects.select(
        F.reverse(F.map_entries("record")).alias("entries")
    )
    cells = reversed_entries.select(
        F.col("entries.key").alias("keys"), "entries"
    ).select("keys", F.posexplode_outer("entries").alias("place", "entry"))

    key = F.col("entry.key")
    value = F.col("entry.value")
    position = F.col("place")
    kind = (
        F.when(key.isNull() | (F.array_position("keys", key) <= position), None)
        .when(value.isNull(), "null")
        .when(value.startswith(STRING_PREFIX), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{") | value.startswith("["), "nested")
        .when(parse_as(value, LongType()).isNotNull(), "integer")
        .otherwise("number")
    )
    is_first_cell = F.coalesce(position, F.lit(0)) == 0
    kinds = ("null", "boolean", "integer", "number", "string", "nested")
    classified = cells.select(
        F.substr(key, F.lit(2)).alias("field"),
        kind.alias("kind"),
        is_first_cell.alias("first"),
    )
    return _count_by_kind(classified, "absent", kinds, "string")


def _count_by_kind(
    cells: DataFrame, missing_label: str, kinds: Sequence[str], default_type: str
) -> DataFrame:
    """Count each field's cells by ``kind``, reporting the remaining records under ``missing_label``.

    Exactly one cell per record is flagged ``first``, which gives the total record count.
    """
    counts = {kind: F.col(f"n_{kind}") for kind in kinds}
    field_counts = materialize(
        cells.groupBy("field").agg(
            F.count_if("first").alias("records"),
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
        )
    )
    record_count = field_counts.agg(total("records")).first()[0]
    return field_counts.filter(F.col("field").isNotNull()).select(
        "field",
        _inferred_type(
            {kind: count for kind, count in counts.items() if kind != "null"},
            default_type,
        ),
        (record_count - sum(counts.values())).alias(f"n_{missing_label}"),
        *counts.values(),
    )


def _inferred_type(counts: Mapping[str, Column], default_type: str) -> Column:
    value_count = sum(counts.values())
    type_expr = F.when(value_count == 0, default_type)
    for type_name, kinds in _KINDS_BY_TYPE.items():
        type_expr = type_expr.when(
            value_count == sum(counts.get(kind, 0) for kind in kinds), type_name
        )
    return type_expr.otherwise("string").alias("inferred_type")

"""Read export files directly from cluster storage. A path may be a file, a directory, a glob or a list of these.

These readers are meant for trusted files of any size and fail fast on the first malformed record. To quarantine bad
files and continue, use ``read_raw_files`` with a ``LandingTable``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardtrail.functions.columns import named
from cardtrail.functions.frames import ensure_parallelism
from cardtrail.functions.parsing import parse_as
from cardtrail.sources.csv_chunks import read_record_chunks
from cardtrail.sources.csv_text import NULL_TOKENS, fields_of, split_records
from cardtrail.sources.deliveries import is_manifest_entry, to_typed_entries
from cardtrail.sources.inference import infer_json_fields
from cardtrail.sources.json_lines import (
    LINE_END_SENTINEL,
    JsonFields,
    is_blank,
    parse_object,
)
from cardtrail.sources.splitting import split_small_files
from cardtrail.sources.unzip import PIECE_BYTES, unzip
from cardtrail.storage.scratch import materialize

_INFERRED_TYPES = (LongType(), DoubleType(), BooleanType())


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    times: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """CSV files that share one header. Types come from ``schema``, by name, or are inferred from all values.

    The columns in ``times`` are parsed as wall-clock times. A record may be short, but one with more fields than the
    header is an error, and so is an open quote, whichever columns are read.
    """
    chunks = read_record_chunks(spark, path)
    names = _read_header(chunks)
    lines = chunks.select(
        "file",
        "has_header",
        F.posexplode(split_records(F.col("content"))).alias("place", "line"),
    )
    records = lines.filter("place > 0 OR NOT has_header").select(
        "file", fields_of(F.col("line")).alias("fields")
    )
    failure = F.raise_error(
        F.format_string(
            "%s cannot be read: a record has more fields than the header", "file"
        )
    )
    fields = F.when(F.size("fields") > len(names), failure).otherwise(F.col("fields"))
    validated = records.select(_force_evaluation(fields, "fields"))

    cells = {name: F.get("fields", index) for index, name in enumerate(names)}
    raw_df = validated.select(
        *(
            F.when(~cell.isin(list(null_tokens)), cell).alias(name)
            for name, cell in cells.items()
        )
    )
    types = (
        {field.name: field.dataType for field in schema}
        if schema
        else _infer_types(raw_df)
    )
    types |= dict.fromkeys(times, TimestampNTZType())
    return raw_df.select(
        *(parse_as(named(name), dtype).alias(name) for name, dtype in types.items())
    )


def read_json_lines(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    times: Sequence[str] = (),
) -> DataFrame:
    """Read JSON Lines files. Without a ``schema``, the columns are the union of all keys.

    A non-blank line that is not exactly one object raises an error, regardless of which columns are selected.
    """
    lines = spark.read.text(path, lineSep="\n").filter(~is_blank(F.col("value")))
    parsed = parse_object(
        F.col("value"),
        schema or spark.read.json(path, mode="DROPMALFORMED", lineSep="\n").schema,
    )
    failure = F.raise_error(
        F.format_string("%s cannot be read: a line is malformed", "_metadata.file_path")
    )
    records = (
        lines.select(_force_evaluation(F.coalesce(parsed, failure), "object"))
        .select("object.*")
        .drop(LINE_END_SENTINEL)
    )
    return records.withColumns(
        {name: parse_as(named(name), TimestampNTZType()) for name in times}
    )


def read_archives(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    times: Sequence[str] = (),
    all_members: bool = False,
) -> DataFrame:
    """Read JSON Lines from the first member, or all members, of ZIP archives. An unreadable archive raises an error.

    Without a ``schema``, the columns are the union of all keys. Only extraction is limited to one task per archive.
    Members are streamed in chunks, so they can be any size and parsing uses all cores even with few archives.
    """
    chunks = ensure_parallelism(
        unzip(read_raw_files(spark, path, binary=True), all_members, PIECE_BYTES)
    )
    if not schema:
        chunks = materialize(chunks)
    types = (
        {field.name: field.dataType for field in schema}
        if schema
        else _infer_json_types(chunks)
    )
    types |= dict.fromkeys(times, TimestampNTZType())
    json_format = JsonFields(types)
    entries = to_typed_entries(
        split_small_files(chunks, json_format),
        json_format,
        StructType([StructField(*t) for t in types.items()]),
    )
    failure = F.raise_error(
        F.format_string("%s cannot be read: %s", "file_name", "status")
    )
    is_record = F.when(F.col("reason").isNotNull(), failure).otherwise(
        ~is_manifest_entry()
    )
    return entries.filter(is_record).select(*map(named, types))


def read_raw_files(
    spark: SparkSession, path: str | list[str], binary: bool = False
) -> DataFrame:
    """Read each file as one row, with its content as text or bytes. ``file_id`` is a hash of the full path."""
    content = F.col("content") if binary else F.col("content").cast("string")
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"), content
    )


def _force_evaluation(column: Column, name: str) -> Column:
    """Wrap a column in a generator, which Spark never prunes, so it is evaluated and validated even when unused."""
    return F.explode(F.array(column)).alias(name)


def _read_header(chunks: DataFrame) -> list[str]:
    """Return the column names. As in Spark's CSV reader, empty or duplicate names are disambiguated by their index."""
    header_lines = chunks.filter("has_header").select(
        F.get(split_records(F.col("content")), 0).alias("line")
    )
    headers = [
        header
        for (header,) in header_lines.select(fields_of(F.col("line")))
        .distinct()
        .take(2)
    ]
    if len(headers) != 1:
        raise ValueError(
            f"the files must share one header, but they have {headers or 'none'}"
        )
    name_counts = Counter(map(str.lower, headers[0]))
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(headers[0])
    ]


def _infer_types(raw_df: DataFrame) -> dict[str, DataType]:
    """Infer each column's type as the first that parses all its values, or string if none does. All-null is double."""

    def all_parse_as(name: str, dtype: DataType) -> Column:
        return F.bool_and(
            F.when(named(name).isNotNull(), parse_as(named(name), dtype).isNotNull())
        )

    type_checks = raw_df.agg(
        *(
            F.array(*(all_parse_as(name, dtype) for dtype in _INFERRED_TYPES))
            for name in raw_df.columns
        )
    ).first()
    return {
        name: (
            DoubleType()
            if None in matches
            else next(
                (t for t, ok in zip(_INFERRED_TYPES, matches) if ok), StringType()
            )
        )
        for name, matches in zip(raw_df.columns, type_checks)
    }


def _infer_json_types(files: DataFrame) -> dict[str, DataType]:
    """Infer the type of each top-level key, keeping nested values as JSON strings."""
    fields = (
        infer_json_fields(files)
        .replace("nested", "string", "inferred_type")
        .select("field", "inferred_type")
    )
    return {
        name: DataType.fromDDL(type_name)
        for name, type_name in sorted(fields.collect())
    }

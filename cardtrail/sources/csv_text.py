"""Parse whole CSV files, each stored as a single string value, into records and fields.

The first record is the header. A field that starts with a quote may contain commas, line breaks and doubled quotes;
backslashes are literal. Lines end in LF or CRLF. A byte order mark and blank lines are skipped. Spark's ``from_csv``
is unsuitable here, because every file has its own header and unclosed quotes must be detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import array_literal

# Tokens parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
# Matches a record and its line ending. On an unclosed quote, consumes the rest of the file with an empty group.
_RECORD = rf'(?s)\G(?:([^"\n]*+\n|{_FIELD}(?:,{_FIELD})*+\n)|.++)'
# Matches text in which every quoted field is closed.
_BALANCED_QUOTES = r'\A(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+\z'
_BLANK = r"\A\s++\z"
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"'

# Sentinel for a record with an unclosed quote and everything after it. Unlike any real record, it has no line ending.
_OPEN_QUOTE = '"'


@dataclass(frozen=True)
class CsvFormat:
    """Parses CSV files and selects the columns listed in ``names``."""

    names: Sequence[str] = ()
    null_tokens: Sequence[str] = NULL_TOKENS
    header_lines = 1

    def lines(self, content: Column) -> Column:
        """Split file content into the header and records, keeping line endings."""
        return split_records(
            F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
                content
            )
        )

    def parse(self, files: DataFrame, lines: Column) -> DataFrame:
        """Add ``header`` and ``records`` as field arrays, and the first malformed record's position as ``flawed``."""
        table = F.col("_table")
        header = F.col("header")
        unclosed = F.col("_is_open")
        first_too_long = F.array_position(
            F.transform("records", lambda record: F.size(record) > F.size(header)), True
        )
        error = F.when(unclosed, "leaves a quote open").when(
            F.col("flawed") > 0, "has more fields than the header"
        )
        indices = F.transform(
            array_literal(self.names, "string"),
            lambda name: F.array_position(header, name) - 1,
        )
        return (
            files.withColumn("_lines", lines)
            .withColumn("_table", F.transform("_lines", fields_of))
            .withColumn("_is_open", F.array_contains("_lines", _OPEN_QUOTE))
            .withColumns(
                {"header": F.get(table, 0), "records": F.slice(table, 2, F.size(table))}
            )
            .withColumn(
                "flawed", F.when(unclosed, F.size("records")).otherwise(first_too_long)
            )
            .withColumns({"flaw": error, "_places": indices.cast("array<int>")})
            .drop("_lines", "_table", "_is_open")
        )

    def wanted(self, record: Column) -> Column:
        """Return the selected fields of a record, with null for missing values."""
        cells = F.transform("_places", lambda index: F.get(record, index))
        return F.transform(cells, lambda cell: F.when(~self.is_missing(cell), cell))

    def text(self, fields: Column, index: int) -> Column:
        """Return the text of the selected field at ``index``."""
        return F.get(fields, index)

    def is_missing(self, cell: Column) -> Column:
        """Return whether a cell is one of the null tokens."""
        return F.array_contains(array_literal(self.null_tokens, "string"), cell)


def split_records(text: Column) -> Column:
    """Split text into non-blank records, keeping line endings."""
    matches = F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(_RECORD))
    non_blank = F.filter(matches, lambda line: ~line.rlike(_BLANK))
    return F.transform(
        non_blank, lambda line: F.when(line == "", _OPEN_QUOTE).otherwise(line)
    )


def ends_in_quotes(text: Column) -> Column:
    """Return whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES)


def fields_of(line: Column) -> Column:
    """Split a record into unquoted fields."""
    stripped = F.left(
        line, F.length(line) - F.when(line.endswith("\r\n"), 2).otherwise(1)
    )
    raw_fields = F.regexp_extract_all(
        F.concat(stripped, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(stripped, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(F.regexp_replace(cell, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)

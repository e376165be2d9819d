"""Parse JSON Lines files, each held in a single string value, into objects.

LF is the only line terminator. Lines containing only spaces, tabs and CR are skipped; every other line must be exactly
one object.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

STRING_PREFIX = "'"

_BLANK = r"\A[ \t\r]*+\z"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Spark's parser ignores trailing content after the first value. To detect it, each line is wrapped in an array and
# followed by a sentinel object with this key, which is the second element only if the line is exactly one value.
# The key is random so input data cannot collide with it.
LINE_END_SENTINEL = f"end{uuid.uuid4().hex[:12]}"

# Spark parses numbers with a fraction or exponent as doubles, even for string fields. Numbers that could lose precision
# are therefore first rewritten as strings prefixed with this marker. The regex skips existing string literals.
_NUMBER_MARKER = f"exact{uuid.uuid4().hex[:12]}"
_MAY_LOSE_DIGITS = r"[0-9](?:[eE]|[0-9.]{15})"
_LONG_NUMBER = r"(?=[-0-9.]*+[eE]|-?[0-9.]{16})-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_UP_TO_LONG_NUMBER = rf'\G((?:[^-"0-9]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[-0-9][-+0-9.eE]*+)*+)({_LONG_NUMBER})(?=\s*+[,\]}}])'


def is_blank(line: Column) -> Column:
    """Return a predicate that is true for lines that are empty or contain only spaces, tabs and CR."""
    return line.rlike(_BLANK)


def parse_object(line: Column, object_type: StructType | MapType) -> Column:
    """Parse a line as exactly one object of ``object_type``, or return null. Structs gain a ``LINE_END_SENTINEL`` field."""
    if isinstance(object_type, StructType):
        object_type = StructType(
            [*object_type, StructField(LINE_END_SENTINEL, StringType())]
        )
    wrapper_schema = (
        StructType().add("values", ArrayType(object_type)).add("corrupt", StringType())
    )
    wrapped = F.concat(
        F.lit('{"values":['), line, F.lit(',{"' + LINE_END_SENTINEL + '":""}]}')
    )

    def unwrap(parsed: Column) -> Column:
        record = F.get(parsed["values"], 0)
        sentinel = F.get(parsed["values"], 1)
        return F.when(
            parsed["corrupt"].isNull() & sentinel[LINE_END_SENTINEL].isNotNull(), record
        )

    # Bind the result to a lambda variable so Spark does not reparse the line for each reference.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, wrapper_schema, _STRICT_OPTIONS)), unwrap
        ),
        0,
    )


class _JsonLines:
    header_lines = 0
    _object_type: StructType | MapType

    def lines(self, content: Column) -> Column:
        """Split the content into non-blank lines."""
        return F.filter(F.split(content, "\n"), lambda line: ~is_blank(line))

    def parse(self, files: DataFrame, lines: Column) -> DataFrame:
        """Add the parsed ``records``, plus the position (``flawed``) and error (``flaw``) of the first malformed line."""
        records = F.transform(
            lines, lambda line: parse_object(self._prepared(line), self._object_type)
        )
        return (
            files.withColumn("records", records)
            .withColumn(
                "flawed",
                F.array_position(
                    F.transform("records", lambda record: record.isNull()), True
                ),
            )
            .withColumn(
                "flaw", F.when(F.col("flawed") > 0, "is not exactly one JSON object")
            )
        )

    def _prepared(self, line: Column) -> Column:
        return line


class JsonFields(_JsonLines):
    """JSON Lines format that selects the top-level keys in ``names``. Nested values are kept as JSON strings."""

    def __init__(self, names: Iterable[str]):
        self._object_type = StructType(
            [StructField(name, StringType()) for name in names]
        )

    def wanted(self, record: Column) -> Column:
        """Return the record unchanged, since parsing retains only the selected fields."""
        return record

    def text(self, fields: Column, index: int) -> Column:
        """Return the selected field at ``index`` as a string."""
        text = fields[self._object_type[index].name]
        unmarked = F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
        return F.when(text.contains(_NUMBER_MARKER), unmarked).otherwise(text)

    def _prepared(self, line: Column) -> Column:
        marked = F.regexp_replace(line, _UP_TO_LONG_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
        return F.when(line.rlike(_MAY_LOSE_DIGITS), marked).otherwise(line)


class JsonEntries(_JsonLines):
    """JSON Lines format that parses each object into a map of all its top-level keys to string values.

    To distinguish 5 from "5", every JSON string, including keys, is prefixed with ``STRING_PREFIX``.
    """

    _object_type = MapType(StringType(), StringType())

    def _prepared(self, line: Column) -> Column:
        return F.regexp_replace(line, _STRING, f'"{STRING_PREFIX}$1"')

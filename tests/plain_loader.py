"""Single-file reference loader built on the standard library, used to validate the Spark loaders."""

import csv
import io
import json
import math
import re
import zipfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from cardtrail.functions.parsing import camel_case
from cardtrail.schema import RECORD_SCHEMA
from cardtrail.sources.csv_text import NULL_TOKENS

csv.field_size_limit(10**9)

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


class UnreadableFileError(Exception):
    pass


class JsonNumber(str):
    pass


def parse_csv_table(content):
    """Parse CSV text and return its header and data rows."""
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="\n").readlines()
    reader = csv.reader(lines, strict=True)
    try:
        rows = [row for row in reader if lines[reader.line_num - 1].strip()]
    except csv.Error:
        raise UnreadableFileError("bad_record") from None
    if any(len(row) > len(rows[0]) for row in rows):
        raise UnreadableFileError("bad_record")
    return rows[0] if rows else [], rows[1:]


def csv_records(content):
    header, rows = parse_csv_table(content)
    return [
        {
            k: None if v in NULL_TOKENS else v
            for k, v in reversed(list(zip(header, row)))
        }
        for row in rows
    ]


def json_records(content):
    def reject(constant):
        raise ValueError(constant)

    lines = [line for line in content.split("\n") if line.strip(" \t\r")]
    try:
        records = [
            json.loads(
                x, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=reject
            )
            for x in lines
        ]
    except ValueError:
        raise UnreadableFileError("bad_record") from None
    if not all(isinstance(record, dict) for record in records):
        raise UnreadableFileError("bad_record")
    return records


def member_records(content, number=1):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        data = archive.read(archive.infolist()[number - 1])
    except Exception:
        raise UnreadableFileError("bad_archive") from None
    try:
        return json_records(data.decode())
    except UnicodeDecodeError:
        raise UnreadableFileError("bad_encoding") from None


READERS = {"csv": csv_records, "json": json_records, "zip": member_records}


def read(reader, content):
    """Parse a file with ``reader`` and return its load status and raw records."""
    if content is None:
        return "missing", []
    try:
        records = reader(content)
    except UnreadableFileError as error:
        return str(error), []
    return "ok" if records else "empty", records


def typed(record):
    return {
        field.name: _value(
            record.get(camel_case(field.name)), field.dataType.simpleString()
        )
        for field in RECORD_SCHEMA
    }


def _value(raw, data_type):
    if raw is None or isinstance(raw, (list, dict)):
        return None
    text = json.dumps(raw) if isinstance(raw, bool) else str(raw)
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if data_type == "bigint":
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    if data_type == "timestamp_ntz":
        try:
            match = re.fullmatch(
                r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
            )
            return datetime.fromisoformat(text) if match else None
        except ValueError:
            return None
    if not re.fullmatch(NUMBER_PATTERN, text):
        return None
    if data_type == "double":
        return float(text) if math.isfinite(float(text)) else None
    try:
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return amount + 0 if abs(amount) < 10**16 else None

"""Synthetic export files with malformed records and edge-case values."""

import io
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

_CSV_HEADER = "accountNumber,transactionDateTime,transactionAmount,memo,isFraud"
_CSV_ROW = "1,2023-09-05 14:03:09,9.99,plain,true"
_JSON_RECORD = json.dumps(
    {
        "accountNumber": 1,
        "merchantId": 2,
        "transactionDateTime": "2023-09-05T14:03:09",
        "transactionAmount": 9.99,
    }
)
_JSON_REVERSAL = _JSON_RECORD.replace("{", '{"transactionType": "REVERSAL", ')

_TYPED_COLUMNS = (
    "accountNumber",
    "transactionDateTime",
    "transactionAmount",
    "distanceKm",
    "isFraud",
    "memo",
)
_EDGE_CASE_VALUES = [
    *("5", "-5", "+5", "05", " 5", "5 ", "5\n", "5.0", "5.", ".5", "-", "."),
    *("1e3", "1E-2", "1d", "0x1A", "1_0", "٥"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1e999",
        "1e-999999999",
        "1e999999999",
    ),
    *(
        "1.005",
        "-1.005",
        "0.00499999999999999999999",
        "9999999999999999.99",
        "9999999999999999.995",
        "12,50",
        "void",
    ),
    *(
        "Infinity",
        "inf",
        "NAN",
        "TRUE",
        "False",
        "yes",
        "t",
        "NA",
        "n/a",
        "None",
        "none",
        "",
        " ",
        "a\\",
        'say ""hi"',
    ),
    *(
        "2023-09-05",
        "2023-09-31 00:00:00",
        "2024-02-29T23:59:59.999999",
        "2023-09-05T14:03:09.1234567",
    ),
    *(
        "2023-09-05T14:03:09Z",
        "2023-9-5 14:03:09",
        "2023-09-05 14:03:60",
        "0000-01-01 00:00:00",
    ),
    *("2024-03-10 02:30:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59"),
]


def _quote_csv_field(value):
    return '"' + value.replace('"', '""') + '"'


CSV_FILES = [
    None,
    "",
    "\ufeff",
    " \n\r\n",
    "onlyInThisHeader,memo",
    f"\ufeff{_CSV_HEADER}\r\n{_CSV_ROW}\r\n\r\n \t\r\n{_CSV_ROW}",
    f'\n\n{_CSV_HEADER}\n{_CSV_ROW}\n1,2023-09-05 14:03:09\n,,,,\n""\n',
    f"{_CSV_HEADER}\n{_CSV_ROW}\n{_CSV_ROW},\n",
    f'{_CSV_HEADER}\n{_CSV_ROW}\n1,,,"cut off\n{_CSV_ROW}\n',
    f'{_CSV_HEADER}\n1,,,"ends in a doubled quote""\n',
    f'"{_CSV_HEADER}\n',
    f'{_CSV_HEADER}\n1,,,"a,b\r\n\n ""c"" $1 \\",false\r\n2,,,5" nail,true\n3,,,before\u2028after,\n4,,,"""",\n',
    "memo,AccountNumber,memo,batchRef\nfirst,1,second,B1\n",
    f"memo,accountNumber\n{_quote_csv_field('long, \"very\" long\n' * 20_000)},7\n",
    ",".join(_TYPED_COLUMNS)
    + "".join(
        "\n" + ",".join([_quote_csv_field(value)] * len(_TYPED_COLUMNS))
        for value in _EDGE_CASE_VALUES
    ),
]

_INVALID_JSON_RECORDS = [
    *(
        _JSON_RECORD[:-9],
        _JSON_RECORD + " x",
        _JSON_RECORD + _JSON_RECORD,
        _JSON_RECORD + "," + _JSON_RECORD,
        _JSON_RECORD + "}",
        _JSON_RECORD + ",",
    ),
    *(
        _JSON_RECORD + ',"other":1',
        _JSON_RECORD + ',"record":{}',
        f"[{_JSON_RECORD}]",
        "[]",
        "null",
        "5",
        '""',
        '"text"',
        "true",
    ),
    *(
        "{'memo': 1}",
        '{"memo": NaN}',
        '{"memo": 01}',
        '{"other": "a\tb"}',
        '{"memo": 1,}',
        '{"a": 1,}',
        "{memo: 1}",
    ),
    *(
        _JSON_RECORD + "]",
        _JSON_RECORD + "] x",
        f"{_JSON_RECORD},{_JSON_RECORD}] x",
        _JSON_RECORD + ',{"a": [1',
        '{"a": [1',
        '{"a": 1]',
    ),
    *(
        '{"memo": "a\t, "isFraud": false}',
        '{"accountNumber": {]"a": null}, "isFraud": false}',
    ),
    *(
        '{"memo": "\\q"}',
        '{"memo": [1,]}',
        '{"memo": tru}',
        '{"memo": 1 "a": 2}',
        "{,}",
        '{"memo":}',
    ),
    *(
        "\ufeff" + _JSON_RECORD,
        _JSON_RECORD + "\r" + _JSON_RECORD,
        '{"memo":\n1}',
        "\f",
        "export finished",
    ),
    *(
        _JSON_RECORD + ',{"cardtrail_line_end":""}',
        "{1e5: 1}",
        '{"memo": 01e5}',
        '{"memo": 1e5.5}',
        '{"memo": +1e5}',
    ),
]
_JSON_NUMBER_LITERALS = [
    *("5", "-0", "5.0", "1e3", "1.005"),
    *("0.00499999999999999999999", "9999999999999999.99", "1e999", "9" * 25),
    *("1234567890123456.78e0", "-1.005E+0", "123456789012.345", '{"a": 1, "a": 2}'),
]

JSON_FILES = [
    None,
    "",
    " \t\r\n\n",
    f"{_JSON_RECORD}\r\n \r\n\t{_JSON_RECORD} \n{{}}\n{_JSON_REVERSAL}",
    '{"memo": "before\u2028after \\u00e9 \\"q\\" \\\\", "Memo": 1, "a.b": null, "": true, "it\'s": "\'"}',
    '{"accountNumber": "x", "accountNumber": 2, "memo": "first", "memo": null}',
    '{"terminal": {"lane": 5, "memo": "x", "lane": 6, "deep": {"v": [1.5, null]}}, "tags": [], "accountNumber": [1]}',
    '{"terminal": {"v": [1e999, -0.10000000000000000001 ], "s": "1e5, \\" 2e5]"}, "tags": 1e5, "memo": "3e5,"}',
    '{"terminal": "till \\"7\\"", "tags": 5}\n{"terminal": null, "tags": true}\n{"terminal": "", "tags": "[1]"}',
    "\n".join(
        json.dumps(dict.fromkeys(_TYPED_COLUMNS, value)) for value in _EDGE_CASE_VALUES
    ),
    "\n".join(
        f'{{"accountNumber": {n}, "transactionAmount": {n}, "distanceKm": {n}, "isFraud": {n}}}'
        for n in _JSON_NUMBER_LITERALS
    ),
    json.dumps({"memo": 'long, "very" long\n' * 20_000}),
    *(f"{_JSON_RECORD}\n{line}\n{_JSON_RECORD}\n" for line in _INVALID_JSON_RECORDS),
]


def make_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return buffer.getvalue()


ARCHIVES = [
    None,
    b"",
    b"<html>not found</html>",
    make_zip_archive({}),
    make_zip_archive({"txns.txt": _JSON_RECORD})[:-30],
    make_zip_archive(
        {
            "z.txt": f"{_JSON_RECORD}\n{_JSON_RECORD}",
            "a.txt": _JSON_REVERSAL,
            "docs/": "",
            "docs/note.txt": "Read me.",
        }
    ),
    make_zip_archive({"docs/": "", "später.txt": _JSON_RECORD}),
    make_zip_archive(
        {"latin.txt": '{"memo": "café"}'.encode("latin-1"), "fine.txt": _JSON_RECORD}
    ),
    make_zip_archive(
        {"flipped.txt": '{"memo": "abc"}', "fine.txt": _JSON_RECORD}, zipfile.ZIP_STORED
    ).replace(b"abc", b"abd"),
    make_zip_archive(
        {"both.txt": b'{"memo": "\xe9"}\n{"memo": "abc"}'}, zipfile.ZIP_STORED
    ).replace(b"abc", b"abd"),
    make_zip_archive(
        {
            "reversals.txt": _JSON_REVERSAL
            + "\n"
            + _JSON_REVERSAL.replace("9.99", "1")
            + '\n{"transactionType": "REVERSAL"}'
        }
    ),
    *(make_zip_archive({"txns.txt": content}) for content in JSON_FILES[1:14]),
]


def make_delivery_table(contents, first_id=1):
    content_type = (
        pa.binary()
        if any(isinstance(content, bytes) for content in contents)
        else pa.string()
    )
    ids = pa.array(range(first_id, first_id + len(contents)), pa.int64())
    return pa.table(
        {
            "file_id": ids,
            "file_name": ["export"] * len(contents),
            "content": pa.array(contents, content_type),
        }
    )


def write_edge_case_files(output_dir):
    for name, contents in {
        "csv_files": CSV_FILES,
        "json_files": JSON_FILES,
        "zip_archives": ARCHIVES,
    }.items():
        pq.write_table(make_delivery_table(contents), output_dir / f"{name}.parquet")

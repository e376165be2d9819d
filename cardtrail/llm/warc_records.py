"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no ``payload``, but carry the original payload's size and digest."""

    record_id: str
    page_id: int
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> tuple[str, bytes]:
    """Serialize a page and return its record id and bytes. Produces a revisit record if ``refers_to`` is set."""
    digest = _digest(payload)
    record_id = _record_id(page_id, digest)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or _placeholder_uri(page_id)
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        original_id = _record_id(refers_to, digest)
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return record_id, b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> Record:
    """Parse a record written by ``format_record``. Raises ``ValueError`` on a length or payload digest mismatch."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    if (
        not header.startswith(b"WARC/1.1\r\n")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("this is not a complete WARC record")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    record_id = fields["WARC-Record-ID"]
    record_type = fields["WARC-Type"]
    page_id = int(fields["Page-ID"])
    url = (
        None
        if fields["WARC-Target-URI"] == _placeholder_uri(page_id)
        else fields["WARC-Target-URI"]
    )
    size = int(_parse_header_fields(http_header)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if record_type == "revisit":
        return Record(
            record_id,
            page_id,
            url,
            record_type,
            int(fields["Refers-To-Page-ID"]),
            size,
            digest,
            None,
        )
    if (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"the payload of {record_id} does not match its header")
    return Record(record_id, page_id, url, record_type, None, size, digest, payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _digest(payload: bytes) -> str:
    return hashlib.sha256(payload).hexdigest()


def _record_id(page_id: int, digest: str) -> str:
    """Derive a deterministic record id, so that a revisit can reference its original without looking it up."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_placeholder_uri(page_id)}:{digest}').urn}>"


def _placeholder_uri(page_id: int) -> str:
    return f"urn:page:{page_id}"

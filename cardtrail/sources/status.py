"""File ingestion statuses, in order of precedence. A file's ``status`` is the first that applies."""

MISSING = "missing"
BAD_ARCHIVE = "bad_archive"
BAD_ENCODING = "bad_encoding"
BAD_RECORD = "bad_record"
EMPTY = "empty"
OK = "ok"

READABLE_STATUSES = (EMPTY, OK)

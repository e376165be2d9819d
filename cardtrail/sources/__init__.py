"""Ingest transactions from Parquet tables, files in cluster storage, and tables of delivered files.

A *delivery* is one row with a ``file_id``, a ``file_name`` and the whole file as ``content``. Each is decoded and
validated in the task that reads it, so loading many files needs no shuffle. All parsing runs in the JVM; Python only
fetches and extracts archives.
"""

"""Predefined jobs that apply the operators to the card tables with the team's keys and settings.

Every job takes a SparkSession and a directory containing the tables ``card_txns``, ``txn_feed``, ``csv_files``,
``json_files`` and ``zip_archives``, and returns a DataFrame. Jobs that persist data also take a ``store`` directory and
resume from its state; if it is omitted, they start from scratch in a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide DuckDB SQL reference implementations, which the tests compare the jobs against.
"""

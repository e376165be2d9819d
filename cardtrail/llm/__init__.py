"""Text corpus preprocessing for language model training. No other part of the library depends on this package.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and ignore other columns
unless documented otherwise. A word is a sequence of characters other than ASCII whitespace. The ``jobs`` module applies
each operator to the tables in a data folder.
"""

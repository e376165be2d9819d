"""Streaming jobs that incrementally maintain stored tables.

Late rows must never be dropped, so there is no watermark that would let Spark evict state. State is therefore kept
in stored tables rather than in executor state stores. Each micro-batch reads the state its rows affect, applies the
batch operators to it, and writes only the changes.
"""

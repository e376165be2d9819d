"""Windows, running totals and joins that stay exact and parallel under data skew.

``SkewStats`` detects hot keys from a sample. Ordered operations range-partition each hot key into contiguous slices,
and joins salt it. Sampling affects only the partitioning, never the result.
"""

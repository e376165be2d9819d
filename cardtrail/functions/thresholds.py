"""NaN-safe threshold comparisons. Spark orders NaN above all numbers; here it never meets a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtrail.functions.columns import quoted


def binarize_score(score: Column | str, threshold: float) -> Column:
    """Return 1 where the score is at least the threshold, otherwise 0. Null and NaN scores map to 0."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when((score >= threshold) & ~F.isnan(score), 1).otherwise(0)


def count_thresholds_reached(col_name: str, thresholds: Sequence[float]) -> Column:
    """Count the ascending ``thresholds`` at or below a column's value using binary search. Null and NaN map to 0."""
    col = quoted(col_name)

    def build_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({col} >= double('{float(thresholds[mid])}'), {build_sql(mid + 1, high)}, {build_sql(low, mid)})"

    return F.expr(f"if(isnan({col}), 0, {build_sql(0, len(thresholds))})")

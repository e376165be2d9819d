"""Equal-width histograms, returned as DataFrames.

Bins span the minimum to the maximum value; if the two are equal, the range is padded by 0.5 on each side. Each bin
includes its lower edge, and the last also includes its upper edge. Empty bins are kept and missing values are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardtrail.functions.columns import cap_value, finite, is_floating, named, total
from cardtrail.functions.frames import create_small_df, stack_columns, union_all
from cardtrail.schema import Roles

DEFAULT_BINS = 30

_Number = float | Decimal


def histogram(
    df: DataFrame,
    column: str,
    bins: int = DEFAULT_BINS,
    cap: float | None = None,
    totals_of: str | None = None,
) -> DataFrame:
    """Return one row per bin of ``column``, with its edges, ``txn_count``, ``total_amount`` and ``overflow``.

    Values above ``cap`` are clipped before binning, and ``overflow`` flags the bin that contains them. ``total_amount``
    sums the uncapped values, or the ``totals_of`` column if given. Integers and decimals use exact arithmetic.
    """
    value = _finite_values(df, column)
    amount = _finite_values(df, totals_of or column)
    typed_cap = (
        cap
        if cap is None or is_floating(df.schema[column].dataType)
        else Decimal(str(cap))
    )
    values_df = df.select(
        cap_value(value, typed_cap).alias("value"),
        amount.alias("summed"),
        (F.lit(False) if typed_cap is None else value > typed_cap).alias("above"),
    )
    metrics = {
        "txn_count": F.lit(1),
        "total_amount": F.col("summed"),
        "overflow": F.col("above").cast("int"),
    }
    return (
        _sum_by_bin(values_df, ["value"], bins, metrics)
        .drop("feature")
        .withColumn("overflow", F.col("overflow") > 0)
    )


def histograms_by_label(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = DEFAULT_BINS,
    roles: Roles = Roles(),
) -> DataFrame:
    """Count fraudulent, legitimate and unlabelled rows per column and bin. Columns are cast to double."""
    is_fraud = F.col(roles.label).cast("boolean")
    label_conditions = {
        "fraud_count": is_fraud,
        "honest_count": ~is_fraud,
        "unlabelled_count": is_fraud.isNull(),
    }
    values_df = df.select(roles.label, *(finite(name).alias(name) for name in columns))
    return _sum_by_bin(
        values_df,
        columns,
        bins,
        {name: condition.cast("int") for name, condition in label_conditions.items()},
    )


def _finite_values(df: DataFrame, name: str) -> Column:
    return finite(name) if is_floating(df.schema[name].dataType) else named(name)


def _sum_by_bin(
    df: DataFrame, columns: Sequence[str], bins: int, metrics: Mapping[str, Column]
) -> DataFrame:
    """Sum ``metrics`` per bin for any number of columns in two scans: one for the ranges and one to aggregate."""
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    ranges = _ranges(df, columns)
    edges_df = create_small_df(
        df.sparkSession,
        [
            (
                name,
                i,
                float(low + i * (high - low) / bins),
                float(low + (i + 1) * (high - low) / bins),
            )
            for name, (low, high) in ranges.items()
            for i in range(bins)
        ],
        "feature string, bin int, lower_edge double, upper_edge double",
    )
    bin_indices = {
        name: _bin_index(
            named(name), df.schema[name].dataType, *ranges.get(name, (0.0, 1.0)), bins
        )
        for name in columns
    }
    unpivoted_df = df.select(
        stack_columns(bin_indices, "feature", "bin"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    sum_exprs = [
        total(name, unpivoted_df.schema[name].dataType).alias(name) for name in metrics
    ]
    bin_totals_df = (
        unpivoted_df.filter(F.col("bin").isNotNull())
        .groupBy("feature", "bin")
        .agg(*sum_exprs)
    )
    edge_exprs = [F.max(edge).alias(edge) for edge in ("lower_edge", "upper_edge")]
    return (
        union_all([edges_df, bin_totals_df])
        .groupBy("feature", "bin")
        .agg(*edge_exprs, *sum_exprs)
    )


def _ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[_Number, _Number]]:
    min_max_row = df.agg(
        *(F.array(F.min(named(name)), F.max(named(name))) for name in columns)
    ).first()
    ranges = {}
    for name, (low, high) in zip(columns, min_max_row):
        if low is not None:
            numeric_type = float if isinstance(low, float) else Decimal
            padding = numeric_type("0.5" if low == high else "0")
            ranges[name] = (numeric_type(low) - padding, numeric_type(high) + padding)
    return ranges


def _bin_index(
    value: Column, data_type: DataType, low: _Number, high: _Number, bins: int
) -> Column:
    if isinstance(low, float):
        index = F.floor(bins * (value - low) / (high - low))
    else:
        # Scale decimals to integers, since integer division is exact and fast.
        scale_factor = 10 ** max(getattr(data_type, "scale", 0), 1)
        span = int((high - low) * scale_factor)
        integer_type = "long" if bins * span < 2**63 else "decimal(38,0)"
        index = F.call_function(
            "div",
            ((value - F.lit(low)) * scale_factor).cast(integer_type) * bins,
            F.lit(str(span)).cast(integer_type),
        )
    return F.when(value.isNotNull(), F.least(index, F.lit(bins - 1))).cast("int")

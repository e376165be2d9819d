"""Missing-value imputation (training median by default) and quantile-based scaling that is robust to outliers.

Spark's built-in ``Imputer`` and ``RobustScaler`` do not interpolate quantiles, and the latter zeroes out any column
whose quartiles are equal, which is typical of a rare risk indicator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.columns import finite, total
from cardtrail.functions.frames import create_small_df
from cardtrail.ml.stage import Stage, declare_param
from cardtrail.operators.folds import FOLD
from cardtrail.operators.quantiles import (
    OrderStatistics,
    ApproxOrderStatistics,
    interpolate,
    bounding_ranks,
    unpivot_series,
)

MEDIAN = "median"
MEAN = "mean"
MOST_FREQUENT = "most_frequent"


class ScalingStrategy(NamedTuple):
    """An imputation method (``fill``) and the percentile range of the imputed values that defines the scale."""

    fill: str = MEDIAN
    quantile_range: tuple[float, float] = (25, 75)


class ColumnScale(NamedTuple):
    """Fitted statistics for one column. Quantiles are computed after imputing missing values with ``fill``."""

    rows: int = 0
    missing: int = 0
    median: float | None = None
    low: float | None = None
    high: float | None = None
    fill: float | None = None

    @property
    def dropped(self) -> bool:
        """Whether the column had no non-missing training values."""
        return self.median is None

    @property
    def scale(self) -> float | None:
        """The difference between the high and low quantiles, or 1 if they are equal."""
        return None if self.dropped else (self.high - self.low) or 1.0

    def only_filling(self) -> ColumnScale:
        """Return statistics that impute the same value without centring or scaling."""
        return self if self.dropped else self._replace(median=0.0, low=0.0, high=1.0)


Scales = Mapping[str, ColumnScale]


def fit_scales(
    df: DataFrame,
    columns: Sequence[str],
    num_folds: int | None = None,
    weight_col: str | None = None,
    exact: bool = True,
) -> list[Scales]:
    """Run ``fit_scaling_strategies`` with median imputation and interquartile range scaling."""
    return fit_scaling_strategies(
        df, columns, [ScalingStrategy()], num_folds, weight_col, exact
    )[ScalingStrategy()]


def fit_scaling_strategies(
    df: DataFrame,
    columns: Sequence[str],
    strategies: Sequence[ScalingStrategy],
    num_folds: int | None = None,
    weight_col: str | None = None,
    exact: bool = True,
) -> dict[ScalingStrategy, list[Scales]]:
    """Fit every strategy on every column in a few shared scans, over all rows or per fold if ``num_folds`` is set.

    Null, NaN and infinite values are treated as missing. Ties for the most frequent value resolve to the smallest.
    ``weight_col`` names an optional column of frequency weights.
    """
    for fill_method, (low, high) in strategies:
        if (
            fill_method not in (MEDIAN, MEAN, MOST_FREQUENT)
            or not 0 <= low <= high <= 100
        ):
            raise ValueError(
                f"cannot fill with {fill_method!r} and scale by the percentiles {low} and {high}"
            )
    group_col = FOLD if num_folds else None
    order_stats = (OrderStatistics if exact else ApproxOrderStatistics)(
        df, columns, group_col, weight_col
    )
    fills = _compute_non_median_fills(
        unpivot_series(df, columns, group_col, weight_col),
        columns,
        {strategy.fill for strategy in strategies},
    )
    distributions = {
        (strategy, series): _ImputedDistribution(
            strategy,
            present_count,
            order_stats.missing[series],
            *fills.get((strategy.fill, series), ()),
        )
        for strategy in strategies
        for series, present_count in order_stats.present.items()
    }
    ranks = {
        series: {
            r
            for strategy in strategies
            for r in distributions[strategy, series].ranks()
        }
        for series in order_stats.present
    }
    rank_values = order_stats.at(ranks)
    fitted_scales = {
        (strategy, series): dist.scale(rank_values[series])
        for (strategy, series), dist in distributions.items()
    }
    return {
        strategy: [
            {
                c: fitted_scales.get((strategy, (fold, c)), ColumnScale())
                for c in columns
            }
            for fold in range(num_folds or 1)
        ]
        for strategy in strategies
    }


def impute_and_scale(
    df: DataFrame, scales: Scales, with_scaling: bool = True
) -> DataFrame:
    """Impute each column, then centre and scale it if ``with_scaling`` is set. Dropped columns become null."""
    columns = {}
    for name, stats in scales.items():
        if stats.dropped:
            columns[name] = F.lit(None).cast("double")
        else:
            imputed = F.coalesce(finite(name), F.lit(stats.fill))
            columns[name] = (
                (imputed - stats.median) / stats.scale if with_scaling else imputed
            )
    return df.withColumns(columns)


def build_scales_report(spark: SparkSession, scales: Sequence[Scales]) -> DataFrame:
    """Convert the result of ``fit_scales`` to a DataFrame with one row per fold and feature."""
    return create_small_df(
        spark,
        [
            (fold, name, s.rows, s.missing, s.median, s.low, s.high, s.scale, s.dropped)
            for fold, fold_scales in enumerate(scales)
            for name, s in fold_scales.items()
        ],
        f"{FOLD} int, feature string, train_rows long, missing_count long, "
        "median double, q25 double, q75 double, scale double, dropped boolean",
    )


class _ScalerParams(Stage, HasInputCols):
    withScaling = declare_param(
        "withScaling", "whether to centre and scale, or only to fill"
    )
    exact = declare_param(
        "exact", "whether quantiles are exact, or estimated in a single scan"
    )
    fill = declare_param(
        "fill",
        "what replaces a missing value: the 'median', the 'mean' or the 'most_frequent' value",
    )
    quantileRange = declare_param(
        "quantileRange", "the two percentiles whose distance is the scale"
    )
    defaults = {
        "withScaling": True,
        "exact": True,
        "fill": MEDIAN,
        "quantileRange": (25, 75),
    }


class MedianScaler(_ScalerParams, Estimator):
    """Estimator that fits the fill value, median and quantile range for each column in ``inputCols``."""

    def _fit(self, dataset: DataFrame) -> MedianScalerModel:
        strategy = ScalingStrategy(self["fill"], tuple(self["quantileRange"]))
        (scales,) = fit_scaling_strategies(
            dataset, self["inputCols"], [strategy], exact=self["exact"]
        )[strategy]
        return MedianScalerModel(
            statistics={name: list(scale) for name, scale in scales.items()},
            **self.settings(),
        )


class MedianScalerModel(_ScalerParams, Model):
    """Model that imputes and scales each input column. Columns with no training values become null."""

    statistics = declare_param(
        "statistics", "the fields of ColumnScale for each column"
    )

    def scales(self) -> Scales:
        """Return the fitted statistics for each input column."""
        return {
            name: ColumnScale(*self["statistics"][name]) for name in self["inputCols"]
        }

    def kept(self) -> list[str]:
        """Return the columns with at least one non-missing training value."""
        return [name for name, scale in self.scales().items() if not scale.dropped]

    def dropped(self) -> list[str]:
        """Return the columns with no non-missing training values."""
        return [name for name, scale in self.scales().items() if scale.dropped]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return impute_and_scale(dataset, self.scales(), self["withScaling"])


class _ImputedDistribution(NamedTuple):
    """A column's sorted values after imputation, with all copies of ``fill`` ranked after the first ``below`` values.

    If ``fill`` is None, the median is imputed and its copies occupy the middle ranks.
    """

    recipe: ScalingStrategy
    present: int
    missing: int
    fill: float | None = None
    below: int | None = None

    def ranks(self) -> set[int]:
        """Return the pre-imputation ranks whose values ``scale`` requires."""
        if not self.present:
            return set()
        imputed_ranks = (
            rank
            for q in self._shares()
            for rank in bounding_ranks(q, self.present + self.missing)
        )
        return {
            *bounding_ranks(0.5, self.present),
            *map(self._rank_before, imputed_ranks),
        } - {None}

    def scale(self, values_by_rank: Mapping[int, float]) -> ColumnScale:
        row_count = self.present + self.missing
        if not self.present:
            return ColumnScale(row_count, self.missing)
        fill_value = (
            interpolate(values_by_rank.__getitem__, 0.5, self.present)
            if self.fill is None
            else self.fill
        )

        def get_value(rank: int) -> float:
            return values_by_rank.get(self._rank_before(rank), fill_value)

        return ColumnScale(
            row_count,
            self.missing,
            *(interpolate(get_value, q, row_count) for q in self._shares()),
            fill_value,
        )

    def _shares(self) -> list[float]:
        return [0.5, *(percentile / 100 for percentile in self.recipe.quantile_range)]

    def _rank_before(self, rank: int) -> int | None:
        first_imputed_rank = self.present // 2 if self.below is None else self.below
        if rank < first_imputed_rank:
            return rank
        return None if rank < first_imputed_rank + self.missing else rank - self.missing


def _compute_non_median_fills(
    values_df: DataFrame, columns: Sequence[str], fill_methods: set[str]
) -> dict[tuple, tuple[float, int]]:
    """Return the fill value and the weighted count of smaller values for each non-median method and series."""
    values_df, series_keys, fill_rows = (
        values_df.filter("value IS NOT NULL"),
        ["group", "column"],
        [],
    )
    if MEAN in fill_methods:
        mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
        fill_rows += [
            (MEAN, *row) for row in values_df.groupBy(*series_keys).agg(mean).collect()
        ]
    if MOST_FREQUENT in fill_methods:
        counts_df = values_df.groupBy(*series_keys, "value").agg(
            F.sum("weight").alias("weight")
        )
        mode = F.min_by("value", F.struct(-F.col("weight"), "value"))
        fill_rows += [
            (MOST_FREQUENT, *row)
            for row in counts_df.groupBy(*series_keys).agg(mode).collect()
        ]
    if not fill_rows:
        return {}
    fills_df = F.broadcast(
        create_small_df(
            values_df.sparkSession,
            fill_rows,
            "kind string, group int, column int, fill double",
        )
    )
    count_below = total(F.when(F.col("value") < F.col("fill"), F.col("weight")))
    ranked_fills = (
        values_df.join(fills_df, series_keys)
        .groupBy("kind", *series_keys, "fill")
        .agg(count_below)
        .collect()
    )
    return {
        (method, (group, columns[col_index])): (fill, count)
        for method, group, col_index, fill, count in ranked_fills
    }

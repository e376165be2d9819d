"""Precision and F1 for fraud predictions, and parameter selection based on these metrics.

A row is flagged if its score is at least the threshold; null and NaN scores are never flagged. Unlabelled rows are
excluded. Both metrics cover the fraud class only and are 0 when their denominator is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.columns import array_literal, finite, share, total
from cardtrail.functions.frames import create_small_df, stack_columns, union_all
from cardtrail.functions.thresholds import binarize_score, count_thresholds_reached
from cardtrail.operators.folds import FOLD
from cardtrail.schema import Roles
from cardtrail.skew.running import running_totals
from cardtrail.storage.scratch import materialize

# Default thresholds: one for model evaluation, and a lower one for model search with a rare positive class.
EVALUATION_THRESHOLD = 0.5
SEARCH_THRESHOLD = 0.05

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
METRICS = ("precision", "f1")

# Means within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-12


def confusion_counts(
    is_flagged: Column, is_fraud: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    conditions = (
        is_flagged & is_fraud,
        is_flagged & ~is_fraud,
        ~is_flagged & is_fraud,
        ~is_flagged & ~is_fraud,
    )
    return [
        total(F.when(condition, weight)).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions)
    ]


def add_precision_f1(counts_df: DataFrame) -> DataFrame:
    """Add ``precision`` and ``f1`` to a DataFrame of confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts_df.withColumns(
        {"precision": share(tp, tp + fp), "f1": share(2 * tp, 2 * tp + fp + fn)}
    )


def evaluate_scores(
    df: DataFrame,
    score_columns: Mapping[str, str],
    thresholds: Iterable[float] = (EVALUATION_THRESHOLD,),
    num_folds: int | None = None,
    roles: Roles = Roles(),
) -> DataFrame:
    """Compute confusion counts, precision and F1 per scorer and threshold, and per fold if ``num_folds`` is given.

    ``score_columns`` maps scorer names to columns. Rows are pre-aggregated by the number of thresholds they reach, so a
    hundred thresholds cost about as much as one. The result includes every combination, even those with no rows.
    """
    thresholds = sorted(set(map(float, thresholds)))
    with_fold_df = df if num_folds else df.withColumn(FOLD, F.lit(0))
    num_reached = count_thresholds_reached("score", thresholds).alias("reached")
    buckets_df = (
        _unpivot_labelled_scores(with_fold_df, score_columns, roles, FOLD)
        .groupBy(FOLD, "scorer", "fraud", num_reached)
        .count()
    )
    combinations_df = create_small_df(
        df.sparkSession,
        product(range(num_folds or 1), score_columns),
        f"{FOLD} int, scorer string",
    )
    counts_df = (
        union_all([buckets_df, combinations_df])
        .select(
            "*", F.posexplode(array_literal(thresholds)).alias("place", "threshold")
        )
        .groupBy(FOLD, "scorer", "threshold")
        .agg(
            *confusion_counts(
                F.col("place") < F.col("reached"), F.col("fraud"), F.col("count")
            )
        )
    )
    return add_precision_f1(counts_df if num_folds else counts_df.drop(FOLD))


def threshold_curve(
    df: DataFrame, score_columns: Mapping[str, str], roles: Roles = Roles()
) -> DataFrame:
    """Compute metrics per scorer using each distinct finite score as the threshold, from highest to lowest."""
    score = F.col("score")
    score_counts_df = materialize(
        _unpivot_labelled_scores(df, score_columns, roles)
        .groupBy("scorer", F.when(~F.isnan(score), score).alias("threshold"))
        .agg(F.count("*").alias("rows"), F.count_if("fraud").alias("frauds"))
    )
    threshold = F.col("threshold")
    is_finite = finite(threshold).isNotNull()
    running_sums = {
        "step": is_finite.cast("int"),
        "flagged": F.col("rows"),
        "tp": F.col("frauds"),
    }
    group_totals = {"all_frauds": F.col("frauds")}
    curve_df = running_totals(
        score_counts_df,
        [threshold.isNull(), -threshold],
        running_sums,
        ["scorer"],
        group_totals,
    )
    tp, flagged_count = F.col("tp"), F.col("flagged")
    return curve_df.filter(is_finite).select(
        "scorer",
        "step",
        threshold,
        flagged_count,
        tp,
        (tp / flagged_count).alias("precision"),
        (2 * tp / (flagged_count + F.col("all_frauds"))).alias("f1"),
    )


def compute_score_metrics(
    scored_df: DataFrame,
    group_keys: Sequence[str],
    threshold: float,
    roles: Roles = Roles(),
) -> DataFrame:
    """Compute per-group metrics for ``score``: confusion counts at the threshold, total ``squared_error`` and ``auc``.

    ``auc`` is the exact area under the ROC curve, with ties counting half. It is null unless both classes are present.
    """
    grouped = _unpivot_labelled_scores(
        scored_df, {"score": "score"}, roles, *group_keys
    ).groupBy(*group_keys, "score")
    score_counts_df = materialize(
        grouped.agg(
            F.count_if("fraud").alias("frauds"),
            F.count_if(~F.col("fraud")).alias("others"),
        )
    )
    score = F.col("score")
    positives = F.col("frauds")
    negatives = F.col("others")
    is_flagged = binarize_score("score", threshold) == 1
    confusion_exprs = (
        F.when(condition, count)
        for condition in (is_flagged, ~is_flagged)
        for count in (positives, negatives)
    )
    u_statistic = F.sum(positives * (F.col("others_so_far") - negatives / 2))
    return (
        running_totals(
            score_counts_df, ["score"], {"others_so_far": negatives}, group_keys
        )
        .groupBy(*group_keys)
        .agg(
            *(
                total(expr).alias(name)
                for name, expr in zip(CONFUSION_CELLS, confusion_exprs)
            ),
            F.sum(positives * (score - 1) ** 2 + negatives * score**2).alias(
                "squared_error"
            ),
            F.try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def mean_over_folds(results: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``mean_precision`` and ``mean_f1`` per group. Folds are weighted equally; counts are never pooled."""
    return results.groupBy(*group_keys).agg(
        *(F.avg(metric).alias(f"mean_{metric}") for metric in METRICS)
    )


def select_best_params(
    means_df: DataFrame, group_keys: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the row with the highest mean for each group and ``metric``, with that mean as ``best_score``.

    ``means_df`` has one row per parameter combination. Ties are resolved by ``tie_breakers`` in ascending order.
    """
    scores = {metric: F.col(f"mean_{metric}") for metric in METRICS}
    metric_window = Window.partitionBy(*group_keys, "metric")
    return (
        means_df.select("*", stack_columns(scores, "metric", "_score"))
        .withColumn("best_score", F.max("_score").over(metric_window))
        .filter(F.col("_score") >= F.col("best_score") - _TIE_TOLERANCE)
        .withColumn(
            "_choice", F.row_number().over(metric_window.orderBy(*tie_breakers))
        )
        .filter("_choice = 1")
        .drop("_score", "_choice", *(f"mean_{metric}" for metric in METRICS))
    )


def _unpivot_labelled_scores(
    df: DataFrame, score_columns: Mapping[str, str], roles: Roles, *id_columns: str
) -> DataFrame:
    scores = {
        name: F.col(column).cast("double") for name, column in score_columns.items()
    }
    is_fraud = F.col(roles.label).cast("boolean").alias("fraud")
    return df.filter(F.col(roles.label).isNotNull()).select(
        *id_columns, is_fraud, stack_columns(scores, "scorer", "score")
    )

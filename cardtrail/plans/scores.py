"""Jobs for evaluating the risk scores supplied with the transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.thresholds import binarize_score
from cardtrail.operators import metrics
from cardtrail.operators.folds import FOLD, TESTED_IN, ExpandingFolds
from cardtrail.operators.metrics import EVALUATION_THRESHOLD, SEARCH_THRESHOLD
from cardtrail.plans.settings import CUSTOMER, FOLDS, SCORERS, TXN_ID, read_transactions

_USUAL_THRESHOLDS = (SEARCH_THRESHOLD, EVALUATION_THRESHOLD)
_EVERY_PERCENT = tuple(percent / 100 for percent in range(1, 100))


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the network risk score into fraud predictions at the strict and loose thresholds."""
    return read_transactions(spark, data_dir).select(
        TXN_ID,
        binarize_score(SCORERS["network"], EVALUATION_THRESHOLD).alias("flag_strict"),
        binarize_score(SCORERS["network"], SEARCH_THRESHOLD).alias("flag_loose"),
    )


def precision_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and F1 for each risk score against the fraud label."""
    return _cast_threshold_to_decimal(
        metrics.evaluate_scores(
            read_transactions(spark, data_dir), SCORERS, _USUAL_THRESHOLDS
        )
    )


def cv_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the precision and F1 of each risk score over the customer folds."""
    return _fold_means(read_transactions(spark, data_dir), _USUAL_THRESHOLDS)


def best_threshold_per_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each risk score, select the threshold with the best mean precision and the one with the best mean F1."""
    best_df = metrics.select_best_params(
        _fold_means(read_transactions(spark, data_dir), _EVERY_PERCENT),
        ["scorer"],
        ["threshold"],
    )
    return best_df.select("scorer", "metric", "threshold", "best_score")


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and F1 for each risk score at every threshold that changes a prediction."""
    return metrics.threshold_curve(read_transactions(spark, data_dir), SCORERS)


def _fold_means(rows: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    samples_df = ExpandingFolds(rows, CUSTOMER, FOLDS).samples(rows)
    test_df = samples_df.filter(F.col(TESTED_IN).isNotNull()).withColumnRenamed(
        TESTED_IN, FOLD
    )
    fold_metrics_df = metrics.evaluate_scores(test_df, SCORERS, thresholds, FOLDS)
    return _cast_threshold_to_decimal(
        metrics.mean_over_folds(fold_metrics_df, ["scorer", "threshold"])
    )


def _cast_threshold_to_decimal(results: DataFrame) -> DataFrame:
    return results.withColumn("threshold", F.col("threshold").cast("decimal(3,2)"))

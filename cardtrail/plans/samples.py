"""Jobs for splitting customers into cross-validation folds and oversampling by fraud rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.columns import finite
from cardtrail.operators import sampling
from cardtrail.operators.folds import COPIES, FOLD, ROLE, ExpandingFolds, explode_folds
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CUSTOMER,
    FEATURES,
    FOLDS,
    LABEL,
    SEED,
    TXN_ID,
    read_transactions,
)


def entity_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per account."""
    return sampling.target_rates(read_transactions(spark, data_dir), ACCOUNT)


def row_sampling_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's sampling weight (its account's fraud rate) and per-draw selection probability."""
    return sampling.add_sampling_weights(
        read_transactions(spark, data_dir), ACCOUNT
    ).select(TXN_ID, "weight", "draw_chance")


def weighted_resample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Resample the whole table with replacement, weighted by account fraud rate, with as many draws as input rows."""
    return sampling.resample(
        read_transactions(spark, data_dir).select(TXN_ID, ACCOUNT, AMOUNT, LABEL),
        ACCOUNT,
        seed,
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, entity: str = CUSTOMER, folds: int = FOLDS
) -> DataFrame:
    """Order customers by first appearance and assign them to expanding-window train/test folds."""
    assignments_df = ExpandingFolds(
        read_transactions(spark, data_dir), entity, folds
    ).assignments()
    return assignments_df.select(FOLD, entity, ROLE, "entity_rank", "first_seen")


def fold_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and label for each fold's train and test rows."""
    txns_df = read_transactions(spark, data_dir)
    feature_cols = (finite(name).alias(name) for name in FEATURES)
    samples_df = ExpandingFolds(txns_df, CUSTOMER, FOLDS).assign(txns_df)
    return samples_df.select(
        FOLD, TXN_ID, ROLE, *feature_cols, F.col(LABEL).cast("int").alias("label")
    )


def split_and_oversample(
    spark: SparkSession,
    data_dir: str,
    entity: str = CUSTOMER,
    weight_key: str = ACCOUNT,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Split customers into expanding-window folds and oversample each training set, leaving the test sets unchanged."""
    txns_df = read_transactions(spark, data_dir)
    key_cols = dict.fromkeys([entity, weight_key])
    samples_df = ExpandingFolds(txns_df, entity, folds).samples(
        txns_df.select(TXN_ID, *key_cols, LABEL), reuse=True
    )
    oversampled_df = sampling.oversample_training(samples_df, weight_key, folds, seed)
    return explode_folds(oversampled_df).select(FOLD, TXN_ID, ROLE, *key_cols, COPIES)

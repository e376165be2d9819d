"""Feature preprocessing jobs: imputation, scaling, polynomial expansion and categorical encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.columns import numeric_columns
from cardtrail.ml.encoding import CategoryEncoder, CategoryEncoderModel
from cardtrail.ml.polynomial import PolynomialTerms
from cardtrail.ml.scaling import (
    MedianScaler,
    MedianScalerModel,
    fit_scales,
    build_scales_report,
)
from cardtrail.operators.folds import ROLE, TRAIN, ExpandingFolds, has_fold_role
from cardtrail.operators.versions import MESSAGE_ID
from cardtrail.plans.settings import (
    CATEGORIES,
    CUSTOMER,
    FEATURES,
    FOLDS,
    IDS,
    LABEL,
    TXN_ID,
    read_feed,
    store_path,
    read_transactions,
)
from cardtrail.storage.models import ModelStore
from cardtrail.storage.table import StoredTable

# No sender populates surcharge yet. It is still a candidate feature, but is dropped until it has values.
_OFFERED = (*FEATURES, "surcharge")


def impute_median(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Impute missing numeric values with medians fitted on the training customers only, and save the model."""
    txns_df, model = _fit_on_training_customers(
        spark, data_dir, store_path(spark, store, "imputer"), with_scaling=False
    )
    return model.transform(txns_df).select(TXN_ID, *_OFFERED)


def robust_scale(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Centre and scale features by the training customers' median and interquartile range, and save the model."""
    txns_df, model = _fit_on_training_customers(
        spark, data_dir, store_path(spark, store, "scaler")
    )
    return model.transform(txns_df).select(TXN_ID, *_OFFERED)


def polynomial_features(
    spark: SparkSession, data_dir: str, degree: int = 2
) -> DataFrame:
    """Expand the features into polynomial terms: by default, bias, linear, squared and pairwise interaction terms."""
    expansion = PolynomialTerms(inputCols=FEATURES, degree=degree)
    return expansion.transform(read_transactions(spark, data_dir)).select(
        TXN_ID, "terms"
    )


def preprocess_numeric(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Impute, scale and expand the features, fitting on the training customers only, and save the scaler model."""
    txns_df, model = _fit_on_training_customers(
        spark, data_dir, store_path(spark, store, "scaler")
    )
    scaled_df = model.transform(txns_df.filter(F.col(ROLE).isNotNull()))
    return (
        PolynomialTerms(inputCols=model.kept())
        .transform(scaled_df)
        .select(TXN_ID, ROLE, "terms")
    )


def fold_preprocess_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold imputation and scaling statistics for all non-ID numeric columns."""
    txns_df = read_transactions(spark, data_dir)
    feature_cols = numeric_columns(txns_df, exclude=[*IDS, LABEL])
    samples_df = ExpandingFolds(txns_df, CUSTOMER, FOLDS).assign(
        txns_df.select(TXN_ID, CUSTOMER, *feature_cols), reuse=True
    )
    return build_scales_report(
        spark, fit_scales(samples_df.filter(has_fold_role(TRAIN)), feature_cols, FOLDS)
    )


def approx_preprocess_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics for non-ID numeric columns in one scan, using approximate quantiles."""
    txns_df = read_transactions(spark, data_dir)
    report_df = build_scales_report(
        spark,
        fit_scales(
            txns_df, numeric_columns(txns_df, exclude=[*IDS, LABEL]), exact=False
        ),
    )
    return report_df.select(
        "feature", "missing_count", "dropped", "median", "q25", "q75", "scale"
    )


def one_hot_fit(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit and save a one-hot encoder for the categorical columns, and return its vocabulary."""
    return _load_or_fit_encoder(spark, data_dir, store, refit=True).vocabulary


def one_hot_apply(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Encode the feed with the saved encoder, or one newly fitted on the history. Unseen values encode as all zeros."""
    encoded_df = _load_or_fit_encoder(spark, data_dir, store).transform(
        read_feed(spark, data_dir)
    )
    return encoded_df.select(MESSAGE_ID, TXN_ID, "indicators")


def one_hot_unknown_values(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report unseen categories in the feed, and write the encoded feed only if there are none."""
    unknown_df, encoded_df = _load_or_fit_encoder(
        spark, data_dir, store
    ).encode_strictly(read_feed(spark, data_dir), MESSAGE_ID)
    if encoded_df is not None:
        StoredTable(spark, store_path(spark, store, "encoded_feed")).replace(encoded_df)
    return unknown_df.withColumnsRenamed(
        {"id_count": "message_count", "first_id": "first_message_id"}
    )


def encode_merchant_names(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Map each message's merchant name to its index, if known. The cardinality is too high for dense one-hot vectors."""
    encoder = CategoryEncoder(inputCols=["merchant_name"], layout="slots")
    model_store = ModelStore(spark, store_path(spark, store, "merchant_encoder"))
    model = model_store.load_or_fit(
        CategoryEncoderModel, lambda: encoder.fit(read_transactions(spark, data_dir))
    )
    return model.transform(
        read_feed(spark, data_dir).select(MESSAGE_ID, TXN_ID, "merchant_name")
    ).select(MESSAGE_ID, TXN_ID, F.get("indicators", 0).alias("slot"))


def _fit_on_training_customers(
    spark: SparkSession, data_dir: str, path: str, with_scaling: bool = True
) -> tuple[DataFrame, MedianScalerModel]:
    txns_df = read_transactions(spark, data_dir)
    split_df = ExpandingFolds(txns_df, CUSTOMER, FOLDS).hold_out(
        txns_df.select(TXN_ID, CUSTOMER, *_OFFERED), reuse=True
    )
    model = MedianScaler(inputCols=_OFFERED, withScaling=with_scaling).fit(
        split_df.filter(has_fold_role(TRAIN))
    )
    ModelStore(spark, path).save(model)
    return split_df, model


def _load_or_fit_encoder(
    spark: SparkSession, data_dir: str, store: str | None, refit: bool = False
) -> CategoryEncoderModel:
    model_store = ModelStore(spark, store_path(spark, store, "encoder"))
    if refit or not model_store.exists():
        model_store.save(
            CategoryEncoder(inputCols=CATEGORIES).fit(
                read_transactions(spark, data_dir)
            )
        )
    return model_store.load(CategoryEncoderModel)

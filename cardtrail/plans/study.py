"""End-to-end fraud modeling pipeline, from raw archives to hyperparameter selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.ml.encoding import CategoryEncoder
from cardtrail.ml.linear import LOGISTIC, PolynomialRegression
from cardtrail.ml.search import GridSearch, best_grid_points
from cardtrail.operators.folds import ExpandingFolds, is_in_any_fold
from cardtrail.operators.history import HistorySpec, FeatureNaming, feature_table
from cardtrail.operators.repeats import flag_repeats
from cardtrail.operators.reversals import unreversed_charges
from cardtrail.operators.sampling import oversample_training
from cardtrail.plans.loading import load_zip_archives
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CUSTOMER,
    ENTITIES,
    FEATURES,
    FOLDS,
    LABEL,
    PAIR_KEY,
    SEED,
    store_path,
)
from cardtrail.schema import Roles
from cardtrail.sources.deliveries import RECORD_NO
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import StoredTable

# Identify records by their position in the archive so that tie-breaking and sampling are deterministic across runs.
_ROLES = Roles(row_id="place")

_OUTCOMES = {"amount": AMOUNT, "fraud": LABEL}
_HISTORY = HistorySpec(
    _OUTCOMES, ENTITIES, combined=True, naming=FeatureNaming("{stat}_{value}_{entity}")
)
_CATEGORIES = ("merchant_category", "entry_mode", "card_present", "repeated", "weekday")

_SEARCH = GridSearch(
    (
        *FEATURES,
        "rw_amount_account",
        "ma_fraud_account",
        "rw_fraud_account",
        "rw_fraud_merchant",
        "man_amount_d2",
    ),
    models={
        "linear": PolynomialRegression(),
        "logistic": PolynomialRegression(loss=LOGISTIC, degree=1),
    },
    grids={
        "linear": {"degree": (1, 2), "l2": (0.001, 0.1)},
        "logistic": {"l2": (0.001, 0.01, 0.1)},
    },
    indicators="indicators",
    roles=_ROLES,
)


def archives_to_selected_model(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Load the archives, build features for unreversed charges, cross-validate, and report the best hyperparameters.

    Stores the loaded records, the feature table and the result of every grid point in every fold. Returns one row per
    model and metric.
    """
    records = load_zip_archives(spark, data_dir, store).withColumn(
        _ROLES.row_id, F.struct("file_id", RECORD_NO)
    )
    charges = materialize(unreversed_charges(records, [*PAIR_KEY, AMOUNT], _ROLES))
    feature_store = StoredTable(spark, store_path(spark, store, "study_features"))
    feature_store.replace(
        feature_table(
            flag_repeats(charges, PAIR_KEY, roles=_ROLES), _HISTORY, [ACCOUNT], _ROLES
        )
    )

    features_df = feature_store.read()
    labeled_df = features_df.filter(F.col(LABEL).isNotNull())
    labeled_df = labeled_df.select(
        _ROLES.row_id, CUSTOMER, ACCOUNT, LABEL, *_SEARCH.features, *_CATEGORIES
    )
    samples = ExpandingFolds(features_df, CUSTOMER, folds, roles=_ROLES).samples(
        labeled_df, reuse=True
    )
    # With a short history, an early fold may contain no fraud. Such a fold is trained without oversampling.
    samples = oversample_training(
        samples, ACCOUNT, folds, seed, strict=False, roles=_ROLES
    )

    # All folds share one vocabulary: regularization keeps the coefficient at zero for a category unseen in training.
    encoder = CategoryEncoder(inputCols=_CATEGORIES, layout="slots").fit(labeled_df)
    results_table = StoredTable(spark, store_path(spark, store, "study_results"))
    results_table.replace(
        _SEARCH.run(
            materialize(encoder.transform(samples.filter(is_in_any_fold()))), folds
        )
    )
    return best_grid_points(results_table.read()).select(
        "model", "metric", "best_score", "params"
    )

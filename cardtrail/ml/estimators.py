"""Fit and apply any ``pyspark.ml`` regressor or classifier on named feature columns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import finite, quoted
from cardtrail.ml.encoding import get_slot_blocks, get_slot_count
from cardtrail.ml.polynomial import terms
from cardtrail.ml.stage import Stage, declare_param
from cardtrail.schema import Roles

# Every training iteration waits for its slowest task, so keep partitions small.
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
_MAX_LISTED_INDICATORS = 200

_FEATURES_COLUMN = "_features"
_OUTPUT_COLUMNS = {
    "predictionCol": "_prediction",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
}


class FeatureVector(Stage, HasInputCols, Transformer):
    """Assembles the non-constant polynomial terms of ``inputCols`` and any one-hot indicators into a feature vector.

    Missing inputs become 0. With many indicators the vector is sparse, so per-row cost does not grow with their number.
    """

    degree = declare_param(
        "degree", "the highest number of inputs multiplied in a term"
    )
    interactionOnly = declare_param(
        "interactionOnly",
        "whether to leave out the terms that use an input more than once",
    )
    indicatorCol = declare_param(
        "indicatorCol",
        "optional further terms, from a CategoryEncoder with the layout 'slots'",
    )
    defaults = {"degree": 1, "interactionOnly": False, "indicatorCol": None}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = [F.coalesce(finite(name), F.lit(0.0)) for name in self["inputCols"]]
        values = terms(inputs, self["degree"], self["interactionOnly"])[1:]
        slots = self["indicatorCol"]
        slot_count = get_slot_count(dataset, slots) if slots else 0
        if slot_count <= _MAX_LISTED_INDICATORS:
            indicators = (
                F.expr(f"double(array_contains({quoted(slots)}, {slot}))")
                for slot in range(slot_count)
            )
            return dataset.withColumn(
                _FEATURES_COLUMN, array_to_vector(F.array(*values, *indicators))
            )

        # Supply sizes as column metadata so that neither OneHotEncoder nor VectorAssembler has to scan the data.
        temp_columns = [
            array_to_vector(F.array(*values)).alias(
                "_terms", metadata={"ml_attr": {"num_attrs": len(values)}}
            )
        ]
        blocks = [block for block in get_slot_blocks(dataset, slots) if block.size]
        index_columns, vector_columns = (
            [f"_{prefix}{i}" for i in range(len(blocks))]
            for prefix in ("place", "vector")
        )
        for name, block in zip(index_columns, blocks):
            metadata = {"ml_attr": {"type": "nominal", "num_vals": block.size + 1}}
            category_index = F.coalesce(
                block.slot_in(slots) - block.start, F.lit(block.size)
            )
            temp_columns.append(category_index.alias(name, metadata=metadata))
        indexed = dataset.select("*", *temp_columns)
        encoded = (
            OneHotEncoder(
                inputCols=index_columns, outputCols=vector_columns, dropLast=True
            )
            .fit(indexed)
            .transform(indexed)
        )
        assembler = VectorAssembler(
            inputCols=["_terms", *vector_columns],
            outputCol=_FEATURES_COLUMN,
            handleInvalid="keep",
        )
        return assembler.transform(encoded).drop(
            "_terms", *index_columns, *vector_columns
        )


class FraudScore(Stage, Transformer):
    """Replaces a Spark ML model's output columns with a single ``score`` column."""

    probability = declare_param(
        "probability",
        "whether the score is the probability of fraud, or else the prediction",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = F.col(_OUTPUT_COLUMNS["predictionCol"])
        if self["probability"]:
            # A model trained without fraud examples has only one class, so default to 0.
            score = F.coalesce(
                F.get(vector_to_array(F.col(_OUTPUT_COLUMNS["probabilityCol"])), 1),
                F.lit(0.0),
            )
        return dataset.withColumn("score", score).drop(
            _FEATURES_COLUMN, *_OUTPUT_COLUMNS.values()
        )


class TrainingSet(NamedTuple):
    """Training ``examples`` prepared by ``training_set``, reusable across estimators."""

    examples: DataFrame
    vector: FeatureVector
    weight: str | None

    def fit(self, estimator: Estimator, probability: bool = True) -> PipelineModel:
        """Fit ``estimator`` and return a pipeline of the vector, model and scoring stages. See ``fit_estimator``."""
        examples, column_params = self.examples, {
            "featuresCol": _FEATURES_COLUMN,
            "labelCol": "_label",
        }
        if self.weight and estimator.hasParam("weightCol"):
            column_params["weightCol"] = self.weight
        elif self.weight:
            examples = examples.withColumn(
                "_copy", F.explode(F.sequence(F.lit(1), self.weight))
            )
        examples = examples.select(*column_params.values())
        column_params |= {
            name: column
            for name, column in _OUTPUT_COLUMNS.items()
            if estimator.hasParam(name)
        }
        model = estimator.fit(
            examples,
            {
                estimator.getParam(name): column
                for name, column in column_params.items()
            },
        )
        return PipelineModel(
            [
                self.vector,
                model,
                FraudScore(
                    probability=probability and "probabilityCol" in column_params
                ),
            ]
        )


@contextmanager
def training_set(
    train: DataFrame,
    vector: FeatureVector,
    weight: str | None = None,
    roles: Roles = Roles(),
) -> Iterator[TrainingSet]:
    """Yield each row's feature ``vector``, label and optional ``weight``, cached until the context exits."""
    if weight:
        train = train.filter(F.col(weight) > 0)
    if not (row_count := train.count()):
        raise ValueError("there are no rows to train on")

    if roles.row_id in train.columns:
        # Ensembles sample by partition and row position, so make both deterministic for the same input rows.
        num_partitions = max(
            math.ceil(row_count / _ROWS_PER_PARTITION), _MIN_PARTITIONS
        )
        train = train.repartition(num_partitions, roles.row_id).sortWithinPartitions(
            roles.row_id
        )

    # Persist because estimators scan their input several times before caching it themselves.
    labelled = vector.transform(train).withColumn(
        "_label", F.col(roles.label).cast("double")
    )
    examples = labelled.select(
        _FEATURES_COLUMN, "_label", *([weight] if weight else [])
    ).persist()
    try:
        yield TrainingSet(examples, vector, weight)
    finally:
        examples.unpersist()


def fit_estimator(
    estimator: Estimator,
    train: DataFrame,
    vector: FeatureVector,
    weight: str | None = None,
    probability: bool = True,
    roles: Roles = Roles(),
) -> PipelineModel:
    """Fit ``estimator`` on each row's feature ``vector`` and return a saveable pipeline that adds a ``score`` column.

    ``weight`` names a column of integer frequency weights. The score is the fraud probability if ``probability``
    is set and the model provides one, and the prediction otherwise.
    """
    with training_set(train, vector, weight, roles) as training_data:
        return training_data.fit(estimator, probability)


def fit_and_score(
    estimator: Estimator,
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    degree: int = 1,
    indicators: str | None = None,
    weight: str | None = None,
    probability: bool = True,
    roles: Roles = Roles(),
) -> DataFrame:
    """Run ``fit_estimator`` on ``train`` with polynomial ``features`` and any ``indicators``, then score ``test``."""
    vector = FeatureVector(inputCols=features, degree=degree, indicatorCol=indicators)
    return fit_estimator(
        estimator, train, vector, weight, probability, roles
    ).transform(test)

"""Polynomial feature expansion. Terms are ordered by degree: two inputs at degree 2 give 1, a, b, aa, ab, bb."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement
from operator import mul

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import finite
from cardtrail.ml.stage import Stage, declare_param


def monomials(
    num_inputs: int, degree: int, interaction_only: bool = False
) -> list[tuple[int, ...]]:
    """Return the input indices multiplied in each term. The result for a lower degree is a prefix of this list."""
    combine = combinations if interaction_only else combinations_with_replacement
    return [
        factors
        for term_degree in range(degree + 1)
        for factors in combine(range(num_inputs), term_degree)
    ]


def terms(
    values: Sequence[Column], degree: int, interaction_only: bool = False
) -> list[Column]:
    """Return all polynomial terms up to ``degree``. With ``interaction_only``, exclude terms that repeat an input."""
    basis = monomials(len(values), degree, interaction_only)
    return [
        reduce(mul, (values[i] for i in factors)) if factors else F.lit(1.0)
        for factors in basis
    ]


class PolynomialTerms(Stage, HasInputCols, HasOutputCol, Transformer):
    """Adds the polynomial terms of ``inputCols`` as an array. Terms that use a null, NaN or infinite input are null."""

    degree = declare_param("degree", "the highest number of factors in a term")
    interactionOnly = declare_param(
        "interactionOnly",
        "whether to leave out the terms that use an input more than once",
    )
    defaults = {"degree": 2, "interactionOnly": False, "outputCol": "terms"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = [finite(name) for name in self["inputCols"]]
        return dataset.withColumn(
            self["outputCol"],
            F.array(*terms(values, self["degree"], self["interactionOnly"])),
        )

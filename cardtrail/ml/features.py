"""Pipeline stage that builds the feature table, so its configuration is saved with the model that depends on it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from cardtrail.ml.stage import Stage, declare_param
from cardtrail.operators.history import HistorySpec, FeatureNaming, feature_table
from cardtrail.schema import Roles


class HistoryFeatures(Stage, Transformer):
    """Breaks timestamp ties and adds history and calendar features using ``feature_table``."""

    spec = declare_param("spec", "the fields of the HistorySpec")
    tieKeys = declare_param("tieKeys", "the keys whose simultaneous rows are separated")
    roles = declare_param("roles", "the fields of the Roles")
    onlyWith = declare_param(
        "onlyWith",
        "an optional column; rows without a value in it serve only as history",
    )
    asDoubles = declare_param(
        "asDoubles", "whether the history features are rounded to doubles"
    )
    defaults = {"onlyWith": None, "asDoubles": False}

    @classmethod
    def of(
        cls, spec: HistorySpec, tie_keys: Sequence[str], roles: Roles = Roles()
    ) -> HistoryFeatures:
        """Create the stage from a history spec, tie keys and column roles."""
        return cls(spec=asdict(spec), tieKeys=list(tie_keys), roles=asdict(roles))

    def columns(self) -> list[str]:
        """Return the feature column names."""
        return [*self._history().columns(), "year", "month", "day", "weekday"]

    def _history(self) -> HistorySpec:
        return HistorySpec(
            **self["spec"] | {"naming": FeatureNaming(**self["spec"]["naming"])}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        roles = Roles(**self["roles"])
        return feature_table(
            dataset,
            self._history(),
            self["tieKeys"],
            roles,
            self["onlyWith"],
            self["asDoubles"],
        )

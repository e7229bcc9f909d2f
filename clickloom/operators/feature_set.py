"""Declarative definition of a model's predictors that can be built, saved and loaded."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from clickloom import storage
from clickloom.operators.features import add_features
from clickloom.operators.scaling import impute_and_scale
from clickloom.operators.specs import FeatureSpec
from clickloom.sources.tables import CLICK_KEY, LABEL


@dataclass(frozen=True)
class FeatureSet:
    """Passthrough click columns, followed by features computed over the full click log.

    ``categories`` lists the predictors that are categorical rather than numeric.
    """

    copied: tuple[str, ...]
    specs: tuple[FeatureSpec, ...]
    categories: tuple[str, ...]
    mean_imputed: tuple[str, ...] = ()
    max_scaled: tuple[str, ...] = ()

    @property
    def features(self) -> list[str]:
        """Names of the computed predictors."""
        return [spec.name for spec in self.specs]

    @property
    def predictors(self) -> list[str]:
        """Names of all predictors, in a fixed order."""
        return [*self.copied, *self.features]

    @property
    def horizon_gaps(self) -> list[str]:
        """Names of the time-gap features that are measured to a horizon if there is no next click."""
        return [spec.name for spec in self.specs if spec.horizon is not None]

    def build(self, clicks: DataFrame, staged_by: Sequence[str] = ()) -> DataFrame:
        """Build the feature table, with one row per click: split, click_id, label and predictors.

        ``staged_by`` stages the table partitioned by those columns. A partitioned write sorts each
        task's rows, so it runs in the size-bounded feature tasks, and scaling is applied on read.
        """
        features_df = add_features(
            clicks, self.specs, keep=[*CLICK_KEY, LABEL, *self.copied]
        )
        needs_scaling = self.mean_imputed or self.max_scaled
        if needs_scaling or staged_by:
            features_df = storage.stage(features_df, *staged_by)
        return (
            impute_and_scale(features_df, self.mean_imputed, self.max_scaled)
            if needs_scaling
            else features_df
        )

    def to_json(self) -> dict:
        """Serialize to a dict that can be saved with a model and restored by :meth:`from_json`."""
        if any(spec.aggregate for spec in self.specs):
            raise ValueError(
                "custom aggregates are code, and cannot be saved with a model"
            )
        return asdict(self)

    @classmethod
    def from_json(cls, document: dict) -> "FeatureSet":
        """Deserialize a feature set from the output of :meth:`to_json`."""
        fields = {
            **document,
            "specs": [FeatureSpec(**spec) for spec in document["specs"]],
        }
        return cls(**{name: tuple(values) for name, values in fields.items()})

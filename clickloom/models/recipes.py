"""Model specs that pair a feature set with a learner, and fitted models that score raw clicks."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from clickloom import storage
from clickloom.models.early_stopping import Boosting, boost_with_early_stopping
from clickloom.models.inputs import Encoding
from clickloom.models.neural import Network, NetworkSettings
from clickloom.models.stopping_metrics import AUC, Metric
from clickloom.models.trees import BoostedTrees, TreeSettings
from clickloom.operators.feature_set import FeatureSet
from clickloom.sources.tables import filter_splits

LEARNERS = {learner.__name__: learner for learner in (BoostedTrees, Network)}


@dataclass(frozen=True)
class ClickModel:
    """A fitted learner with its feature set and training report."""

    features: FeatureSet
    learner: BoostedTrees | Network
    report: dict

    def score(self, clicks: DataFrame) -> DataFrame:
        """Build the features over all of ``clicks``, and add the install ``score``."""
        return self.learner.score(self.features.build(clicks))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. Metadata is written last, so a partially saved model cannot be loaded."""
        metadata = {
            "learner": type(self.learner).__name__,
            "features": self.features.to_json(),
            "report": self.report,
        }
        self.learner.save(spark, path)
        storage.write_json(spark, metadata, f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """Load a model written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{path}/description")
        learner = LEARNERS[metadata["learner"]].load(spark, path)
        return cls(
            FeatureSet.from_json(metadata["features"]), learner, metadata["report"]
        )


@dataclass(frozen=True)
class Recipe:
    """The feature set and learner settings for an install prediction model."""

    features: FeatureSet
    settings: TreeSettings | NetworkSettings

    def encoding(self, train_df: DataFrame) -> Encoding:
        """Fit the feature encoding for tree models on the training rows only."""
        fitted = Encoding.fit(
            train_df, self.features.predictors, self.features.categories
        )
        return replace(fitted, horizon_gaps=self.features.horizon_gaps)

    def boost(self, features_df: DataFrame, metric: str | Metric = AUC) -> Boosting:
        """Boost on a stored feature table's train split, stopping early on its validation split."""
        train_df = filter_splits(features_df, "train")
        valid_df = filter_splits(features_df, "valid")
        return boost_with_early_stopping(
            train_df, valid_df, self.encoding(train_df), self.settings, metric
        )

    def fit(self, features_df: DataFrame, metric: str | Metric = AUC) -> ClickModel:
        """Fit a model on the train split of a stored feature table.

        Validation labels and the metric are used only with early stopping, to pick the best round.
        """
        train_df = filter_splits(features_df, "train")
        features = self.features
        settings = self.settings
        if isinstance(settings, NetworkSettings):
            learner = Network.fit(
                train_df, features.predictors, features.categories, settings
            )
            report = {"passes": settings.passes}
        elif settings.patience is None:
            learner = BoostedTrees.fit(train_df, self.encoding(train_df), settings)
            report = {"rounds": settings.rounds}
        else:
            result = self.boost(features_df, metric)
            learner, report = result.best, result.report()
        return ClickModel(features, learner, report)

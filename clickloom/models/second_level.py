"""Second-level (stacking) models, which combine click features with the base models' ranks."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom import storage
from clickloom.models.logistic import LogisticModel
from clickloom.models.trees import BoostedTrees
from clickloom.operators.feature_set import FeatureSet
from clickloom.operators.features import add_features
from clickloom.operators.ranking import with_rank
from clickloom.operators.scaling import MISSING, Ranges, fit_ranges, scale_to_ranges
from clickloom.operators.scores import model_columns, pivot_scores
from clickloom.operators.slices import repartition_by_size
from clickloom.sources.tables import CLICK_KEY

NEUTRAL_RANK = 0.5


@dataclass(frozen=True)
class SecondLevelInputs:
    """A feature set's computed features, followed by one relative rank per base model."""

    features: FeatureSet
    base_models: Sequence[str]

    @property
    def predictors(self) -> list[str]:
        """Names of the input columns, in a fixed order."""
        return [*self.features.features, *model_columns(self.base_models)]

    def build(self, clicks: DataFrame, scores_df: DataFrame) -> DataFrame:
        """Add the predictors to every click, filling null features with -1 and ranks with 0.5."""
        base_scores_df = scores_df.filter(col("model").isin(*self.base_models))
        ranked_df = with_rank(base_scores_df, ["split", "model"])
        pivoted_df = pivot_scores(
            ranked_df,
            self.base_models,
            CLICK_KEY,
            "rank_share",
            False,
            row_count=base_scores_df.count(),
        )
        features_df = add_features(clicks, self.features.specs)
        partitioned_df = repartition_by_size(features_df, clicks.count(), *CLICK_KEY)
        joined_df = partitioned_df.join(pivoted_df, list(CLICK_KEY), "left")
        return joined_df.fillna(
            dict.fromkeys(self.features.features, MISSING)
            | dict.fromkeys(model_columns(self.base_models), NEUTRAL_RANK)
        )


@dataclass(frozen=True)
class ScaledLogistic:
    """Logistic regression with selected predictors scaled by their training range."""

    ranges: Ranges
    logistic: LogisticModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        predictors: Sequence[str],
        cols_to_scale: Sequence[str],
    ) -> "ScaledLogistic":
        """Fit the scaling ranges and the regression on the same rows."""
        ranges = fit_ranges(train_df, cols_to_scale)
        model = LogisticModel.fit(scale_to_ranges(train_df, ranges), predictors)
        return cls(ranges, model or LogisticModel.of_one_class(train_df))

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Scale the predictors and add the install probability."""
        return scale_to_ranges(df, self.ranges).withColumn(
            output_col, self.logistic.probability()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling ranges and coefficients."""
        storage.write_json(spark, asdict(self), f"{path}/logistic")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaledLogistic":
        """Load a model written by :meth:`save`."""
        params = storage.read_json(spark, f"{path}/logistic")
        return cls(params["ranges"], LogisticModel(**params["logistic"]))


LEARNERS = {learner.__name__: learner for learner in (ScaledLogistic, BoostedTrees)}


@dataclass(frozen=True)
class SecondLevelModel:
    """A fitted learner and its input definition, for scoring new clicks given their base scores."""

    inputs: SecondLevelInputs
    learner: ScaledLogistic | BoostedTrees

    def score(self, clicks: DataFrame, scores_df: DataFrame) -> DataFrame:
        """Return (split, click_id, score) for every click."""
        return self.learner.score(self.inputs.build(clicks, scores_df)).select(
            *CLICK_KEY, "score"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. Metadata is written last, so a partially saved model cannot be loaded."""
        metadata = {
            "learner": type(self.learner).__name__,
            "features": self.inputs.features.to_json(),
            "base_models": list(self.inputs.base_models),
        }
        self.learner.save(spark, path)
        storage.write_json(spark, metadata, f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecondLevelModel":
        """Load a model written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{path}/description")
        inputs = SecondLevelInputs(
            FeatureSet.from_json(metadata["features"]), metadata["base_models"]
        )
        return cls(inputs, LEARNERS[metadata["learner"]].load(spark, path))

"""A class-weighted multilayer perceptron with two hidden layers, trained with Spark ML.

Categories are one-hot encoded, so the first layer learns an embedding for each value.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.models.inputs import FEATURES_COLUMN, class_weight
from clickloom.sources.tables import LABEL

# The perceptron holds each partition as dense blocks, with a column for every category value.
PARTITION_ROWS = 4_000


@dataclass(frozen=True)
class NetworkSettings:
    """Layer sizes and training hyperparameters.

    The perceptron does not support row weights, so the data is resampled to about ``max_examples``
    labelled rows, with each click's expected count proportional to its class weight. Keeping
    ``passes`` low prevents overfitting to the oversampled installs.
    """

    hidden_sizes: tuple[int, int] = (16, 8)
    passes: int = 15
    max_examples: int = 32_000
    install_weight: float = 0.99
    other_weight: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A fitted neural network and its feature encoding.

    ``spans`` holds each numeric feature's minimum positive and maximum training value.
    """

    spans: Mapping[str, Sequence[float]]
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        predictors: Sequence[str],
        categories: Sequence[str],
        settings: NetworkSettings,
    ) -> "Network":
        """Train on log loss, one-hot encoding every category value in the resampled data."""
        numeric_cols = [name for name in predictors if name not in categories]
        range_exprs = [
            array(F.min(when(col(c) > 0, col(c))), F.max(c)) for c in numeric_cols
        ]
        bounds = [
            span if span[0] else [1, 1]
            for span in train_df.agg(array(*range_exprs)).first()[0]
        ]
        spans = dict(zip(numeric_cols, bounds, strict=True))

        examples_df = _with_scaled_features(
            rebalance_classes(train_df, settings), spans
        )
        num_partitions = math.ceil(settings.max_examples / PARTITION_ROWS)
        partitioned_df = examples_df.repartition(
            num_partitions, "click_id"
        ).sortWithinPartitions("click_id")
        with storage.checkpointed(partitioned_df) as checkpointed_df:
            encoder = _build_encoder_pipeline(categories, numeric_cols).fit(
                checkpointed_df
            )
            encoded_df = encoder.transform(checkpointed_df)
            num_features = encoded_df.schema[FEATURES_COLUMN].metadata["ml_attr"][
                "num_attrs"
            ]
            perceptron = MultilayerPerceptronClassifier(
                featuresCol=FEATURES_COLUMN,
                labelCol=LABEL,
                probabilityCol="_probability",
                rawPredictionCol="",
                predictionCol="",
                layers=[num_features, *settings.hidden_sizes, 2],
                maxIter=settings.passes,
                seed=settings.seed,
            )
            return cls(
                spans, PipelineModel([*encoder.stages, perceptron.fit(encoded_df)])
            )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the install probability. Null and unseen values share one input per category."""
        scored_df = self.pipeline.transform(_with_scaled_features(df, self.spans))
        return scored_df.select(
            *df.columns, vector_to_array("_probability")[1].alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted pipeline and the scaling ranges."""
        self.pipeline.write().overwrite().save(f"{path}/network")
        storage.write_json(spark, dict(self.spans), f"{path}/spans")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        """Load a network written by :meth:`save`."""
        spans = storage.read_json(spark, f"{path}/spans")
        return cls(spans, PipelineModel.load(f"{path}/network"))


def rebalance_classes(train_df: DataFrame, settings: NetworkSettings) -> DataFrame:
    """Oversample or undersample clicks in proportion to class weight, deterministically by id.

    If the table is small enough, every click of the lower-weighted class is retained.
    """
    weight = class_weight(settings.install_weight, settings.other_weight)
    total_weight = train_df.agg(F.sum(weight.cast("decimal(20,10)"))).first()[0]
    if not total_weight:
        raise ValueError("there are no clicks to train on")
    min_weight = min(settings.install_weight, settings.other_weight)
    expected_copies = weight * min(
        settings.max_examples / float(total_weight), 1 / min_weight
    )
    uniform_draw = pmod(xxhash64("click_id", lit(settings.seed)), lit(2**52)) / 2**52
    copies = array_repeat(lit(0), floor(expected_copies + uniform_draw).cast("int"))
    return train_df.withColumn("_copy", explode(copies)).drop("_copy")


def _with_scaled_features(
    df: DataFrame, spans: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add log-scaled, centred versions of the non-negative numeric features."""
    scaled_cols = {
        f"_scaled_{name}": 4 * log1p(col(name) / low) / math.log1p(high / low) - 2
        for name, (low, high) in spans.items()
    }
    return df.withColumns(scaled_cols).fillna(0.0, list(scaled_cols))


def _build_encoder_pipeline(
    categories: Sequence[str], numeric_cols: Sequence[str]
) -> Pipeline:
    index_cols, one_hot_cols = (
        [f"_{prefix}_{name}" for name in categories] for prefix in ("code", "flags")
    )
    one_hot_stages = [
        StringIndexer(
            inputCols=list(categories), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
    ]
    input_cols = [*one_hot_cols, *[f"_scaled_{name}" for name in numeric_cols]]
    assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN)
    return Pipeline(stages=[*one_hot_stages, assembler] if categories else [assembler])

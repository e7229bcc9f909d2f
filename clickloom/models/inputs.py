"""Feature encoding of predictor columns for tree models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.time import SECONDS_PER_DAY
from clickloom.operators.lookups import left_join_lookup
from clickloom.operators.scaling import MISSING
from clickloom.sources.tables import LABEL

FEATURES_COLUMN = "_features"

# Smoothing prior: each category value gets this many pseudo-clicks at the overall install rate.
PRIOR_CLICKS = 100
FOLDS = 5

# Ten years: longer than any real gap, and shorter than the time to a horizon.
HORIZON_EDGE = 3_650 * SECONDS_PER_DAY

_RATES_SCHEMA = "column string, value bigint, lifts array<double>"


@dataclass(frozen=True)
class Encoding:
    """The predictor order and a target encoding (*lift*) for each category value seen in training.

    The lift is the value's smoothed install rate divided by the overall rate, which orders values
    as a tree would anyway. Rare values are retained; unseen and null values get a lift of 1.
    ``categories`` maps each categorical column to its cardinality. Numeric columns pass through,
    with nulls filled as -1.

    ``horizon_gaps`` are gap features that hold the time to a horizon when there is no next click.
    Trees split only at quantiles, so no split may separate those values from real gaps, and the
    smaller values of a later day would then be treated as real. An extra indicator input for each
    such feature provides exactly that split.
    """

    predictors: Sequence[str]
    categories: Mapping[str, int] = field(default_factory=dict)
    rates: DataFrame | None = None
    horizon_gaps: Sequence[str] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, predictors: Sequence[str], categories: Sequence[str]
    ) -> "Encoding":
        """Fit target encodings for all integer categories in one pass over the labelled clicks.

        Each value gets one out-of-fold lift per fold, plus one computed from all folds.
        """
        if not categories:
            return cls(list(predictors))
        overall_rate = train_df.agg(avg(LABEL)).first()[0] or 1.0
        long_df = train_df.unpivot(
            [_fold_id().alias("fold"), LABEL], list(categories), "column", "value"
        )

        def compute_lift(held_out_fold: int) -> Column:
            is_included = col("fold") != held_out_fold
            installs = count_if(is_included & (col(LABEL) == 1))
            return (installs / overall_rate + PRIOR_CLICKS) / (
                count_if(is_included) + PRIOR_CLICKS
            )

        grouped = long_df.dropna().groupBy(
            "column", col("value").cast("long").alias("value")
        )
        rates_df = storage.stage(
            grouped.agg(array(*map(compute_lift, range(FOLDS + 1))).alias("lifts"))
        )
        cardinalities = dict(rates_df.groupBy("column").count().collect())
        return cls(
            list(predictors),
            {name: cardinalities.get(name, 0) for name in categories},
            rates_df,
        )

    @property
    def inputs(self) -> list[str]:
        """Names of the columns that :meth:`encode` adds."""
        indicator_cols = [f"_edge_{name}" for name in self.horizon_gaps]
        return [*[f"_input_{name}" for name in self.predictors], *indicator_cols]

    @property
    def origins(self) -> list[str]:
        """The source predictor of each input column."""
        return [*self.predictors, *self.horizon_gaps]

    def only(self, predictors: Sequence[str]) -> "Encoding":
        """Return this encoding restricted to the given predictors."""
        categories = {
            name: size for name, size in self.categories.items() if name in predictors
        }
        gaps = [name for name in self.horizon_gaps if name in predictors]
        return Encoding(list(predictors), categories, self.rates, gaps)

    def encode(self, df: DataFrame, for_training: bool = False) -> DataFrame:
        """Add the encoded input columns as doubles.

        Training uses out-of-fold lifts to prevent target leakage: a rare value's lift would
        otherwise reveal the labels of its own clicks.
        """
        encoded_df, dtypes = df, dict(df.dtypes)
        folds = range(FOLDS) if for_training else [FOLDS]
        lift_cols = {
            name: [f"_lift_{fold}_{name}" for fold in folds] for name in self.categories
        }
        for name, size in self.categories.items():
            lookup_df = self.rates.filter(col("column") == name).selectExpr(
                f"CAST(value AS {dtypes[name]})", *[f"lifts[{fold}]" for fold in folds]
            )
            lookup_df = lookup_df.toDF(name, *lift_cols[name])
            encoded_df = left_join_lookup(
                encoded_df, lookup_df, [name], table_rows=size, keys_like=df
            )

        def encode_column(name: str) -> Column:
            if name in self.categories:
                return coalesce(
                    array(*lift_cols[name])[_fold_id() if for_training else 0], lit(1.0)
                )
            # Casting to float drops the low-order bits of a variance, which depend on row order.
            numeric_col = (
                col(name).cast("float") if dtypes[name] == "double" else col(name)
            )
            return coalesce(numeric_col.cast("double"), lit(float(MISSING)))

        indicators = [
            (encode_column(name) > HORIZON_EDGE).cast("double")
            for name in self.horizon_gaps
        ]
        exprs = [*map(encode_column, self.predictors), *indicators]
        input_cols = [
            expr.alias(name) for name, expr in zip(self.inputs, exprs, strict=True)
        ]
        return encoded_df.select(*df.columns, *input_cols)

    def vector(self) -> Column:
        """Return the encoded columns as one dense vector column."""
        metadata = {"ml_attr": {"num_attrs": len(self.inputs)}}
        return array_to_vector(array(*self.inputs)).alias(
            FEATURES_COLUMN, metadata=metadata
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Encode the predictors and add them as a feature vector for scoring."""
        return self.encode(df).select(*df.columns, self.vector())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lift table, followed by the encoding metadata."""
        if self.categories:
            storage.write_table(self.rates, f"{path}/lifts")
        storage.write_json(spark, vars(replace(self, rates=None)), f"{path}/encoding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        encoding = cls(**storage.read_json(spark, f"{path}/encoding"))
        if not encoding.categories:
            return encoding
        return replace(
            encoding, rates=spark.read.schema(_RATES_SCHEMA).parquet(f"{path}/lifts")
        )


def class_weight(install_weight: float, other_weight: float = 1.0) -> Column:
    """Return each row's training weight, which offsets the class imbalance of rare installs."""
    return when(col(LABEL) == 1, float(install_weight)).otherwise(float(other_weight))


def _fold_id() -> Column:
    return pmod(xxhash64("click_id"), lit(FOLDS))

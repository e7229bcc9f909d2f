"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Shards of the examples are trained in parallel, and their states averaged after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, struct, xxhash64

from clickloom import storage
from clickloom.llm.frames import with_struct_fields
from clickloom.llm.words import Words, to_list_array, iter_chunks, mix64, segment_sums

# Maximum phrase length, in words, for detecting consecutive repetition.
REPETITION_WORDS = 8


def _byte_shape(byte: int) -> int:
    """Map uppercase letters to A, other letters to a and digits to 0. Punctuation is unchanged."""
    character = chr(byte) if byte < 128 else "a"
    if not character.isalnum():
        return byte
    return ord("A" if character.isupper() else "0" if character.isdigit() else "a")


_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word and word-shape n-grams up to length ``order`` into ``2 ** bits`` features.

    Words are split on whitespace. A word's shape encodes the classes of its first character and
    last two characters, and whether it ends a recently seen bigram. This captures all-caps text,
    noise and repetition even in out-of-vocabulary words.

    Each value is the feature's relative frequency in the text, raised to the power ``damping``.
    ``padding`` is added to the denominator to smooth the values of short texts. One additional
    feature, the last, is the intercept and is always 1.
    """

    order: int = 2
    bits: int = 18
    damping: float = 0.75
    padding: int = 50

    @property
    def size(self) -> int:
        """The number of features."""
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors for non-null texts as (feature indices, values, row offsets)."""
        words = Words.of(texts)
        remaining = words.remaining()
        row_prefixes = words.owners() << (self.bits + 1)
        keys = [(np.arange(len(texts)) << (self.bits + 1)) + 2**self.bits]
        hashes = words.hashes()
        for tokens in (hashes, _word_shapes(words, hashes)):
            ngrams = np.zeros_like(tokens)
            for step in range(self.order):
                ngrams = mix64(ngrams + np.roll(tokens, -step))
                keys.append(
                    (row_prefixes + (ngrams >> (64 - self.bits)).view(np.int64))[
                        remaining > step
                    ]
                )

        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_ids, features = np.divmod(keys, 2 ** (self.bits + 1))
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        values = (
            counts / (segment_sums(counts, offsets) + self.padding)[row_ids]
        ) ** self.damping
        values[offsets[1:] - 1] = 1
        return features.astype(np.int32), values.astype(np.float32), offsets


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. Training uses at most ``max_examples`` labelled documents."""

    max_examples: int = 20_000
    shard_examples: int = 4_000
    passes: int = 4
    alpha: float = 12.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from summed adjusted gradients (z) and summed squared gradients (n)."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ):
        """Update the z and n rows of ``state`` in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, n + gradient**2


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    ngrams: HashedNgrams
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        ftrl: FtrlSettings = FtrlSettings(),
    ) -> "QualityModel":
        """Train on the full texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, 0/1 label).

        Rows with a null id or label are ignored, and null text is treated as empty. For duplicate
        ids, labels are averaged and the lexicographically smallest text is used. With no examples,
        every score is 0.5. Sampling, sharding and ordering depend only on the ids, so training is
        deterministic on any cluster.
        """
        with storage.short_lived_stages():
            sample = storage.stage(
                _sample_labelled_docs(docs, labels, ftrl.max_examples)
            )
            num_shards = math.ceil(sample.count() / ftrl.shard_examples)
            state = np.zeros((2, ngrams.size))
            if num_shards:
                with storage.checkpointed(
                    _build_training_examples(docs, sample, ngrams, num_shards)
                ) as examples:
                    for _ in range(ftrl.passes):
                        state = _train_averaged_epoch(examples, state, ftrl)
        return cls(ngrams, ftrl.weights(*state).astype(np.float32))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1, based only on each row's full ``text``.

        Null and empty texts get the intercept-only score. Identical texts get identical scores.
        """
        ngrams = self.ngrams
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            margins = [
                segment_sums(
                    weights.value[features] * values.astype(np.float64), offsets
                )
                for features, values, offsets in map(ngrams.of, iter_chunks(texts))
            ]
            return pa.array(_sigmoid(np.concatenate(margins)))

        return with_struct_fields(
            docs, struct(predict_probability("text").alias(output_col))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature settings and weights as JSON."""
        model_data = {"ngrams": asdict(self.ngrams), "weights": self.weights.tolist()}
        storage.write_json(spark, model_data, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        model_data = storage.read_json(spark, path)
        return cls(
            HashedNgrams(**model_data["ngrams"]),
            np.array(model_data["weights"], np.float32),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    content = np.frombuffer(words.content, np.uint8)
    bigrams = mix64(np.roll(hashes, 1)) + hashes
    is_repeat = np.zeros(len(hashes), bool)
    position = np.arange(len(hashes)) - words.bounds[words.owners()]
    for lag in range(1, REPETITION_WORDS + 1):
        is_repeat[lag:] |= (bigrams[lag:] == bigrams[:-lag]) & (position[lag:] > lag)
    shapes = is_repeat.astype(np.uint64)
    for byte_offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPES[content[byte_offsets]]
    return shapes


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return (doc_id, label, draw) for the labelled documents with the lowest id hashes."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return (
        matched_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(limit)
    )


def _build_training_examples(
    docs: DataFrame, sample: DataFrame, ngrams: HashedNgrams, num_shards: int
) -> DataFrame:
    @arrow_udf("features array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = [
            pa.StructArray.from_arrays(
                [to_list_array(features, offsets), to_list_array(values, offsets)],
                ["features", "values"],
            )
            for features, values, offsets in map(ngrams.of, iter_chunks(texts))
        ]
        return pa.concat_arrays(vectors)

    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    grouped_docs = texts.repartition(num_shards, "draw").groupBy(
        "draw", "doc_id", "label"
    )
    sorted_docs = grouped_docs.agg(F.min("text").alias("text")).sortWithinPartitions(
        "draw", "doc_id"
    )
    return with_struct_fields(sorted_docs, extract_features("text")).select(
        "label", "features", "values"
    )


def _train_averaged_epoch(
    examples: DataFrame, state: np.ndarray, ftrl: FtrlSettings
) -> np.ndarray:
    """Train each shard from the broadcast state and average the updates, weighted by shard size."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        num_examples = 0
        for batch in batches:
            for label, features, values in zip(*batch.columns):
                ftrl.learn(
                    local_state,
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
            num_examples += len(batch)
        if num_examples:
            delta = (local_state - broadcast_state.value).astype(np.float32)
            updated_features = np.append(
                np.flatnonzero(delta[:, :-1].any(axis=0)), local_state.shape[1] - 1
            )
            z, n = delta[:, updated_features]
            row_counts = np.full(len(updated_features), num_examples)
            yield pa.record_batch(
                {"feature": updated_features, "z": z, "n": n, "rows": row_counts}
            )

    deltas = examples.mapInArrow(
        train_shard, "feature long, z float, n float, rows long"
    )
    weighted_sums = [
        F.sum(col(name).cast("double") * col("rows")).alias(name) for name in "zn"
    ]
    totals = (
        deltas.groupBy("feature")
        .agg(*weighted_sums, F.sum("rows").alias("rows"))
        .toArrow()
    )
    broadcast_state.destroy()

    # Every shard emits the intercept feature, so its row count is the total number of examples.
    feature_ids, z, n, row_counts = (column.to_numpy() for column in totals.columns)
    state = state.copy()
    state[:, feature_ids] += (np.stack([z, n]) / row_counts.max()).astype(np.float32)
    return state

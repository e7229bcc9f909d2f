"""Evaluation metrics for early stopping, computed for each boosting round."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log, when

from clickloom.models.inputs import class_weight
from clickloom.operators.metrics import roc_auc
from clickloom.sources.tables import LABEL

# Clip probabilities this far from 0 and 1, so a confidently wrong prediction has a finite loss.
MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Metric:
    """An evaluation metric for boosting rounds.

    ``measure`` aggregates (round, is_attributed, score) rows into one (round, value) row per round.

    A weighted-mean metric may also provide ``sums``, which maps arrays of labels and scores to a
    partial weighted sum and total weight. Boosting then aggregates those within its tasks.
    """

    name: str
    measure: Callable[[DataFrame], DataFrame]
    higher_is_better: bool
    sums: Callable[[np.ndarray, np.ndarray], tuple[float, float]] | None = None

    def beats(self, value: float | None, best: float | None) -> bool:
        """Return whether ``value`` strictly improves on ``best``. None is never an improvement."""
        if value is None or best is None:
            return value is not None
        return value > best if self.higher_is_better else value < best


AUC = Metric(
    "auc", lambda scores_df: roc_auc(scores_df, ["round"]).select("round", "auc"), True
)


def log_loss(install_weight: float = 1.0) -> Metric:
    """Return the mean log loss metric (natural log), weighting installs by ``install_weight``."""

    def evaluate(scores_df: DataFrame) -> DataFrame:
        true_class_prob = when(col(LABEL) == 1, col("score")).otherwise(
            1 - col("score")
        )
        clipped = least(
            greatest(true_class_prob, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
        )
        weight = class_weight(install_weight)
        return scores_df.groupBy("round").agg(
            F.sum(-weight * log(clipped)) / F.sum(weight)
        )

    def compute_partial_sums(
        labels: np.ndarray, scores: np.ndarray
    ) -> tuple[float, float]:
        clipped = np.where(labels, scores, 1 - scores).clip(
            MIN_PROBABILITY, 1 - MIN_PROBABILITY
        )
        weight = np.where(labels, float(install_weight), 1.0)
        return -(weight * np.log(clipped)).sum(), weight.sum()

    return Metric("log_loss", evaluate, False, compute_partial_sums)


def resolve_metric(metric: str | Metric, install_weight: float) -> Metric:
    """Look up ``auc`` or class-weighted ``log_loss`` by name, or return a custom metric as is."""
    metrics_by_name = {m.name: m for m in (AUC, log_loss(install_weight))}
    if isinstance(metric, str) and metric not in metrics_by_name:
        raise ValueError(
            f"unknown metric {metric!r}; use one of {sorted(metrics_by_name)} or a Metric"
        )
    return metrics_by_name.get(metric, metric)

"""Gradient boosting with early stopping on a validation metric.

Each round fits a tree to the Newton step of the weighted log loss, and each click's log odds are
updated incrementally. No tree is fitted twice, or after the stopping round.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickloom.models.binning import BinnedClicks, Bins
from clickloom.models.blocks import Tree
from clickloom.models.inputs import Encoding
from clickloom.models.stopping_metrics import AUC, Metric, resolve_metric
from clickloom.models.trees import BoostedTrees, Booster, TreeSettings


@dataclass(frozen=True)
class Boosting:
    """A completed run: all trees up to the stopping round, and the metric after each round."""

    bins: Bins
    trees: Sequence[Tree]
    metric: Metric
    curve: Sequence[float | None]
    best_round: int

    @property
    def best(self) -> BoostedTrees:
        """The model at the best round, used for scoring."""
        return self.after(self.best_round)

    def after(self, rounds: int) -> BoostedTrees:
        """Return the model truncated to its first ``rounds`` trees."""
        encoding = self.bins.encoding
        trees = self.trees[:rounds]
        return BoostedTrees(
            encoding, [self.bins.unbinned(tree, encoding) for tree in trees]
        )

    def measure(self, clicks: DataFrame, metric: Metric) -> list[float | None]:
        """Evaluate ``metric`` on all the labelled ``clicks`` after each round."""
        with BinnedClicks(clicks, self.bins) as binned:
            return binned.measure(self.trees, metric)

    def report(self, split: str = "valid") -> dict:
        """Return the best round, its metric on the named split and the number of rounds run."""
        return {
            "best_round": self.best_round,
            f"{split}_{self.metric.name}": self.curve[self.best_round - 1],
            "rounds": len(self.curve),
        }


def boost_with_early_stopping(
    train_df: DataFrame,
    valid_df: DataFrame,
    encoding: Encoding,
    settings: TreeSettings,
    metric: str | Metric = AUC,
) -> Boosting:
    """Boost until ``metric`` on ``valid_df`` has not improved for ``settings.patience`` rounds.

    The metric and validation labels only determine when to stop; they do not affect any tree.
    """
    metric = resolve_metric(metric, settings.install_weight)
    trees, curve, best = [], [], 1
    with (
        Booster(train_df, encoding, [encoding], settings, newton=True) as booster,
        BinnedClicks(valid_df, booster.bins) as binned_valid,
    ):
        while rounds_to_run := min(best + settings.patience, settings.rounds) - len(
            trees
        ):
            trees += [booster.grow()[0] for _ in range(rounds_to_run)]
            curve += binned_valid.measure(trees[-rounds_to_run:], metric)
            best = best_round(curve, settings.patience, metric)
    return Boosting(booster.bins, trees, metric, curve, best)


def best_round(
    curve: Sequence[float | None], patience: int, metric: Metric = AUC
) -> int:
    """Return the earliest round (1-based) with no improvement in the next ``patience`` rounds."""
    best = 1
    for round_number, value in enumerate(curve, start=1):
        if round_number <= best + patience and metric.beats(value, curve[best - 1]):
            best = round_number
    return best

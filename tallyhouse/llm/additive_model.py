"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013)."""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# The one or two features that a lookup table is indexed by.
Term = tuple[int, ...]

# Number of bins per feature that are merged into one cell of a pairwise table.
_PAIR_COARSENING = 8


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Each cycle grows one shallow tree per term. ``min_gain`` is the chi-squared gain required to split.
    """

    bins: int = 256
    pairs: int = 6
    cycles: int = 80
    depth: int = 2
    learning_rate: float = 0.05
    ridge: float = 1.0
    min_gain: float = 6.0


@dataclass
class AdditiveModel:
    """A classifier whose log-odds are ``intercept`` plus one value per lookup table, indexed by the row's bins."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(n_features, n_rows)``."""
        return np.stack(
            [
                edges.searchsorted(values)
                for edges, values in zip(self.edges, features.T, strict=True)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(_cells(bins, term))]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(self.bins(features)))


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects by boosting, then the pairwise interactions that best explain the residuals.

    With no training rows, the model predicts 0.5.
    """
    quantiles = np.linspace(0, 1, config.bins + 1)[1:-1]
    edges = [
        np.unique(np.quantile(values, quantiles)) if len(values) else values
        for values in features.T
    ]
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    )
    trainer = _Trainer(model, model.bins(features), labels, config)
    trainer.boost([(feature,) for feature in range(len(edges))])
    trainer.boost(
        sorted(
            combinations(range(len(edges)), 2), key=trainer.interaction, reverse=True
        )[: config.pairs]
    )
    return model


class _Trainer:
    def __init__(
        self,
        model: AdditiveModel,
        bins: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        self.model = model
        self.bins = bins
        self.labels = labels
        self.boosting = config
        self.log_odds = model.log_odds(bins)

    def boost(self, terms: list[Term]) -> None:
        """Update the terms round-robin in small steps, so that correlated features share their effect."""
        for _ in range(self.boosting.cycles):
            for term in terms:
                cells, hist = self._histogram(term)
                step = np.zeros(hist.shape[1:])
                self._grow(hist, step, self.boosting.depth)
                self.model.tables[term] = self.model.tables.get(term, 0) + step
                self.log_odds += step.ravel()[cells]

    def interaction(self, pair: Term) -> float:
        """Return the gain of the best four-quadrant split of a feature pair."""
        corner = self._histogram(pair)[1].cumsum(axis=1).cumsum(axis=2)
        rows = corner[:, :, -1:]
        columns = corner[:, -1:, :]
        total = corner[:, -1:, -1:]
        return sum(
            map(
                self._gain,
                (
                    corner,
                    rows - corner,
                    columns - corner,
                    total - rows - columns + corner,
                ),
            )
        ).max()

    def _histogram(self, term: Term) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's cell index and the per-cell sums of log-likelihood gradients and negated Hessians."""
        shape = _cells(np.array([len(edges) for edges in self.model.edges]), term) + 1
        cells = np.ravel_multi_index(_cells(self.bins, term), shape)
        probs = _logistic(self.log_odds)
        derivatives = (self.labels - probs, probs * (1 - probs))
        return cells, np.stack(
            [
                np.bincount(cells, values, np.prod(shape)).reshape(shape)
                for values in derivatives
            ]
        )

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.boosting.ridge)

    def _grow(self, hist: np.ndarray, step: np.ndarray, depth: int) -> None:
        """Grow a tree on ``hist`` and write its damped Newton updates to ``step`` in place."""
        total = hist.reshape(2, -1).sum(axis=1)
        best_gain = self._gain(total) + self.boosting.min_gain
        best_split = None
        for axis in range(step.ndim if depth else 0):
            left = (
                np.moveaxis(hist, axis + 1, 1)
                .reshape(2, step.shape[axis], -1)
                .cumsum(axis=1)
                .cumsum(axis=2)
            )
            gains = self._side_gains(left, depth) + self._side_gains(
                left[:, -1:] - left, depth
            )
            if gains[:-1].max(initial=0) > best_gain:
                best_gain = gains[:-1].max()
                best_split = (axis, [gains[:-1].argmax() + 1])
        if best_split is None:
            step[...] = (
                self.boosting.learning_rate
                * total[0]
                / (total[1] + self.boosting.ridge)
            )
            return
        axis, index = best_split
        for child_hist, child_step in zip(
            np.split(hist, index, axis + 1), np.split(step, index, axis), strict=True
        ):
            self._grow(child_hist, child_step, depth - 1)

    def _side_gains(self, side: np.ndarray, depth: int) -> np.ndarray:
        """Return the gain on one side of each candidate split.

        Looks ahead to a split on the other feature, since capturing an interaction requires both.
        """
        leaf_gain = self._gain(side[:, :, -1])
        if depth < 2:
            return leaf_gain
        split_gain = (self._gain(side) + self._gain(side[:, :, -1:] - side)).max(axis=1)
        return np.maximum(leaf_gain, split_gain - self.boosting.min_gain)


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    return bins[list(term)] // _PAIR_COARSENING ** (len(term) - 1)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

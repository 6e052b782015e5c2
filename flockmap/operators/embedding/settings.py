"""Embedding configuration: the hyperparameter grid and the settings shared by all trials."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from flockmap.functions.checks import require_choice
from flockmap.functions.distances import Metric
from flockmap.operators.neighbors import SearchSizes

INIT_METHODS = ("spectral", "random")


class Trial(NamedTuple):
    """One hyperparameter combination. ``n_neighbors`` includes the sample itself."""

    n_neighbors: int = 15
    learning_rate: float = 1.0
    spread: float = 1.0


@dataclass(frozen=True)
class EmbeddingGrid:
    """Candidate values for each hyperparameter in a grid search."""

    n_neighbors: Sequence[int] = (15, 20, 25, 30, 35, 40, 45, 50)
    learning_rate: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
    spread: Sequence[float] = (0.5, 1.0, 1.5, 2.0)

    def trials(self) -> list[Trial]:
        """Return the distinct combinations, sorted in tie-breaking order."""
        combinations = itertools.product(
            self.n_neighbors, self.learning_rate, self.spread
        )
        return sorted(
            {Trial(int(k), float(lr), float(spread)) for k, lr, spread in combinations}
        )


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings shared by all trials. ``neighbor_slack > 1`` enables approximate neighbor search."""

    n_components: int = 3
    metric: Metric = Metric()
    init: str = "spectral"
    min_dist: float = 0.0
    n_epochs: int = 64
    seed: int = 42
    neighbor_slack: float = 1.0
    sizes: SearchSizes = SearchSizes()

    def __post_init__(self) -> None:
        require_choice("embedding start", self.init, INIT_METHODS)
        if self.n_components < 2:
            raise ValueError(
                f"An embedding needs at least 2 dimensions, not {self.n_components}"
            )
        if self.min_dist < 0 or self.n_epochs < 1:
            raise ValueError(
                "min_dist must not be negative and n_epochs must be positive"
            )

    def objection_to(self, trial: Trial) -> str | None:
        """Return a validation error message for ``trial``, or ``None`` if it is valid."""
        if trial.n_neighbors < 2:
            return "n_neighbors must be at least 2"
        if not 0 < trial.learning_rate < math.inf:
            return "learning_rate must be positive"
        if not 0 < trial.spread < math.inf or trial.spread < self.min_dist:
            return "spread must be positive and at least min_dist"
        return None

"""Match scores.

The batch score rewards blood compatibility, the organ and the city, plus ten
points per urgency step. The live score adds a bonus when donor and recipient
share the identical blood group. Weights are parameters with the demonstration
defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weights:
    # Points for a blood-compatible pair, the same organ and the same city.
    compatible: int = 50
    organ: int = 30
    city: int = 20
    # Points per urgency step (1 to 5).
    per_urgency: int = 10
    # Live-score bonus when both blood groups are identical.
    exact_group: int = 10

    @property
    def base(self) -> int:
        return self.compatible + self.organ + self.city


DEFAULT_WEIGHTS = Weights()


def base_score(urgency: Column, weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Batch score; it does not depend on the donor beyond compatibility."""
    return (F.lit(weights.base) + urgency * F.lit(weights.per_urgency)).cast("int")


def live_score(urgency: Column, exact: Column, weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Batch score plus the exact-group bonus; ``exact`` is a 0/1 integer column."""
    return (base_score(urgency, weights) + exact * F.lit(weights.exact_group)).cast("int")

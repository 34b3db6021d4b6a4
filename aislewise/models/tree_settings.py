"""Hyperparameters shared by all tree models, and candidate generation for hyperparameter search."""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from aislewise.functions.draws import DEFAULT_SEED

LEARNERS = ("boosting", "forest")
SEARCH_STRATEGIES = ("random", "grid")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for boosted trees or a random forest. ``learning_rate`` applies only to boosting.

    If ``head_start`` is set, pooled boosting pipelines training: each tree starts once the previous one has
    that many levels rather than when it is complete, so training takes that many passes per tree regardless
    of depth. Every split still uses the residuals of all earlier trees, grown at least as deep as the split
    itself. The last level and its leaves use the residuals of the complete trees.
    """

    learner: str = "boosting"
    depth: int = 5
    trees: int = 70
    learning_rate: float = 0.1
    subsample: float = 0.9
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED
    head_start: int | None = None

    def __post_init__(self):
        if self.learner not in LEARNERS:
            raise ValueError(
                f"Unknown learner {self.learner!r}; choose from {', '.join(LEARNERS)}"
            )


def candidates(
    base: TreeSettings, search: str = "grid", draws: int = 10, **param_grid: Sequence
) -> list[TreeSettings]:
    """Return variants of ``base``: the full parameter grid, or up to ``draws`` sampled without replacement."""
    if search not in SEARCH_STRATEGIES:
        raise ValueError(
            f"Unknown search {search!r}; choose from {', '.join(SEARCH_STRATEGIES)}"
        )
    grid = [
        replace(base, **dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]
    return (
        grid
        if search == "grid"
        else random.Random(base.seed).sample(grid, min(draws, len(grid)))
    )

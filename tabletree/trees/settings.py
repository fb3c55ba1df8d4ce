"""Decision tree hyperparameters and the search grid used to tune them."""

from dataclasses import dataclass

from tabletree.functions.impurity import IMPURITIES, MIN_GAIN
from tabletree.operators.splits import DEFAULT_NUM_FOLDS

DEFAULT_NUM_BINS = 70
MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for training a decision tree.

    A node shallower than `max_depth` splits if both children get at least `min_rows` rows and the gain exceeds
    `min_gain`.
    """

    max_depth: int = 10
    min_rows: int = 100
    impurity: str = "entropy"
    min_gain: float = MIN_GAIN

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"the depth must be from 0 to {MAX_DEPTH}, not {self.max_depth}"
            )
        if self.min_rows < 1:
            raise ValueError(f"a leaf needs at least one row, not {self.min_rows}")
        if self.impurity not in IMPURITIES:
            raise ValueError(
                f"the impurity must be one of {sorted(IMPURITIES)}, not {self.impurity!r}"
            )


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter grid for cross-validation.

    Disabling `merge_copies` skips merging duplicate rows before fitting, so replicated data produces the same
    training load as distinct data of that size. Disable it for load tests only.
    """

    max_depths: tuple[int, ...] = (5, 10, 15, 20)
    min_rows: tuple[int, ...] = (100, 250, 500)
    impurity: str = "entropy"
    bins: int = DEFAULT_NUM_BINS
    folds: int = DEFAULT_NUM_FOLDS
    merge_copies: bool = True

    def __post_init__(self) -> None:
        if not self.max_depths or not self.min_rows or self.bins < 2 or self.folds < 2:
            raise ValueError(
                "a grid needs a depth, a leaf size, two bins and two folds at least"
            )

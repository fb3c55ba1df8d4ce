"""Impurity measures weighted by row count.

Weighted impurities are additive across the children of a split and never decrease when rows are added.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Gains within GAIN_TOLERANCE of the best gain count as ties. Gains below MIN_GAIN are rounding noise.
GAIN_TOLERANCE = 1e-12
MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Impurity:
    """SQL templates for an impurity: `term` for a class of `n` rows, `total` for `n` rows given the summed `terms`."""

    term: str
    total: str
    has_whole_terms: bool = False


ENTROPY = Impurity(
    term="({n}) * log2(greatest({n}, 1))",
    total="({n}) * log2(greatest({n}, 1)) - ({terms})",
)
GINI = Impurity(
    term="double({n}) * ({n})",
    total="({n}) - ({terms}) / greatest({n}, 1)",
    has_whole_terms=True,
)
IMPURITIES = {"entropy": ENTROPY, "gini": GINI}


def grouped_entropy(count_col: str) -> Column:
    """Aggregate class counts into entropy in bits, weighted by row count. Expects one input row per class."""
    return expr(
        ENTROPY.total.format(
            n=f"sum({count_col})", terms=f"sum({ENTROPY.term.format(n=count_col)})"
        )
    )

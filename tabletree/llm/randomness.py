"""Statistical tests for whether a token was drawn at random from its encoding's alphabet.

Failing to reject randomness would prove nothing, especially for a short token. The null hypothesis is therefore the
opposite: the token deviates from randomness at least as much per character as identifiers and words do. A small
p-value is then evidence of randomness, and short tokens can only provide weak evidence.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
# Per-character contribution of an identifier such as "parseHttp2Header" to the summed test statistics. In real
# source code, 75% of identifiers exceed this at 16 characters, and nearly all do at 32.
NONCENTRALITY_PER_CHAR = 1.0


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character `classes`, such as digits and uppercase letters."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        """All characters in the encoding."""
        return "".join(self.classes)


# Sorted by alphabet size, ascending.
ENCODINGS = (
    Encoding("hex", (_DIGITS, "abcdef")),
    Encoding("hex", (_DIGITS, "ABCDEF")),
    Encoding("base32", (_UPPER, "234567")),
    Encoding("base36", (_DIGITS, _LOWER)),
    Encoding("base36", (_DIGITS, _UPPER)),
    Encoding("base62", (_DIGITS, _UPPER, _LOWER)),
    Encoding("base64", (_UPPER, _LOWER, _DIGITS + "+/")),
    Encoding("base64", (_UPPER, _LOWER, _DIGITS + "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that contains all the token's characters, or None."""
    characters = set(token)
    return next(
        (encoding for encoding in ENCODINGS if characters.issubset(encoding.alphabet)),
        None,
    )


def run_randomness_tests(token: str, encoding: Encoding) -> dict[str, float]:
    """Compute four statistics that are approximately chi-squared for random tokens and grow with length otherwise.

    `uniformity` detects characters that repeat too often, and `balance` detects over- or underrepresented classes.
    `runs` detects too few or too many class transitions, and `serial` detects correlation between adjacent characters.
    """
    alphabet, length = encoding.alphabet, len(token)
    char_to_class = {
        character: class_id
        for class_id, members in enumerate(encoding.classes)
        for character in members
    }
    class_ids = [char_to_class[character] for character in token]
    class_probs = [len(members) / len(alphabet) for members in encoding.classes]
    class_counts = map(class_ids.count, range(len(class_probs)))
    return {
        "uniformity": max(0.0, _uniformity_z_score(token, len(alphabet))) ** 2,
        "balance": sum(
            (observed - length * p) ** 2 / (length * p)
            for observed, p in zip(class_counts, class_probs)
        ),
        "runs": _runs_z_score(class_ids, class_probs) ** 2,
        "serial": _serial_correlation_z_score(
            [*map(alphabet.index, token)], len(alphabet)
        )
        ** 2,
    }


def structure_p_value(token: str, encoding: Encoding) -> float:
    """Return the probability that a structured token of this length scores at least as low in `run_randomness_tests`.

    Its summed statistics would be noncentral chi-squared, whose square root is approximately normal with variance 1.
    """
    degrees_of_freedom = len(encoding.classes) + 1.5
    expected = math.sqrt(NONCENTRALITY_PER_CHAR * len(token) + degrees_of_freedom - 1)
    return (
        math.erfc(
            (expected - math.sqrt(sum(run_randomness_tests(token, encoding).values())))
            / math.sqrt(2)
        )
        / 2
    )


def _uniformity_z_score(token: str, alphabet_size: int) -> float:
    """Return Pearson's chi-squared statistic over the alphabet as a z-score, using the Wilson-Hilferty transform."""
    chi_squared = alphabet_size / len(token) * sum(
        count**2 for count in Counter(token).values()
    ) - len(token)
    variance = 2 / (9 * (alphabet_size - 1))
    return (math.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / math.sqrt(
        variance
    )


def _runs_z_score(class_ids: list[int], class_probs: list[float]) -> float:
    """Return the z-score of the number of adjacent same-class pairs, assuming independent draws."""
    n_pairs = len(class_ids) - 1
    p_pair = sum(p**2 for p in class_probs)
    p_triple = sum(p**3 for p in class_probs)
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair**2
    )
    return (
        sum(first == second for first, second in pairwise(class_ids)) - n_pairs * p_pair
    ) / math.sqrt(variance)


def _serial_correlation_z_score(values: list[int], alphabet_size: int) -> float:
    """Return the z-score of the lag-1 autocorrelation."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum(
        (first - mean) * (second - mean) for first, second in pairwise(values)
    )
    return product_sum / (variance * math.sqrt(len(values) - 1))

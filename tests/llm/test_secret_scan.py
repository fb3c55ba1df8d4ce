"""Tests for secret scanning. All passwords and keys are fake, and most are randomly generated."""

import random
import re
import string

import pytest

from tabletree.llm.randomness import run_randomness_tests, infer_encoding

BASE62 = string.ascii_letters + string.digits
NAME_PARTS = "get set parse Http Request Buffer Stream Factory Index Table User Config Handler Version 2 64 _".split()
FRAGMENTS = (
    """password|Api_Key|TOKEN|ſecret|=| : |"|'| |😀|AKIA|MADEUP00|0123abcd|x.y""".split(
        "|"
    )
)


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def expected_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    pattern_specs = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in pattern_specs
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "token, statistic",
    [
        ("aQQa7" * 8, "uniformity"),
        ("Q7" + string.ascii_lowercase[::3] + string.ascii_lowercase[1::3], "balance"),
        ("0A1B2C3D4E5F6A7B8C9D0E1F2A3B4C5D", "runs"),
        (BASE62, "serial"),
    ],
)
def test_each_statistic_detects_its_non_random_pattern(token, statistic):
    assert run_randomness_tests(token, infer_encoding(token))[statistic] > 12


def test_random_token_statistics_match_theoretical_means():
    results = [
        run_randomness_tests(token, infer_encoding(BASE62))
        for token in (random_string(seed, BASE62, 40) for seed in range(3_000))
    ]
    means = {
        name: sum(result[name] for result in results) / len(results)
        for name in results[0]
    }
    assert means == pytest.approx(
        {"uniformity": 0.5, "balance": 2, "runs": 1, "serial": 1}, rel=0.15
    )

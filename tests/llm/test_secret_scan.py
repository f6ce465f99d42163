"""Test pattern- and randomness-based secret detection. All keys and passwords are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from roomtide.llm.randomness import run_randomness_tests, detect_encoding
from tests.rows import records, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def find_secrets_by_regex(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_randomness_p_values_match_reference_statistics(spark):
    token = "00a1b2ffee0017c3d9e8f7aa0011223344"
    digits = [int(digit, 16) for digit in token]
    num_pairs = len(token) - 1
    expected_count = len(token) / 16
    chi_squared = (
        sum((Counter(digits)[n] - expected_count) ** 2 for n in range(16))
        / expected_count
    )
    crossings = sum((a < 8) != (b < 8) for a, b in pairwise(digits))
    serial_score = sum((a - 7.5) * (b - 7.5) for a, b in pairwise(digits)) / 21.25
    rng = Random(4)
    exceedances = [rng.gammavariate(7.5, 2) > chi_squared for _ in range(50_000)]

    p_values = (
        spark.range(1)
        .select(run_randomness_tests(F.lit(token), detect_encoding(F.lit(token))))
        .first()[0]
    )
    assert p_values.symbols == pytest.approx(
        sum(exceedances) / len(exceedances), abs=0.01
    )
    for p_value, score in [
        (p_values.runs, 2 * crossings - num_pairs),
        (p_values.serial, serial_score),
    ]:
        assert p_value == pytest.approx(
            2 * NormalDist().cdf(-abs(score) / math.sqrt(num_pairs)), abs=1e-6
        )

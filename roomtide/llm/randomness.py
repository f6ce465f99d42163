"""Statistical tests for whether a token's symbols are uniformly random, as built-in expressions."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.llm.expressions import let, total

_LETTERS = string.ascii_uppercase + string.ascii_lowercase

# Alphabets of common key encodings, ordered from smallest to largest.
ENCODINGS = {
    "base16": string.digits + "abcdef",
    "base16_upper": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": string.digits + _LETTERS,
    "base64": _LETTERS + string.digits + "+/",
    "base64_url": _LETTERS + string.digits + "-_",
}

# Character classes that partition any alphabet. Words and numbers are highly skewed across them.
_SYMBOL_CLASSES = ("[aeiou]", "[b-df-hj-np-tv-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")

# The coefficients of Abramowitz and Stegun's approximation 7.1.26 of the error function.
_ERF_SCALE = 0.3275911
_ERF_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that contains all of the token's symbols, or null."""
    cases = (
        F.when(token.rlike(f"^[{re.escape(symbols)}]+$"), name)
        for name, symbols in ENCODINGS.items()
    )
    return F.coalesce(*cases)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values for the null hypothesis that symbols are independent and uniform.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over individual symbols and
    character classes. ``runs`` counts transitions between the two halves of the alphabet, and
    ``serial`` tests the lag-1 autocorrelation of the symbol values.
    """
    alphabets = F.create_map(
        *[F.lit(part) for entry in ENCODINGS.items() for part in entry]
    )

    def compute_p_values(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        values = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        )
        return let(
            values,
            lambda values: F.struct(
                _symbol_uniformity_test(values, alphabet_size).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(values, alphabet_size).alias("runs"),
                _serial_correlation_test(values, alphabet_size).alias("serial"),
            ),
        )

    return let(alphabets[encoding], compute_p_values)


def combine_p_values(p_values: Column) -> Column:
    """Combine the p-values with the Bonferroni correction, which is valid for dependent tests."""
    test_names = ("symbols", "classes", "runs", "serial")
    return let(
        p_values,
        lambda p: F.least(
            F.lit(1.0), *[p[name] * len(test_names) for name in test_names]
        ),
    )


def _symbol_uniformity_test(values: Column, alphabet_size: Column) -> Column:
    expected = F.size(values) / alphabet_size

    def squared_deviation(symbol: Column) -> Column:
        return F.pow(
            F.size(F.filter(values, lambda value: value == symbol)) - expected, 2
        )

    statistic = (
        total(F.transform(F.sequence(F.lit(0), alphabet_size - 1), squared_deviation))
        / expected
    )
    return _chi_squared_tail(statistic, alphabet_size - 1)


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    statistic, n_classes = F.lit(0.0), F.lit(0)
    for pattern in map(F.lit, _SYMBOL_CLASSES):
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        squared_deviation = F.pow(F.regexp_count(token, pattern) - expected, 2)
        statistic += F.zeroifnull(F.try_divide(squared_deviation, expected))
        n_classes += F.regexp_like(alphabet, pattern).cast("int")
    return let(n_classes - 1, lambda dof: _chi_squared_tail(statistic, dof))


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    n_pairs = F.size(values) - 1
    midpoint = alphabet_size / 2
    transitions = _sum_adjacent_pairs(
        values, lambda a, b: ((a < midpoint) != (b < midpoint)).cast("int")
    )
    return 2 * _normal_tail(F.abs(2 * transitions - n_pairs) / F.sqrt(n_pairs))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(
        F.abs(sum_of_products) / variance / F.sqrt(F.size(values) - 1)
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = F.size(values) - 1
    return total(
        F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), pair_fn)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty transformation.

    This relies on the cube root of a chi-squared variable being nearly normal.
    """
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _ERF_SCALE * F.abs(z) / 2**0.5)
        polynomial = sum(
            coeff * F.pow(t, power) for power, coeff in enumerate(_ERF_TERMS, 1)
        )
        tail_probability = polynomial * F.exp(-z * z / 2) / 2
        return F.abs((z < 0).cast("int") - tail_probability)

    return let(z_score, survival_function)

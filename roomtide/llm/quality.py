"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.expressions import WORD_PATTERN, let, find_all_matches, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on was with as be by this are at from have "
    "der die und den von zu das mit sich des auf für ist im nicht dem eine ein als "
    "de la le et les en un du une que est pour qui dans au sur par pas avec "
    "el y los se del las por con no una para su es al lo"
).split()


class QualityRule(NamedTuple):
    """Inclusive bounds on the metric ``measure``, or on ``measure / per`` if ``per`` is set."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", "n_words", at_most=0.5),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``failed_rules`` and ``kept`` flag.

    Every row is evaluated independently on its full text, including duplicates and rows with a null
    id. Bounds are inclusive. A ratio with a zero denominator violates no rule, so a null or empty
    text fails only the length rule. Empty input returns no rows, and other columns are not read.
    """
    return _apply_quality_rules(documents, F.col("doc_id"), rules, stop_words)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns."""
    evaluated = _apply_quality_rules(
        documents, F.struct("*").alias("document"), rules, stop_words
    )
    return evaluated.filter("kept").select("document.*")


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_col: Column,
    rules: Sequence[QualityRule],
    stop_words: Sequence[str],
) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = F.struct(
        find_all_matches(text, WORD_PATTERN).alias("words"), lines.alias("lines")
    )
    metrics = F.transform(
        F.array(parsed),
        lambda doc: _text_statistics(text, doc.words, doc.lines, stop_words),
    )
    failed_rules = F.array_compact(
        F.array(*[F.when(_violates_rule(rule), rule.name) for rule in rules])
    )
    # As plain columns, the metrics would be recomputed for every reference in a downstream filter.
    with_metrics = documents.select(passthrough_col, F.inline(metrics))
    return with_metrics.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _violates_rule(rule: QualityRule) -> Column:
    value = F.try_divide(rule.measure, rule.per) if rule.per else F.col(rule.measure)
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _text_statistics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    """Return a struct of all metrics that rules can reference. Lines without a word are not counted."""
    stop_word_variants = {
        variant for word in stop_words for variant in (word, word.title(), word.upper())
    }
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.size(find_all_matches(text, r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_capitals": F.size(find_all_matches(text, r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(sorted(stop_word_variants)))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: _starts_with_any(line, "-", "*", "•"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(
        *[metric.cast("long").alias(name) for name, metric in metrics.items()]
    )


def _starts_with_any(line: Column, *chars: str) -> Column:
    return F.substring(F.ltrim(line), 1, 1).isin(*chars)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, so the cost stays O(n log n) for long texts.
    """

    def build_entry(start: Column) -> Column:
        trigram = F.array_join(F.slice(words, start + 1, 3), " ")
        return F.struct(trigram.alias("triple"), start.alias("start"))

    entries = F.transform(_candidate_trigram_starts(words), build_entry)
    starts = _find_duplicate_entries(
        entries, lambda left, right: left["triple"] == right["triple"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _candidate_trigram_starts(words: Column) -> Column:
    """Return the start positions of trigrams with a duplicate hash. Most texts have very few.

    Integers sort several times faster than strings, so each trigram is packed into a long with its
    hash in the high bits and its position in the low bits.
    """

    def find_starts(position_bits: Column) -> Column:
        def pack_trigram(word: Column, index: Column) -> Column:
            trigram_hash = F.xxhash64(
                word, F.get(words, index + 1), F.get(words, index + 2)
            )
            return F.call_function("shiftleft", trigram_hash, position_bits).bitwiseOR(
                index
            )

        def has_same_hash(left: Column, right: Column) -> Column:
            return (
                F.call_function("shiftright", left.bitwiseXOR(right), position_bits)
                == 0
            )

        position_mask = F.call_function("shiftleft", F.lit(1), position_bits) - 1
        duplicates = _find_duplicate_entries(
            F.transform(words, pack_trigram), has_same_hash
        )
        return F.transform(
            duplicates, lambda packed: packed.bitwiseAND(position_mask).cast("int")
        )

    return let(F.length(F.bin(F.size(words))), find_starts)


def _find_duplicate_entries(
    entries: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the entries and return those that match an adjacent entry according to ``is_equal``."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return is_equal(entry, F.get(sorted_entries, index - 1)) | is_equal(
                entry, F.get(sorted_entries, index + 1)
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)

"""Column helpers for labels, keys and missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions.payloads import to_payload

# Strings that represent a missing value in the training exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "None", "null")


def first_matching_label(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    case_expr = None
    for label, condition in cases:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr


def stable_uuid(namespace: str, *columns: Column | str) -> Column:
    """Derive a deterministic UUID string from a row's business key, so ids are stable across runs."""
    digest = F.sha2(F.concat(F.lit(namespace), to_payload(*columns)), 256)
    segments = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return F.concat_ws(
        "-", *[F.substring(digest, start, length) for start, length in segments]
    )


def text_or_null(text: Column) -> Column:
    """Return ``text``, or null if it is a missing-value token."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def number_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN."""
    return F.when(~F.isnan(number), number)

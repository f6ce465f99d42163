"""Column expressions that the operators without Python tasks share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is anything between ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """The column ``text``, with null as the empty text."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost matches of a pattern that do not overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def total(numbers: Column) -> Column:
    """The sum of an array, as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda so_far, number: so_far + number)


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array, in as many passes as its length has binary digits."""

    def add_earlier(sums: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda own, at: own + F.zeroifnull(F.get(sums, at - distance))
        )

    powers = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
    return F.aggregate(powers, numbers, add_earlier)

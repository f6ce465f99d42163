"""Resample sources to target weights with entropy balancing, using only built-in functions.

The baseline samples each of a document's ``max_copies`` possible copies with equal probability,
giving one copy on average. Entropy balancing (Hainmueller, 2012) finds the probabilities with the
smallest KL divergence from that baseline for which every source meets its target word count. The
odds are scaled by ``exp(tilt * size)``, where a source's ``tilt`` is the Lagrange multiplier of its
constraint in the convex dual. Newton's method solves for all tilts at once, and the resulting
sampling rates are rounded to copy counts.

Documents with the same source and size form a *stratum* and share a sampling rate, so the solver
iterates over per-stratum counts. Neither sources nor strata are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.expressions import WORD_PATTERN, find_all_matches, text_or_empty
from roomtide.llm.staging import ScratchTables, broadcast_if_small, materialize
from roomtide.operators.joins import null_safe_join, union_all
from roomtide.operators.ordering import with_row_number, value_ranks

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_STRATUM_KEY = ["source", "size"]
_MAX_ITERATIONS = 60
# The rounding step corrects the residual error in the rates, so a tighter tolerance is unnecessary.
_TOLERANCE = 1e-4


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name; a None key matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""
    index = F.pmod(F.col("seq") - 1, F.lit(len(weights))).cast("int")
    weight = F.get(F.lit([float(w) for w in weights]), index)
    order = [F.asc_nulls_last("source")]
    return (
        lambda sources: with_row_number(sources, order)
        .withColumn("weight", weight)
        .drop("seq")
    )


def plan_mixture(
    documents: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Return each row's ``size`` in words, ``rate`` and ``copies``, with its source's size and target.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources. Null is treated as a regular source, and a text with no words keeps exactly one copy.
    Sampling is deterministic and depends only on ids, sources and texts. Rows that match on all
    three are counted separately, and their copy counts differ by at most one.

    A null text has zero words, and a null id is treated as a regular id. Documents are never
    truncated, so a source with only a few long documents can miss its target. Empty input returns
    no rows, and other columns are not read.
    """
    sized_docs = materialize(_with_size_and_draw(documents), "document-sizes")
    plan = _with_copies(
        sized_docs, _fit_sampling_plan(sized_docs, weights, budget, max_copies)
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Replicate each document by its ``plan_mixture`` copy count, preserving all columns."""
    with ScratchTables(documents.sparkSession, "document-sizes") as scratch:
        strata = _fit_sampling_plan(
            scratch.table(_with_size_and_draw(documents)), weights, budget, max_copies
        )
    plan = _with_copies(
        _with_size_and_draw(documents, F.struct("*").alias("document")), strata
    )
    replicated = plan.select("document", F.explode(F.array_repeat(F.lit(0), "copies")))
    return replicated.select("document.*")


def _with_size_and_draw(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    size = F.size(find_all_matches(text_or_empty(), WORD_PATTERN)).cast("long")
    source = F.col("source").cast("string")
    draw = F.xxhash64("doc_id", "text").alias("draw")
    return documents.select(
        "doc_id", source, size.alias("size"), draw, *passthrough_cols
    )


def _with_copies(sized_docs: DataFrame, strata: DataFrame) -> DataFrame:
    joined = null_safe_join(
        sized_docs, broadcast_if_small(strata), _STRATUM_KEY, "inner"
    )
    gets_extra_copy = F.col("draw") <= F.col("last_draw")
    if strata.filter("spare > 0").count():
        is_tied = F.col("draw").eqNullSafe(F.col("last_draw")) & (F.col("spare") > 0)
        joined = union_all(
            [
                joined.filter(~is_tied),
                with_row_number(joined.filter(is_tied), ["draw"], _STRATUM_KEY),
            ]
        )
        gets_extra_copy &= F.isnull("seq") | (F.col("seq") > F.col("spare"))
    copies = F.col("whole") + F.zeroifnull(gets_extra_copy.cast("int"))
    return joined.withColumn("copies", copies.cast("int"))


def _fit_sampling_plan(
    sized_docs: DataFrame, weights: WeightFunction, budget: float, max_copies: int
) -> DataFrame:
    """Compute each stratum's base copy count (``whole``) and extra-copy cutoff (``last_draw``).

    Duplicate rows have the same draw, so several can tie at the cutoff. ``spare`` is the number of
    tied rows that must not get the extra copy.
    """
    if max_copies < 2 or budget < 0:
        raise ValueError(
            "mixing needs max_copies of at least 2 and a budget that is not negative"
        )
    with ScratchTables(sized_docs.sparkSession, "mixing") as scratch:
        strata = scratch.table(
            sized_docs.groupBy(_STRATUM_KEY).agg(F.count("*").alias("documents"))
        )
        sources = strata.groupBy("source").agg(
            F.expr("sum(size * documents) AS source_size")
        )
        targets = _compute_source_targets(
            scratch.table(weights(sources)), budget, max_copies
        )
        copy_counts = scratch.table(
            _round_copy_counts(
                _solve_sampling_rates(strata, targets, max_copies, scratch)
            )
        )

        remainders = copy_counts.select(
            *_STRATUM_KEY, F.expr("copies % documents AS extra")
        ).filter("extra > 0")
        ranks = value_ranks(sized_docs, _STRATUM_KEY, "draw").withColumnRenamed(
            "copies", "ties"
        )
        cutoffs = (
            null_safe_join(ranks, broadcast_if_small(remainders), _STRATUM_KEY, "inner")
            .filter("rank - ties < extra AND extra <= rank")
            .selectExpr(*_STRATUM_KEY, "draw AS last_draw", "rank - extra AS spare")
        )
        plan = null_safe_join(copy_counts, cutoffs, _STRATUM_KEY, "left")
        base_copies = F.expr("copies DIV documents")
        return materialize(
            plan.withColumn("whole", base_copies).drop("copies", "documents"), "mixture"
        )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * weight > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(level * weight, cap)).drop(
                "weight"
            )
        level = next_level


def _solve_sampling_rates(
    strata: DataFrame, targets: DataFrame, max_copies: int, scratch: ScratchTables
) -> DataFrame:
    """Add each stratum's sampling ``rate``, along with its source's size and target."""
    target, size = F.col("target"), F.col("size")
    rate = (
        F.when(size == 0, 1.0)
        .when(target <= 0, 0.0)
        .when(target >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(max_copies / (1 + (max_copies - 1) * F.exp(-F.col("tilt") * size)))
    )
    words = F.col("documents") * size * F.col("rate")
    moments = {
        "words": words,
        "curvature": words * size * (1 - F.col("rate") / max_copies),
    }
    null_bound = F.lit(None).cast("double")
    duals = targets.withColumns(
        {"tilt": F.lit(0.0), "too_low": null_bound, "too_high": null_bound}
    )
    for _ in range(_MAX_ITERATIONS):
        rates = null_safe_join(strata, duals, ["source"], "inner").withColumn(
            "rate", rate
        )
        source_moments = rates.groupBy(duals.columns).agg(
            *[F.sum(c).alias(n) for n, c in moments.items()]
        )
        next_duals = scratch.table(_newton_step(source_moments, max_copies))
        if next_duals.filter("NOT solved").count() == 0:
            return rates.select(*strata.columns, "source_size", "target", "rate")
        duals = next_duals.drop("solved")
    raise RuntimeError(
        f"entropy balancing did not converge in {_MAX_ITERATIONS} iterations"
    )


def _newton_step(duals: DataFrame, max_copies: int) -> DataFrame:
    """Update each source's tilt with one safeguarded Newton step.

    The dual has gradient ``words - target`` and a diagonal Hessian, ``curvature``. The step is
    taken on the log odds of the word count, which are nearly linear in the tilt. If it would leave
    the bracket between ``too_low`` and ``too_high``, bisection is used instead.
    """
    words = F.col("words")
    target = F.col("target")
    tilt = F.col("tilt")
    cap = max_copies * F.col("source_size")
    converged = F.abs(words - target) <= F.greatest(F.lit(0.5), _TOLERANCE * target)
    lower_bound = F.when(words < target, tilt).otherwise(F.col("too_low"))
    upper_bound = F.when(words > target, tilt).otherwise(F.col("too_high"))
    log_odds_error = F.log(F.try_divide(target * (cap - words), words * (cap - target)))
    newton_tilt = tilt + F.try_divide(
        log_odds_error * words * (cap - words), cap * F.col("curvature")
    )
    needs_bisection = (
        newton_tilt.isNull()
        | (newton_tilt <= lower_bound)
        | (newton_tilt >= upper_bound)
    )
    return duals.select(
        "source",
        "source_size",
        "target",
        F.when(converged, tilt)
        .when(needs_bisection, (lower_bound + upper_bound) / 2)
        .otherwise(newton_tilt)
        .alias("tilt"),
        lower_bound.alias("too_low"),
        upper_bound.alias("too_high"),
        converged.alias("solved"),
    )


def _round_copy_counts(strata: DataFrame) -> DataFrame:
    """Add ``copies``, each stratum's expected copy count rounded up or down to an integer.

    Systematic rounding in descending size order misses the target by at most half a long document.
    The rounding direction is then flipped for the shortest documents until that error is offset.
    Window partitions hold one row per distinct size, regardless of a source's document count.
    """
    source_window = Window.partitionBy("source")
    size = F.col("size")
    expected = F.col("documents") * F.col("rate")
    fraction = expected - F.floor(expected)
    longest_first = source_window.orderBy(size.desc())
    preceding_sum = F.sum(fraction).over(
        longest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    round_up = F.floor(F.zeroifnull(preceding_sum) + fraction + 0.5) - F.floor(
        F.zeroifnull(preceding_sum) + 0.5
    )
    rounded = strata.withColumn("copies", F.floor(expected) + round_up)
    sampled_words = F.sum(F.col("copies") * size).over(source_window)
    rounded = rounded.withColumn("lack", F.col("target") - sampled_words)

    adjusted_copies = F.when(F.col("lack") > 0, F.ceil(expected)).otherwise(
        F.floor(expected)
    )
    word_delta = F.abs(adjusted_copies - F.col("copies")) * size
    reduces_error = F.sum(word_delta).over(
        source_window.orderBy(size)
    ) - word_delta / 2 < F.abs("lack")
    copies = F.when(reduces_error, adjusted_copies).otherwise(F.col("copies"))
    return rounded.withColumn("copies", copies).drop("lack")

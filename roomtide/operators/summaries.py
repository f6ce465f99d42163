"""Mergeable aggregations, whose partial results can be combined into a final result."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class Measure(NamedTuple):
    """A partial aggregate expression and the aggregate function that merges its results."""

    partial: Column
    merge: Callable[[str], Column]


class Summary(NamedTuple):
    """A batch or streaming aggregation: ``measures`` grouped by ``key``, plus ``derived`` columns."""

    rows: DataFrame
    key: Sequence[str]
    measures: Mapping[str, Measure]
    derived: Mapping[str, Column]

    def partial(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates for a subset of the rows."""
        agg_exprs = [
            measure.partial.alias(name) for name, measure in self.measures.items()
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)

    def merged(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into the final result."""
        agg_exprs = [
            measure.merge(name).alias(name) for name, measure in self.measures.items()
        ]
        return self._finished(partials_df.groupBy(*self.key).agg(*agg_exprs))

    def whole(self) -> DataFrame:
        """Compute the final result over all rows in a single aggregation."""
        return self._finished(self.partial(self.rows))

    def _finished(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.withColumns(dict(self.derived))

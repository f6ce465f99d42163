"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.llm import arrays

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, substituting replacement characters for invalid UTF-8."""
    return documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices that exceed ``limit`` by at most one row."""
    slice_starts = np.flatnonzero(
        arrays.run_start_mask(arrays.lengths_to_offsets(row_sizes)[:-1] // limit)
    )
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    text_columns: Sequence[str] = ("text",),
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` of data in ``text_columns``."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in text_columns
        )
        yield from split_batch(batch, row_sizes, chunk_bytes)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    build_batch = _make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, sizing chunks by the bytes in ``text_columns``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, text_columns)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. Callers must keep the groups small."""
    build_batch = _make_batch_builder(schema)

    def apply_to_group(group):
        return pa.Table.from_batches(
            [build_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(key).applyInArrow(apply_to_group, schema)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

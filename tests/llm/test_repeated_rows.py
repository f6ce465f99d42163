"""Test deduplication of rows with the same ID and text."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomtide.llm.repeated_rows import drop_duplicate_rows
from tests.llm.corpus import assert_columns_untouched, make_documents_df
from tests.rows import values


def test_keeps_same_row_regardless_of_input_order(spark):
    rows = [(1, "a", source) for source in ("x", "y", "z", None)]
    rows += [
        (1, "b"),
        (2, "a"),
        (3, None),
        (3, None),
        (None, "c"),
        (None, "c"),
        (None, "d"),
    ]
    extra_columns = {
        "repeated_id": F.lit(7),
        "tags": F.create_map(F.lit("source"), "source"),
    }
    dfs = (
        make_documents_df(spark, rows),
        make_documents_df(spark, reversed(rows), partitions=1),
    )
    input_df, reversed_df = (df.withColumns(extra_columns) for df in dfs)
    deduplicated_df = drop_duplicate_rows(input_df)
    assert (
        set(values(deduplicated_df, "doc_id", "text")) == {row[:2] for row in rows}
        and deduplicated_df.count() == 6
    )
    assert values(deduplicated_df, "source") == values(
        drop_duplicate_rows(reversed_df), "source"
    )
    assert_columns_untouched(deduplicated_df, input_df)


def test_skips_shuffle_when_ids_are_unique(spark):
    input_df = make_documents_df(spark, [(1, "a"), (2, "a"), (None, "a")])
    assert drop_duplicate_rows(input_df) is input_df

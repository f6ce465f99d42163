"""Deduplication of repeated rows, such as those from a crawl that was loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.staging import broadcast_if_small


def drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, treating nulls as equal and preserving all columns.

    If duplicates differ in other columns, the row to keep is chosen deterministically. Ids are
    counted first so that only texts with a duplicated id are shuffled.
    """
    id_counts = documents.groupBy(F.col("doc_id").alias("repeated_id")).count()
    duplicate_ids = id_counts.filter("count > 1").select("repeated_id")
    if duplicate_ids.count() == 0:
        return documents
    duplicate_ids = broadcast_if_small(duplicate_ids)
    rows = documents.select(F.struct("*").alias("document"))
    join_condition = F.col("document.doc_id").eqNullSafe(F.col("repeated_id"))
    deduplicated = (
        rows.join(duplicate_ids, join_condition, "left_semi")
        .groupBy("document.doc_id", "document.text")
        .agg(F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document"))
    )
    unique_rows = rows.join(duplicate_ids, join_condition, "left_anti")
    return unique_rows.union(deduplicated.select("document")).select("document.*")

"""Pipeline that turns raw documents into token files for training.

Each stage takes a session, the previous stage's output and the input table directory. Its result
is materialized to shared storage and read back by the next stage, so losing an executor requires
recomputing at most part of one stage.

Every stage processes full texts without truncation and returns empty output for empty input. All
but the last pass the input columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.llm.decontamination import drop_contaminated
from roomtide.llm.mixing import mix_sources, cyclic_weights
from roomtide.llm.near_duplicates import drop_near_duplicates
from roomtide.llm.quality import drop_low_quality
from roomtide.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    describe_token_store,
    build_token_store,
)
from roomtide.llm.staging import ScratchTables, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts count as too short. Rows are evaluated independently, regardless of id.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Rows with the same id and text collapse to one. Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Rows are evaluated independently, regardless of id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``.

    Null is treated as a separate source. Duplicate rows are counted individually, and a row with
    no words is kept exactly once.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids and return each stored document's location and checksum.

    A null or empty text produces only the end-of-document token. Rows that share an id are
    numbered as copies, and rows with a null id are dropped.
    """
    return describe_token_store(spark, build_token_store(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)

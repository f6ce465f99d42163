"""Named corpus queries. Each takes a SparkSession and a folder of tables and reports on every row.

Large outputs such as texts, spans and token ids are reduced to counts and digests, so that two
runs or two versions of a corpus can be compared cheaply.
"""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.decontamination import find_contamination
from roomtide.llm.mixing import plan_mixture, cyclic_weights
from roomtide.llm.near_duplicates import near_duplicate_classes
from roomtide.llm.pieces import tokenizer_path
from roomtide.llm.quality import BASE_RULES, evaluate_quality
from roomtide.llm.repeated_spans import remove_repeated_spans
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.token_store import TokenStore, write_token_store
from roomtide.llm.toxicity import train_chain
from roomtide.llm.warc import read_warc, write_warc
from roomtide.session import new_run_folder

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Return the DuckDB SQL that defines a report, written against views named after the tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def token_count_report(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizers)
    token_counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file)
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def build_token_store(
    documents: DataFrame, tokenizers: str | None = None
) -> TokenStore:
    """Tokenize the documents and write them to a new token store in the shared folder."""
    path = new_run_folder(documents.sparkSession, "tokens")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizers)
    return write_token_store(documents, path, tokenizer_file, EOS_TOKEN_ID)


def describe_token_store(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the offset, length and checksum of each document, read through the store's index."""
    checksum = F.crc32("ids").alias("ids_crc32")
    path = F.lit(store.path).alias("store")
    records = store.fetch(store.keys(spark))
    return records.select("doc_id", "start", "n_tokens", checksum, "copy", path)


def token_store_report(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to a token store and report on its contents."""
    return describe_token_store(
        spark, build_token_store(read_table(spark, folder, "documents"), tokenizers)
    )


def web_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report on each record."""
    path = new_run_folder(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), path, datetime.now(UTC))
    return read_warc(spark, path).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count of words removed as repeated spans, and a digest of the rest."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main text metrics and whether it passes the quality rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    plan = plan_mixture(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity probability from a classifier chain that scores quality first."""
    documents = read_table(spark, folder, "documents")
    chain = train_chain(
        documents, read_table(spark, folder, "labels"), ["quality", "toxic"]
    )
    scored = chain.score(documents).selectExpr("doc_id", "scores.toxic AS toxic_score")
    return scored.withColumn("toxic", F.col("toxic_score") > 0.5)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

"""Test that corpus jobs tolerate task failures and malformed text, and clean up temporary data."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from roomtide.llm import files, staging, token_store, warc
from roomtide.llm.__main__ import main
from roomtide.llm.pieces import tokenizer_path
from roomtide.llm.queries import describe_token_store, build_token_store
from roomtide.llm.repeated_spans import remove_repeated_spans
from roomtide.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df
from tests.rows import time_at, values


@pytest.fixture
def lost_attempts(monkeypatch):
    """Fail the first attempt of every file-writing task right after it writes its file."""
    create_file = files.create_file

    @contextmanager
    def create_then_fail(path: str):
        with create_file(path) as file:
            yield file
        if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    for module in (token_store, warc):
        monkeypatch.setattr(module, "create_file", create_then_fail)


def test_task_retries_do_not_duplicate_records(spark, tmp_path, lost_attempts):
    input_df = make_documents_df(spark, [(n, "one two") for n in range(6)])
    store_df = describe_token_store(spark, build_token_store(input_df))
    assert values(store_df, "doc_id", "start") == [(n, 3 * n) for n in range(6)]

    pages_df = input_df.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    warc.write_warc(pages_df, str(tmp_path), time_at())
    warc_df = warc.read_warc(spark, str(tmp_path))
    assert values(warc_df, "payload") == [b"one two"] * 6
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * len(
        set(values(warc_df, "path"))
    )


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(MemoryError), files.create_file(f"{tmp_path}/shard") as file:
        file.write(b"half")
        raise MemoryError
    assert not any(tmp_path.iterdir())


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # Deliberately invalid UTF-8: a 0xFF byte between two letters.
    malformed_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    malformed_df = malformed_df.withColumn("text", F.col("text").cast("string"))
    assert (
        count_tokens(malformed_df, tokenizer_path("byte_bpe_50k.json")).first().n_tokens
        == 3
    )
    assert remove_repeated_spans(malformed_df).first().text == "a�b"


def test_scratch_tables_are_deleted_on_job_failure(spark):
    with pytest.raises(KeyboardInterrupt), staging.ScratchTables(
        spark, "doomed"
    ) as scratch:
        scratch_files = scratch.table(spark.range(3)).inputFiles()
        raise KeyboardInterrupt
    assert scratch_files and not any(
        Path(path.removeprefix("file:")).exists() for path in scratch_files
    )


def test_broadcast_hint_applies_only_to_small_tables(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.range(10).withColumn("text", F.lit("x" * size)) for size in (10, 100)
    )
    assert staging.broadcast_if_small(small_df) is not small_df
    assert staging.broadcast_if_small(large_df) is large_df


def test_cli_writes_report(spark, tmp_path):
    make_documents_df(spark, [(1, "two words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_report", "--data", str(tmp_path), "--output", f"{tmp_path}/report"])
    assert values(spark.read.parquet(f"{tmp_path}/report"), "n_words", "kept") == [
        (2, False)
    ]

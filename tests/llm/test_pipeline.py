"""Test the corpus pipeline end to end, from raw documents to token files."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roomtide.llm.pieces import tokenizer_path
from roomtide.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents_df,
    generate_words,
)
from tests.rows import make_df, records, values


def write_tables(
    spark, data_dir, rows: list[tuple], benchmark_texts: list[str]
) -> None:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_rows = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(benchmark_texts)
    ]
    make_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = {
        doc_id: " ".join(generate_words(rng, 100)) for doc_id in range(1, 71)
    }
    question = " ".join(generate_words(rng, 12))
    rows = [
        (doc_id, text, "a" if doc_id <= 20 else None)
        for doc_id, text in clean_texts.items()
    ]
    rows += [(-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    # The uppercase copy has the smallest ID, but is filtered out before near-duplicate detection.
    rows += [
        (0, clean_texts[1].upper(), "a"),
        *[(100, clean_texts[2], "a")] * 2,
        (101, f"{clean_texts[3]} more", None),
    ]
    rows.append((102, " ".join([*generate_words(rng, 20_000), question]), "a"))
    write_tables(spark, tmp_path, rows, [question])

    output_rows = records(corpus_pipeline.run(spark, str(tmp_path)))
    copy_counts = Counter(row["doc_id"] for row in output_rows)
    assert copy_counts.keys() <= clean_texts.keys()
    assert sorted(copy_counts[doc_id] for doc_id in range(1, 21)) == [2] * 10 + [3] * 10
    assert (
        sorted(copy_counts[doc_id] for doc_id in range(21, 71)) == [0] * 30 + [1] * 20
    )
    store = TokenStore.open(output_rows[0]["store"])
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for row in output_rows:
        assert (
            tokenizer.decode(store.get(row["doc_id"], row["copy"])[:-1])
            == clean_texts[row["doc_id"]]
        )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", [None, 1, 1, 2, 5]),
        ("near_duplicates", [None, 1, 3, 4, 5]),
        ("decontamination", [None, 1, 1, 2, 3, 4]),
        ("source_mixing", [None, 1, 1, 2, 3, 4, 5]),
        ("token_output", [1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, expected):
    rng = Random(2)
    text, null_id_text, long_text = (
        " ".join(generate_words(rng, count)) for count in (80, 80, 20_000)
    )
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (4, ""),
        (5, long_text),
        (None, null_id_text),
    ]
    write_tables(spark, tmp_path, rows, [long_text[-200:], "", None])
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, str(tmp_path))
    assert values(result_df, "doc_id") == expected
    if name != "token_output":
        assert_columns_untouched(result_df, input_df)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "too short", "a"), (None, None, None)], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Test quality rules on synthetic low-quality text and on the labelled sample."""

from __future__ import annotations

from random import Random

from roomtide.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from roomtide.llm.queries import quality_report
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    run_sql_definition,
    make_documents_df,
    generate_words,
    read_table_rows,
)
from tests.rows import records, values


def test_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c d b c d A b c": (14, 14, 0, 0, 10),
        "😀é #*\n\n😀é #*\n\n😀é #* \n<\xa0>": (7, 15, 8, 1, 6),
        "one two " * 50_000: (100_000, 300_000, 0, 0, 100_000),
    }
    quality_df = evaluate_quality(make_documents_df(spark, enumerate(expected)))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert [row[1:] for row in values(quality_df, "doc_id", *count_columns)] == list(
        expected.values()
    )


def test_each_rule_flags_only_its_own_violation(spark):
    words = generate_words(Random(1), 120)
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    cases = [
        (" ".join(words[:50]), []),
        (" ".join(words[:75] + words[:25]), []),
        ("", ["too_short"]),
        (" ".join(words[:49]), ["too_short"]),
        (" ".join(words[:74] + words[:25]), ["repetitive"]),
        (
            " ".join(word if word == "the" else word * 4 for word in words),
            ["word_length"],
        ),
        (" ".join(words).replace("e", "e#", 20), ["symbols"]),
        (" ".join(words).upper(), ["capitals"]),
        (" ".join(word for word in words if word != "the"), ["stop_words"]),
        ("\nmenu\nhome\n".join(lines), ["repeated_lines"]),
        ("\n".join(f"- {line}" for line in lines), ["bullet_lines"]),
        ("...\n".join(lines), ["ellipsis_lines"]),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    actual = [row[1:] for row in values(quality_df, "doc_id", "failed_rules", "kept")]
    assert actual == [(failed_rules, not failed_rules) for _, failed_rules in cases]


def test_filter_with_custom_rules_preserves_passing_rows_and_columns(spark):
    input_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS[:4]),
            (3, "one"),
            (None, "two words"),
            (4, "a b c"),
        ],
    )
    filtered_df = drop_low_quality(
        input_df, [QualityRule("length", "n_words", at_least=1, at_most=2)]
    )
    assert values(filtered_df, "doc_id") == [None, 3, 3]
    assert_columns_untouched(filtered_df, input_df)
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_filter_plan_splits_text_once_without_python_udf_or_shuffle(
    spark, sample, capsys
):
    drop_low_quality(spark.read.parquet(f"{sample}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_report_matches_sql_definition_and_labels(spark, sample):
    report_df = quality_report(spark, sample)
    assert_same_rows(
        report_df.drop("kept", "failed_rules"),
        run_sql_definition(sample, "quality_counts"),
    )
    labels = dict(read_table_rows(sample, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in records(report_df)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labelled_rows
    ) >= 0.98 * len(labelled_rows)

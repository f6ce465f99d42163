"""Test generic operators against brute-force results, forcing multiple partitions on small inputs."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE
from roomtide.operators.distributions import box_stats, correlations, histogram
from roomtide.operators.episodes import sessionize
from roomtide.operators.intervals import interval_join, aggregate_within_intervals
from roomtide.operators.joins import join_dimension
from roomtide.operators.ordering import (
    with_row_number,
    quantiles,
    with_running_aggregate,
    sort_balanced,
    value_ranks,
)
from roomtide.operators.summaries import Measure
from roomtide.session import configured
from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, time_at, make_df, records, values

POINTS_SCHEMA = "key string, id int, ts timestamp, value double"
INTERVALS_SCHEMA = "key string, name int, since timestamp, until timestamp"


@pytest.fixture(autouse=True)
def many_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with configured(spark, settings):
        yield


def moment(rng: Random) -> datetime:
    unit = rng.choice([1e-6, 0.3, 1, 60, 3600, 86400])
    return time_at(hours=rng.choice([-12, 0, 12]), seconds=rng.randint(-4, 4) * unit)


@pytest.fixture(scope="module")
def points() -> list[dict]:
    rng = Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "hot", "a", "b", None]),
            "id": row_id,
            "ts": moment(rng),
            "value": rng.choice([None, float(rng.randint(-9, 40)), rng.random()]),
        }
        for row_id in range(600)
    ]
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    return [*rows, {"key": "hot", "id": 600, "ts": before_epoch, "value": 500.0}]


@pytest.fixture(scope="module")
def intervals() -> list[dict]:
    rng = Random(2)
    spans = [
        (rng.choice(["hot", "a", "none"]), moment(rng), moment(rng)) for _ in range(200)
    ]
    spans.append(
        ("hot", datetime(1900, 1, 1, tzinfo=UTC), datetime(9999, 1, 1, tzinfo=UTC))
    )
    spans += [
        ("hot", time_at(), None),
        ("hot", None, time_at()),
        ("hot", time_at(), time_at(microseconds=1)),
    ]
    return [
        {"key": key, "name": name, "since": since, "until": until}
        for name, (key, since, until) in enumerate(spans)
    ]


def group_by_key(points: list[dict]) -> dict:
    sorted_points = sorted(
        points, key=lambda row: (str(row["key"]), row["ts"], row["id"])
    )
    return {
        key: list(rows) for key, rows in groupby(sorted_points, lambda row: row["key"])
    }


def present(rows: list[dict]) -> list[float]:
    return [row["value"] for row in rows if row["value"] is not None]


def largest_group_fraction(df) -> float:
    partition_sizes = Counter(
        values(df.select(F.spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_consecutive_across_partitions(spark, points):
    actual = with_row_number(
        make_df(spark, POINTS_SCHEMA, points), ["ts", "id"], ["key"], total="size"
    )
    expected = [
        (row["id"], seq, len(rows))
        for rows in group_by_key(points).values()
        for seq, row in enumerate(rows, 1)
    ]
    assert values(actual, "id", "seq", "size") == sorted(expected)


def test_running_max_ignores_nulls(spark, points):
    input_df = make_df(spark, POINTS_SCHEMA, points)
    actual = with_running_aggregate(
        input_df, ["key"], ["ts", "id"], F.max, F.col("value"), "top"
    )
    expected = [
        (row["id"], max(present(rows[:seq]), default=None))
        for rows in group_by_key(points).values()
        for seq, row in enumerate(rows, 1)
    ]
    assert values(actual, "id", "top") == sorted(expected)


def test_duplicate_rows_are_numbered_without_partition_skew(spark):
    duplicates_df = spark.range(0, 6000, numPartitions=12).select(
        (F.col("id") * 0).alias("key")
    )
    assert largest_group_fraction(sort_balanced(duplicates_df, ["key"])) < 0.2
    assert values(with_row_number(duplicates_df, ["key"]), "seq") == list(
        range(1, 6001)
    )


def test_quantiles_are_exact(spark, points):
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    ranks = value_ranks(make_df(spark, POINTS_SCHEMA, points), ["key"], "value")
    actual = {
        row.pop("key"): row
        for row in records(quantiles(ranks, ["key"], "value", probabilities))
    }
    for key, rows in group_by_key(points).items():
        expected = np.quantile(present(rows), list(probabilities.values()))
        assert list(actual[key].values()) == pytest.approx(expected)


def test_interval_join_returns_all_matching_pairs(spark, points, intervals):
    inputs = make_df(spark, INTERVALS_SCHEMA, intervals), make_df(
        spark, POINTS_SCHEMA, points
    )
    actual = interval_join(*inputs, ["key"], "ts")
    expected = [
        (span["name"], row["id"])
        for span in intervals
        for row in points
        if row["key"] == span["key"] and span["since"] and span["since"] <= row["ts"]
        if span["until"] is None or row["ts"] < span["until"]
    ]
    assert values(actual, "name", "id") == expected


def test_interval_aggregation_counts_each_matching_row_once(spark, points, intervals):
    measures = {
        "total": Measure(F.sum("id"), F.sum),
        "last": Measure(F.max("ts"), F.max),
    }
    inputs = make_df(spark, INTERVALS_SCHEMA, intervals), make_df(
        spark, POINTS_SCHEMA, points
    )
    actual = aggregate_within_intervals(*inputs, ["key"], "ts", ["name"], measures)

    def compute_expected(key, name, since, until) -> tuple:
        candidates = points if since and until else []
        rows = [
            row
            for row in candidates
            if row["key"] == key and since <= row["ts"] < until
        ]
        if not rows:
            return name, None, None
        return name, sum(row["id"] for row in rows), max(row["ts"] for row in rows)

    assert values(actual, "name", "total", "last") == [
        compute_expected(**span) for span in intervals
    ]


def test_sessionize_splits_only_on_gaps_above_threshold(spark, points):
    actual = sessionize(make_df(spark, POINTS_SCHEMA, points), ["key"], "ts", MINUTE)
    expected = []
    for key, rows in group_by_key(points).items():
        timestamps = [row["ts"] for row in rows]
        gaps = [
            (before, after)
            for before, after in pairwise(timestamps)
            if after - before > MINUTE
        ]
        starts, ends = [timestamps[0], *(g[1] for g in gaps)], [
            *(g[0] for g in gaps),
            timestamps[-1],
        ]
        expected += [(key, *span) for span in zip(starts, ends, strict=True)]
    assert Counter(values(actual, "key", "started_at", "ended_at")) == Counter(expected)


def test_join_salts_hot_key_when_dimension_is_too_large_to_broadcast(spark, points):
    fact_df = make_df(spark, POINTS_SCHEMA, points)
    dim_df = make_df(
        spark, "key string, label string", [{"key": "hot", "label": "H"}, {"key": "a"}]
    )
    salted_df = join_dimension(fact_df, dim_df, "key", "id", max_broadcast_bytes=1)
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", "left"))
    assert_same_rows(salted_df, join_dimension(fact_df, dim_df, "key", "id"))
    assert largest_group_fraction(salted_df) < 0.2


def test_histogram_matches_numpy(spark, points):
    actual = histogram(
        make_df(spark, POINTS_SCHEMA, points), ["key"], "value", 16
    ).where("key = 'hot'")
    counts, edges = np.histogram(present(group_by_key(points)["hot"]), 16)
    assert values(actual, "bin_low", "value_count") == list(
        zip(edges[:-1], counts, strict=True)
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    rows = [{"key": "k", "value": float(v)} for v in (-9, -3, 0, 1, 1, 1, 2, 5, 5.5)]
    ranks = value_ranks(make_df(spark, POINTS_SCHEMA, rows), ["key"], "value")
    stat_columns = [
        "q1",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers_low",
        "outliers_high",
    ]
    assert values(box_stats(ranks, ["key"], "value"), *stat_columns) == [
        (0, 2, -3, 5, 1, 1)
    ]


def test_correlations_match_pandas_with_nulls_and_large_offsets(spark):
    rng = Random(3)
    rows = [
        {
            "key": "k",
            "far": 1e9 + n % 7,
            "noisy": n % 7 + rng.random() if n % 3 else None,
            "rare": rng.random() if n % 2 else None,
            "flat_with_rare": 0.1 if n % 2 else rng.random(),
        }
        for n in range(200)
    ]
    table = make_arrow_table(
        "key string, far double, noisy double, rare double, flat_with_rare double", rows
    )
    corr_matrix = table.drop_columns("key").to_pandas().corr()
    pairs = list(combinations(corr_matrix.columns, 2))
    actual = records(correlations(spark.createDataFrame(table), ["key"], pairs))
    assert len(actual) == len(pairs)
    for row in actual:
        expected = corr_matrix[row["column_a"]][row["column_b"]]
        assert row["correlation"] == (
            None if np.isnan(expected) else pytest.approx(expected, abs=1e-6)
        )


def test_bucket_sizes_must_be_multiples_of_each_other(spark):
    empty_df = make_df(spark, INTERVALS_SCHEMA, [])
    with pytest.raises(ValueError, match="multiple"):
        aggregate_within_intervals(
            empty_df, empty_df, [], "since", [], {}, [MINUTE, timedelta(seconds=90)]
        )

"""Test keyed tables, outboxes, versioned directories and CSV I/O."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.session import checkpoint, run_in_parallel, new_run_folder
from roomtide.sources.csv_files import read_csv, write_csv
from roomtide.sources.folder import Folder
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.outbox import MicroBatch, Outbox
from roomtide.sources.versions import Versions
from tests.compare import assert_same_rows
from tests.rows import time_at, make_df, values

SCHEMA = "ts timestamp, name string, value int"


@pytest.fixture
def rows(spark):
    def build_df(*triples):
        row_dicts = [
            {"ts": time_at(days=day), "name": name, "value": v}
            for day, name, v in triples
        ]
        return make_df(spark, SCHEMA, row_dicts)

    return build_df


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a new handle to the same table, simulating a separate run."""
    return lambda: KeyedTable(spark, str(tmp_path), ["ts", "name"], "ts")


def test_readers_have_snapshot_isolation(open_table, rows):
    table = open_table()
    table.replace(rows((0, "a", 1)))
    snapshot_df = table.read()
    table.replace(rows((1, "b", 2)))
    assert (values(snapshot_df, "value"), values(open_table().read(), "value")) == (
        [1],
        [2],
    )


def test_failed_commit_leaves_table_unchanged(open_table, rows, crash):
    open_table().replace(rows((0, "a", 1)))
    crash(Folder, "publish")
    with pytest.raises(OSError, match="simulated"):
        open_table().replace(rows((0, "a", 2)))
    assert values(open_table().read(), "value") == [1]
    assert len(open_table().unused_paths()) == 1


def test_missing_and_empty_tables(open_table, rows):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().replace(rows())
    assert open_table().read().columns == ["ts", "name", "value", "day"]
    assert open_table().read().isEmpty()


def test_insert_absent_adds_each_new_key_once(open_table, rows):
    open_table().replace(rows((0, "a", 1), (0, None, 2)))
    inserted_df = open_table().insert_absent(
        rows((0, "a", 7), (0, None, 8), (0, "b", 4), (0, "b", 3))
    )
    assert (values(inserted_df, "value"), values(open_table().read(), "value")) == (
        [3],
        [1, 2, 3],
    )


def test_merge_replaces_all_matching_rows_and_skips_other_partitions(open_table, rows):
    table = open_table()
    table.replace(
        rows((0, "a", 1), (0, "a", 1), (0, "b", 2), (0, "b", 2), (-1, "a", 3))
    )
    untouched_parts = table.parts(["2026-03-11"])
    table.merge(rows((0, "a", 4), (1, "a", 5)))
    assert values(table.read(), "value") == [2, 2, 3, 4, 5]
    assert table.parts(["2026-03-11"]) == untouched_parts


def test_last_upsert_wins_before_and_after_consolidation(open_table, rows):
    bulk_rows = [(0, f"bulk {i}", i) for i in range(3000)]
    open_table().replace(
        rows(*bulk_rows, (0, "copy", -1), (0, "copy", -1), (0, "a", -2))
    )
    rng, latest_by_key = Random(5), {(0, "a"): -2}
    for batch_id in range(5):
        changes = {
            (rng.choice([0, 1]), rng.choice(["a", "b", None])): batch_id
            for _ in range(3)
        }
        latest_by_key |= changes
        batch_df = rows(*[(*key, value) for key, value in changes.items()])
        open_table().upsert(batch_df, MicroBatch("s", batch_id))
    expected = [
        *bulk_rows,
        (0, "copy", -1),
        (0, "copy", -1),
        *[(*key, v) for key, v in latest_by_key.items()],
    ]
    assert_same_rows(open_table().read().drop("day"), rows(*expected))
    open_table().consolidate()
    assert_same_rows(open_table().read().drop("day"), rows(*expected))
    assert len(open_table().parts()) == 2


def test_upsert_is_idempotent_per_stream_and_batch(open_table, rows):
    open_table().upsert(rows((0, "a", 1)), MicroBatch("first", 0))
    assert open_table().upsert(rows((0, "a", 2)), MicroBatch("first", 0)) is None
    assert values(open_table().read(), "value") == [1]
    open_table().upsert(rows((0, "a", 3)), MicroBatch("second", 0))
    assert values(open_table().read(), "value") == [3]


def test_compaction_preserves_concurrent_upsert(open_table, rows, monkeypatch):
    table = open_table()
    table.replace(rows((0, "a", 1), (0, "b", 2)))
    original_write = table._write

    def write_with_concurrent_upsert(*args, **kwargs):
        open_table().upsert(rows((0, "a", 3)), MicroBatch("s", 0))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(table, "_write", write_with_concurrent_upsert)
    table.compact(table.days(), ["name"])
    assert values(open_table().read(), "value") == [2, 3]


def test_update_preserves_concurrent_append(open_table, rows):
    def double_values(df):
        open_table().append(rows((0, "b", 5)))
        return df.withColumn("value", F.col("value") * 2)

    open_table().replace(rows((0, "a", 1)))
    open_table().update(double_values)
    assert values(open_table().read(), "value") == [2, 5]


def test_update_retries_after_conflicting_partition_rewrite(open_table, rows):
    conflicting_writes = [rows((0, "a", 2))]

    def double_values(df):
        if conflicting_writes:
            open_table().merge(conflicting_writes.pop())
        return df.withColumn("value", F.col("value") * 2)

    open_table().replace(rows((0, "a", 1)))
    open_table().update(double_values)
    assert values(open_table().read(), "value") == [4]


def test_concurrent_writers_preserve_all_rows_and_insert_key_once(
    spark, open_table, rows
):
    def write_rows(start: int) -> None:
        table = open_table()
        table.insert_absent(rows((0, "contested", -1)))
        for value in range(start, start + 3):
            table.append(rows((0, "own", value)))

    run_in_parallel(spark, *[partial(write_rows, start) for start in (0, 3)])
    assert values(open_table().read(), "value") == list(range(-1, 6))


def test_only_one_concurrent_job_creates_each_file(spark, tmp_path):
    def try_create_files(job_id: int) -> list[tuple[str, str]]:
        folder, created = Folder(spark, str(tmp_path)), []
        for name in map(str, range(30)):
            with suppress(FileExistsError):
                folder.write_text(name, str(job_id))
                created.append((name, str(job_id)))
        return created

    created_files = sum(
        run_in_parallel(
            spark, *[partial(try_create_files, job_id) for job_id in range(6)]
        ),
        [],
    )
    assert len(created_files) == 30
    assert all(
        (tmp_path / name).read_text() == job_id for name, job_id in created_files
    )


def test_merge_handles_null_timestamps_and_keys_that_change_partition(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), ["name"], "ts")
    table.replace(
        rows((0, "moves", 1)).union(make_df(spark, SCHEMA, [{"name": "timeless"}]))
    )
    table.merge(rows((5, "moves", 2), (6, "timeless", 3)))
    assert values(table.read(), "name", "value") == [("moves", 2), ("timeless", 3)]


def test_purge_deletes_only_files_written_by_current_run(open_table, rows, tmp_path):
    open_table().replace(rows((0, "earlier run", 1)))
    table = open_table()
    table.append(rows((1, "this run", 2), (2, "this run", 3)))
    table.drop_days(["2026-03-12", "2026-03-13"])
    assert len(table.unused_paths()) == 2
    table.purge()
    assert sorted(path.name for path in tmp_path.glob("data/*/day=*")) == [
        "day=2026-03-12",
        "day=2026-03-14",
    ]
    assert values(open_table().read(), "value") == [3]


def test_partitions_for_extreme_timestamps_are_stored_and_ordered(spark, open_table):
    seconds = F.explode(F.lit([-(10**12), 10**12]))
    extreme_df = (
        spark.range(1).select(seconds).select(F.timestamp_seconds("col").alias("ts"))
    )
    table = open_table()
    table.replace(extreme_df.withColumn("name", F.lit("a")))
    past, future = sorted(table.days(), reverse=True)
    assert table.days_of(extreme_df) == {past, future}
    assert table.days(before=date(2026, 1, 1)) == [past]
    assert table.read().filter("day IS NOT NULL").count() == 2


def test_outbox_publish_is_atomic_and_idempotent(spark, tmp_path, rows, crash):
    outbox = Outbox(spark, str(tmp_path))
    outbox.create(rows().schema)
    crash(Folder, "publish")
    with pytest.raises(OSError, match="simulated"):
        outbox.publish(rows((0, "a", 1)), MicroBatch("s", 0))
    assert outbox.events().isEmpty()
    assert [
        outbox.publish(rows((0, "a", 1)), MicroBatch("s", 0)) for _ in range(2)
    ] == [True, False]
    assert values(outbox.read(), "batch", "value") == [(0, 1)]


def test_uncommitted_versions_are_ignored(spark, tmp_path, rows):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.newest()
    with versions.new() as committed:
        rows().write.parquet(committed.path)
    with pytest.raises(KeyboardInterrupt), versions.new() as aborted:
        rows().write.parquet(aborted.path)
        raise KeyboardInterrupt
    assert versions.all() == [committed]


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    strings = ['a,"b"', '"', '""', " pad ", " ", "a\nb", "a\r\nb", "a\rb", "\\", 'x\\"']
    strings += ["#", "né", "na"]
    row_dicts = [
        {"name": text, "ts": time_at(microseconds=n), "value": n}
        for n, text in enumerate(strings)
    ]
    input_df = make_df(spark, "name string, ts timestamp, value int", row_dicts)
    write_csv(input_df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), input_df.schema), input_df)


def test_csv_missing_value_tokens_are_null_in_every_type(spark, tmp_path):
    lines = [
        "ts,name,value",
        "NA,N/A,NaN",
        "None,null,",
        "2026-03-12T14:00:00+02:00,NULL,1",
    ]
    (tmp_path / "in.csv").write_text("\r\n".join(lines) + "\r\n", newline="")
    actual = read_csv(spark, str(tmp_path / "in.csv"), StructType.fromDDL(SCHEMA))
    assert values(actual, "ts", "name", "value") == [
        (None,) * 3,
        (None,) * 3,
        (time_at(), "NULL", 1),
    ]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir.root in spark.sparkContext.getCheckpointDir()
    assert new_run_folder(spark, "job").startswith(checkpoint_dir.root)

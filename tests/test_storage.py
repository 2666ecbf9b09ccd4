"""Tests for stored tables, the scratch folder and the readers."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from podiumlake.sources.folders import Folder
from podiumlake.sources.readers import read_lines, read_source_csv
from podiumlake.sources.schemas import SOURCE_COLUMNS
from podiumlake.sources.scratch import materialize, scratch_folder
from podiumlake.sources.store import Store
from podiumlake.sources.table import MissingTableError, Table
from tests.support import assert_same_rows, make_dataframe, settings, stopped_before

KEY_VALUE_SCHEMA = "key string, value int"
MONDAY = date(2024, 7, 29)
TUESDAY = date(2024, 7, 30)


@pytest.fixture
def table(store):
    return store.table("silver", "things")


def test_interrupted_write_preserves_previous_version(spark, table):
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), author="first")
    with stopped_before(table):
        table.replace(
            make_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA), author="second"
        )
    assert_same_rows(table.read(), [("a", 1)])
    assert table.note("author") == "first"
    assert len(table.superseded_folders()) == 1


def test_reads_support_snapshot_isolation_and_time_travel(spark, table):
    snapshot_df = table.replace(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.append(make_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(1), [("a", 1)])


def test_second_write_of_same_version_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


@pytest.mark.parametrize(
    "stored_before", [[], [("old", 0)]], ids=["first write", "later write"]
)
def test_concurrent_append_missing_does_not_duplicate_rows(spark, table, stored_before):
    if stored_before:
        table.replace(make_dataframe(spark, stored_before, KEY_VALUE_SCHEMA))
    original_append = Table.append

    def append_after_concurrent_write(*args):
        with patch.object(Table, "append", original_append):
            if table.version().number == len(stored_before):
                table.append_missing(
                    make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "key"
                )
        original_append(*args)

    with patch.object(Table, "append", append_after_concurrent_write):
        table.append_missing(
            make_dataframe(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA), "key"
        )
    assert_same_rows(table.read(), [*stored_before, ("a", 1), ("b", 2)])


@pytest.mark.parametrize("buckets", [1, 4])
def test_replace_keys_matches_in_memory_model(spark, store, buckets):
    table = replace(store, buckets=buckets).table("silver", "things", bucket_by="key")
    rng, keys = Random(5), [None, "", *"abcdef"]
    expected = [(key, 0) for key in keys * 2]
    table.replace(make_dataframe(spark, expected, KEY_VALUE_SCHEMA))
    for step in range(1, 4):
        rows = [(key, step) for key in rng.choices(keys, k=3)]
        replaced_keys = [*rng.sample(keys, 2), *dict(rows)]
        table.replace_keys(
            make_dataframe(spark, zip(replaced_keys), "key string"),
            make_dataframe(spark, rows, KEY_VALUE_SCHEMA),
        )
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
        assert_same_rows(table.read(), expected)
    keys_df = make_dataframe(spark, zip(keys[:4]), "key string")
    assert_same_rows(
        table.read_keys(keys_df), [row for row in expected if row[0] in keys[:4]]
    )
    assert_same_rows(table.read_keys(make_dataframe(spark, [(3,)], "value int")), rows)


def test_upsert_reads_and_writes_only_affected_buckets(spark, store):
    table = store.table("silver", "things", bucket_by="key")
    table.replace(
        make_dataframe(spark, [(str(i), 0) for i in range(100)], KEY_VALUE_SCHEMA)
    )
    initial_version = table.version()
    assert (
        len(table.read_keys(make_dataframe(spark, [("7",)], "key string")).inputFiles())
        == 1
    )
    table.upsert(make_dataframe(spark, [("7", 1)], KEY_VALUE_SCHEMA), "key")
    assert (
        len(initial_version.folders) == store.buckets
        and len(table.version().partitions_changed_since(initial_version)) == 1
    )
    assert len(table.superseded_folders()) == 1
    assert_same_rows(table.read().groupBy("value").count(), [(0, 99), (1, 1)])


def test_compaction_preserves_rows_and_metadata(spark, table):
    table.replace(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.append(make_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA), batch_id=9)
    compacted_version = table.compact()
    assert (len(compacted_version.folders), compacted_version.notes) == (
        1,
        {"batch_id": 9},
    )
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    assert table.compact() == compacted_version


def test_partitions_are_read_compacted_and_replaced_independently(spark, table):
    def make_daily_df(*rows):
        return make_dataframe(spark, rows, "day date, value int")

    table.append(make_daily_df((MONDAY, 1), (TUESDAY, 2)), partition_by="day")
    table.append(make_daily_df((TUESDAY, 3)))
    monday_files = table.read_partitions([MONDAY]).inputFiles()
    assert monday_files and all(f"day={MONDAY}" in name for name in monday_files)
    assert len(table.compact().folders) == 2
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3)])
    table.replace_partitions(make_daily_df((MONDAY, 8), (TUESDAY, 9)), "day", [TUESDAY])
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 9)])
    assert table.read_partitions([MONDAY]).inputFiles() == monday_files
    assert table.read_partitions([]).collect() == []


def test_boundary_dates_round_trip(spark, table):
    date_rows = [(date(1, 1, 1),), (date(1582, 10, 10),), (date(9999, 12, 31),)]
    assert_same_rows(
        table.replace(make_dataframe(spark, date_rows, "day date")), date_rows
    )


def test_unknown_target_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown target"):
        Store(spark, str(tmp_path), "staging")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "step")


def test_csv_source_conforms_to_declared_schema(spark, tmp_path):
    (tmp_path / "source.csv").write_text(
        'extra,medal,medalist_name,lat\n1,gold,"Ng, ""Bo""",007\n'
    )
    source_df = read_source_csv(spark, str(tmp_path / "source.csv"))
    assert source_df.dtypes == [(name, "string") for name in SOURCE_COLUMNS]
    assert_same_rows(
        source_df.select("medalist_name", "medal", "lat", "lon"),
        [('Ng, "Bo"', "gold", "007", None)],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {number}\r" if number % 7 else "" for number in range(400)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, str(tmp_path))
    expected = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    assert_same_rows(
        lines.selectExpr("substring_index(file_name, '/', -1)", "line_no", "line_text"),
        expected,
    )

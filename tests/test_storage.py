"""Tests for versioned tables and scratch storage."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfrank.storage import scratch, tables, versions
from shelfrank.storage.tables import KeyedTable, StoredTable
from tests.builders import make_df, collect_sorted_rows

SCHEMA = "name string, amount bigint"


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SCHEMA)
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(3).select(
                F.raise_error("stopped").alias("name"), F.col("id").alias("amount")
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(make_df(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_uncommitted_version_is_invisible_and_its_tag_is_not_applied(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SCHEMA)
    df = make_df(spark, SCHEMA, [("a", 1)])
    table.append(df, "first")
    (tmp_path / "v000001-append-first" / "_SUCCESS").unlink()
    assert not table.has_applied("first")
    with pytest.raises(FileNotFoundError, match="no finished version"):
        versions.resolve_input_paths(spark, tmp_path)
    table.append(df, "first")
    table.append(df, "first")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_upserts_match_dict_semantics_across_compaction(
    spark, tmp_path, monkeypatch, settings
):
    settings({tables.PARTITIONS_SETTING: "1"})
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    table, expected = KeyedTable(spark, tmp_path, SCHEMA, ["name"]), {}
    batches = [
        {"a": 1, "b": 2, "z": 0},
        {"a": 0, "c": 3},
        {"a": 4, "c": 0},
        {"b": None},
        {},
        {"b": 0, "d": 6},
    ]
    for batch_no, batch in enumerate(batches):
        table.upsert(
            make_df(spark, SCHEMA, batch.items()),
            f"step-{batch_no}",
            delete_when=F.col("amount") == 0,
        )
        expected = {
            name: amount for name, amount in (expected | batch).items() if amount != 0
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "v000005-compact",
        "v000007-upsert-step-5",
    }
    table.upsert(make_df(spark, SCHEMA, [("a", 9)]), "step-1")
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_superseded_versions_are_listed_but_not_deleted(spark, tmp_path):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "notes.txt").write_text("keep")
    table = StoredTable(spark, tmp_path / "stage", SCHEMA)
    first_version_df = table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    table.replace(make_df(spark, SCHEMA, []))
    assert list(versions.list_superseded_paths(spark, tmp_path)) == [
        f"{tmp_path}/stage/v000001-full"
    ]
    assert (
        collect_sorted_rows(first_version_df) == [("a", 1)]
        and (tmp_path / "stage" / "notes.txt").exists()
    )


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    with scratch.short_lived_folder(spark, "batch") as temp_dir:
        scratch.materialize(spark.range(5), temp_dir)
    assert not os.path.exists(temp_dir)


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_lookup_prunes_partitions_and_compaction_rewrites_only_changed_partitions(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    KeyedTable(spark, tmp_path, SCHEMA, ["name"]).replace(
        make_df(spark, SCHEMA, [(str(n), n) for n in range(200)])
    )
    settings({tables.PARTITIONS_SETTING: "3"})
    table = KeyedTable(spark, tmp_path, SCHEMA, ["name"])
    for amount in (-1, -2):
        table.upsert(make_df(spark, SCHEMA, [("7", amount)]))

    matched_df = table.lookup(make_df(spark, "name string", [("7",)]))
    (compacted_partition,) = tmp_path.glob("*-compact/part_of_8=*")
    assert collect_sorted_rows(matched_df) == [("7", -2)] and all(
        str(compacted_partition) in path for path in matched_df.inputFiles()
    )
    assert collect_sorted_rows(table.read()) == sorted(
        (str(n), -2 if n == 7 else n) for n in range(200)
    )
    assert [
        os.path.basename(path)
        for path in versions.list_superseded_paths(spark, tmp_path)
    ] == [compacted_partition.name] * 3


def test_version_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (
        KeyedTable(spark, tmp_path, SCHEMA, ["name"]) for _ in range(2)
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]), "first")
    list_calls = []
    original_list_versions = versions.list_versions
    monkeypatch.setattr(
        versions,
        "list_versions",
        lambda *args: list_calls.append(args) or original_list_versions(*args),
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 2)]), "second")
    assert collect_sorted_rows(table.read()) == [("a", 2)] and not list_calls
    other_writer.upsert(make_df(spark, SCHEMA, [("a", 3)]), "third")
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_scratch_scope_and_iteration_checkpointer_clean_up_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with scratch.scratch_scope(spark, "job"):
        scratch.materialize_all(spark.range(5), spark.range(6))
    assert not list(tmp_path.iterdir())
    checkpointer = scratch.IterationCheckpointer()
    state_df = spark.range(5)
    for _ in range(3):
        state_df = checkpointer.store(state_df.selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(state_df)[0] == (3,) and len(list(tmp_path.iterdir())) == 1
    )

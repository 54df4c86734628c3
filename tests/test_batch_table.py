"""Tests that BatchTable applies each batch ID exactly once."""

import pytest

from shelfspark.sources import batch_table
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.storage import Folder
from tests.builders import create_df, rows, stopped_at

SCHEMA = "key string, value int"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: BatchTable(spark, str(tmp_path), SCHEMA, keys=["key"])


def test_upsert_replaces_rows_by_key_and_applies_deletes(spark, reopen):
    assert rows(reopen().read()) == []
    reopen().append(
        create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1)]), "first"
    )
    delete_keys_df = create_df(spark, "key string", [("a",), ("b",)])
    reopen().upsert(
        create_df(spark, SCHEMA, [("a", 3), ("d", 1), ("d", 1)]),
        "second",
        delete_keys_df,
    )
    assert rows(reopen().read()) == [("a", 3), ("c", 1), ("d", 1), ("d", 1)]
    assert rows(
        reopen().read(only=create_df(spark, "key string", ["a", "a", "b"]))
    ) == [("a", 3)]


def test_replayed_batch_is_a_no_op(spark, reopen):
    for value, batch_id in [(1, "2018/01: a.b"), (2, "later"), (1, "2018/01: a.b")]:
        reopen().upsert(create_df(spark, SCHEMA, [("a", value)]), batch_id)
    assert rows(reopen().read()) == [("a", 2)]


def test_batch_interrupted_before_commit_marker_is_not_visible(
    spark, reopen, monkeypatch
):
    reopen().append(create_df(spark, SCHEMA, [("a", 1)]), 1)
    with stopped_at(monkeypatch, Folder, "create_text"):
        reopen().append(create_df(spark, SCHEMA, [("b", 1)]), 2)
    assert rows(reopen().read()) == [("a", 1)]
    reopen().append(create_df(spark, SCHEMA, [("b", 1)]), 2)
    assert rows(reopen().read()) == [("a", 1), ("b", 1)]


def test_read_returns_snapshot(spark, reopen):
    table = reopen()
    table.replace(create_df(spark, SCHEMA, [("a", 1)]), 1)
    snapshot_df = table.read()
    table.replace(snapshot_df.limit(0), 2)
    assert rows(snapshot_df) == [("a", 1)] and rows(table.read()) == []


def test_compaction_preserves_rows_and_committed_batch_ids(spark, reopen, monkeypatch):
    monkeypatch.setattr(batch_table, "COMPACT_AFTER", 2)
    for batch_id in [1, 2, 3, 4, 1]:
        reopen().upsert(
            create_df(spark, SCHEMA, [("a", batch_id), (str(batch_id), 0)]), batch_id
        )
    assert rows(reopen().read()) == [("1", 0), ("2", 0), ("3", 0), ("4", 0), ("a", 4)]
    assert [folder.rpartition("/")[2] for folder in reopen().superseded()] == [
        "batch=1",
        "batch=2",
        "batch=3",
    ]


def test_append_only_table_is_readable_as_plain_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "COMPACT_AFTER", 1)
    table = BatchTable(spark, str(tmp_path), SCHEMA, append_only=True)
    for batch_id in (1, 2):
        table.append(create_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    with pytest.raises(ValueError, match="only be appended"):
        table.compact()
    assert rows(spark.read.parquet(str(tmp_path)), "key", "value") == [
        ("a", 1),
        ("a", 2),
    ]

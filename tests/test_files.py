"""Tests for CSV and JSON I/O and file fingerprints."""

import csv
import hashlib
import json
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfspark.sources.arrow_storage import resolve_arrow_location
from shelfspark.sources.csv_files import read_csv, csv_sink
from shelfspark.sources.fingerprints import compute_file_fingerprints
from shelfspark.sources.json_files import (
    to_json_array_fragments,
    json_array_sink,
    read_json,
)
from shelfspark.sources.storage import Folder
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.builders import create_df, rows, settings

NOTES_SCHEMA = "first string, n int, at timestamp_ntz, last string"
DST_GAP_TIMESTAMP = datetime(2017, 10, 15, 0, 30, 0, 123456)
INPUT_ROWS = [
    (text, n, DST_GAP_TIMESTAMP, text) for n, text in enumerate(EDGE_CASE_STRINGS)
]
EXPECTED_ROWS = [
    (n, text or None, DST_GAP_TIMESTAMP, text or None)
    for n, text in enumerate(EDGE_CASE_STRINGS)
]


@pytest.mark.parametrize("byte_order_mark", [True, False])
def test_csv_round_trip_preserves_free_text(spark, tmp_path, byte_order_mark):
    csv_sink(
        create_df(spark, NOTES_SCHEMA, INPUT_ROWS),
        str(tmp_path),
        byte_order_mark=byte_order_mark,
    )
    assert (
        rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA), "n", "first", "at", "last")
        == EXPECTED_ROWS
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_from_stdlib_writer_is_read_unchanged(spark, tmp_path, quoting, line_end):
    with open(tmp_path / "notes.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(
            [("first", "n", "at", "last"), *INPUT_ROWS]
        )
    assert (
        rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA), "n", "first", "at", "last")
        == EXPECTED_ROWS
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_breaks_are_preserved_across_parser_buffer_boundaries(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    tokens = ["\r", "\n", "\r\n", '"', ",", "\\", " ", "a"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 30))) for _ in range(200_000)]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "text"), *enumerate(texts)]
        )
    assert (
        read_csv(spark, str(tmp_path), "text string").toArrow()["text"].to_pylist()
        == texts
    )


@pytest.mark.parametrize(
    "awkward",
    [['a "b", c'], ["a\nb", "a\rb", '"\r\n,"\n\n', "long\n" * 3000, 'n,text\n"']],
)
def test_large_csv_is_read_unchanged_across_multiple_partitions(
    spark, tmp_path, awkward
):
    texts = [
        awkward[n // 200 % len(awkward)] if n % 200 == 199 else str(n)
        for n in range(2000)
    ]
    with open(tmp_path / "notes.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("n", "text"), *enumerate(texts)])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 4096,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_partition_conf):
        df = read_csv(spark, str(tmp_path), "n int, text string", split_bytes=4096)
        actual = rows(df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in actual] == list(enumerate(texts))
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.7 * len(texts)


@pytest.mark.parametrize("split_bytes", [0, 1 << 20], ids=["large", "small"])
@pytest.mark.parametrize("quoted", ["x\r\ny", "x, y"])
def test_mixed_line_endings_parse_identically_for_large_and_small_files(
    spark, tmp_path, split_bytes, quoted
):
    files = [
        f'n,text\r\n1,"{quoted}"\r\n',
        f'"n","text"\n2,"{quoted}"\n\n3,5" nail\r\n4, #z',
        "n,text",
        "",
    ]
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    actual = rows(read_csv(spark, str(tmp_path), "n int, text string", split_bytes))
    assert actual == [(1, quoted), (2, quoted), (3, '5" nail'), (4, " #z")]


def test_csv_sink_overwrites_with_sorted_standard_csv_with_bom(spark, tmp_path):
    for _ in range(2):
        csv_sink(create_df(spark, NOTES_SCHEMA, INPUT_ROWS[::-1]), str(tmp_path), ["n"])
    (output_file,) = tmp_path.glob("*.csv")
    assert output_file.read_bytes().startswith(b"\xef\xbb\xbffirst,n,at,last\n")
    with open(output_file, encoding="utf-8-sig", newline="") as file:
        assert [record["first"] for record in csv.DictReader(file)] == [
            text or "" for text in EDGE_CASE_STRINGS
        ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extra,n,name\nx,007,007\n")
    assert rows(read_csv(spark, str(tmp_path), "name string, n int")) == [("007", 7)]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["a\n1\n"], "no column named b"),
        (["a,b\n1,two\n"], "MALFORMED|FAILED_READ"),
        (["a,b\n1,2\n", "b,a\n2,1\n"], "header|FAILED_READ"),
        (['a,b,c\n1,2,"open\n3,4,x\n'], "stray quote"),
    ],
)
@pytest.mark.parametrize("split_bytes", [0, 1 << 20], ids=["large", "small"])
def test_read_csv_raises_on_malformed_input_or_schema_mismatch(
    spark, tmp_path, files, complaint, split_bytes
):
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), "a int, b int", split_bytes).collect()


@pytest.mark.parametrize("copies", [0, 1, 8000])
def test_json_sink_writes_single_array_and_round_trips_for_any_row_count(
    spark, tmp_path, copies
):
    schema = "id string, text string, never string"
    df = create_df(
        spark,
        schema,
        [("1.70", text, None) for text in EDGE_CASE_STRINGS[:-1]] * copies,
    ).repartition(3)
    json_array_sink(df, str(tmp_path))
    (records,) = [json.loads(path.read_text()) for path in tmp_path.glob("part-*")]
    assert len(records) == len(EDGE_CASE_STRINGS[:-1]) * copies and all(
        None not in record.values() for record in records
    )
    assert rows(read_json(spark, str(tmp_path), schema).distinct()) == rows(
        df.distinct()
    )


def test_json_sink_sorts_across_partitions_and_overwrites_existing_output(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1999, 999, -1, 3)
    assert (
        to_json_array_fragments(df).select(F.spark_partition_id()).distinct().count()
        > 1
    )
    for output_df in (df.limit(5), df):
        json_array_sink(output_df, str(tmp_path))
    (records,) = [json.loads(path.read_text()) for path in tmp_path.glob("part-*")]
    assert records == [{"id": row_id} for row_id in range(1000, 2000)]


def test_json_number_read_as_string_preserves_trailing_zeros(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"base": 1.70},\n{"base": "x", "other": 1}\n]')
    assert rows(read_json(spark, str(tmp_path), "base string")) == [("1.70",), ("x",)]


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 10], ids=["in memory", "streamed"]
)
def test_fingerprints_handle_empty_files_special_characters_and_nested_paths(
    spark, tmp_path, whole_file_bytes
):
    contents = {
        "raw/empty.csv": b"",
        "raw/tiny.csv": b"1",
        "raw/50% [é] #1.csv": bytes(range(256)),
        "raw/parts.csv/0.gz": b"not really compressed",
    }
    root = tmp_path / "drop {1}"
    for path, content in {
        **contents,
        "raw/notes.txt": b"no",
        "raw/parts.csv/_SUCCESS": b"",
    }.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    fingerprints_df = compute_file_fingerprints(
        spark, str(root), "raw/*.csv", "raw/t*", whole_file_bytes=whole_file_bytes
    )
    assert rows(fingerprints_df) == sorted(
        (path, hashlib.sha256(data).hexdigest(), len(data))
        for path, data in contents.items()
    )


def test_arrow_filesystem_uses_session_storage_config(spark, tmp_path):
    # These are dummy credentials; no connection is opened.
    s3a_conf = {
        "fs.s3a.endpoint": "store.example",
        "fs.s3a.access.key": "all",
        "fs.s3a.bucket.drops.access.key": "own",
    }
    session = spark.newSession()
    for name, value in s3a_conf.items():
        session.conf.set(name, value)
    fs_factory, path = resolve_arrow_location(
        "s3a://drops/raw", Folder(session, str(tmp_path)).settings
    )
    assert path == "drops/raw" and fs_factory.keywords == {
        "endpoint_override": "store.example",
        "access_key": "own",
    }


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("done/1", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("done/1", "other")
    assert folder.read_text("done/1") == "é" and folder.files() == [("done/1", 2)]

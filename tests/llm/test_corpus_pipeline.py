"""Tests for the corpus pipeline stages using injected bad records. The credential and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from shelfspark.execution import stored
from shelfspark.llm.tables import SCHEMAS
from tests.builders import create_df, rows
from tests.llm.corpora import generate_text, with_conflicting_columns

ITEM = generate_text(999, 30)
SECRET = f'token = "{"5e" * 20}"'
FOREIGN_SYLLABLES = "zu ach ig für ber öst".split()


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_records(spark, data_dir):
    clean_texts = {
        n: generate_text(n, 300) if n % 2 else generate_text(n, 300, FOREIGN_SYLLABLES)
        for n in range(80)
    }
    bad_texts = {
        101: None,
        103: "1234 5678",
        105: clean_texts[1].upper(),
        107: f"{clean_texts[3]} ka",
        109: f"{generate_text(109)} {ITEM[:50]}x{ITEM[52:]}",
        111: f"{generate_text(111, 50_000)} {SECRET}",
    }
    records = [
        (n, text, ["de", "fi"][n % 2], f"source{n % 3}", None)
        for n, text in (clean_texts | bad_texts).items()
    ]
    records += [records[0], (113, generate_text(113), None, None, None)]
    docs_df = with_conflicting_columns(create_df(spark, SCHEMAS["documents"], records))
    input_columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = rows(docs_df, "doc_id", "text", "lang", "n_chars")
        assert docs_df.columns[: len(input_columns)] == input_columns and (
            docs_df.columns == input_columns or name == "source_mixing"
        )

    ids_by_stage = {
        name: [row[0] for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert (
        ids_by_stage["language_id"] == [0, *clean_texts, 105, 107, 109, 111, 113]
        and rows_by_stage["language_id"][-1][2] == "fi"
    )
    assert ids_by_stage["simhash_near_dedup"] == [*clean_texts, 109, 111, 113]
    assert (
        ids_by_stage["benchmark_decontamination"]
        == ids_by_stage["secret_scan"]
        == [*clean_texts, 111, 113]
    )
    redacted = bad_texts[111].replace("5e" * 20, "[REDACTED]")
    assert set(rows_by_stage["secret_scan"]) - set(
        rows_by_stage["benchmark_decontamination"]
    ) == {(111, redacted, "fi", len(redacted))}
    assert (
        set() < set(rows_by_stage["source_mixing"]) < set(rows_by_stage["secret_scan"])
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    create_df(spark, SCHEMAS["documents"], []).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

"""Tests for the command-line interface."""

import json
import shutil

import pytest

from shelfspark.cli import main
from shelfspark.policy import DEFAULT_POLICY, Policy
from shelfspark.queries.catalog import QUERIES
from shelfspark.sources.ledger import Ledger
from tests.builders import rows


def test_policy_command_prints_default_policy(capsys):
    assert main(["policy"]) == 0
    assert Policy.from_json(capsys.readouterr().out) == DEFAULT_POLICY


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_uses_given_policy(spark, awkward_dir, tmp_path):
    (tmp_path / "policy.json").write_text(
        Policy(main_category="ALL", benchmark_categories=("never_sold",)).to_json()
    )
    options = [
        "--policy",
        f"{tmp_path}/policy.json",
        "--save",
        f"{tmp_path}/result",
        "--output-dir",
        str(tmp_path),
    ]
    assert main(["query", "price_band_matrix", awkward_dir, *options]) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/result").select("cat").distinct()) == [
        ("ALL",)
    ]
    assert list(tmp_path.glob("price_band_matrix/*.csv"))


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        main(["query", "delist_impact", "anywhere", "--as-of", "2018-01-01"])
    assert "takes no --as-of" in capsys.readouterr().err


def test_error_message_names_missing_input_file(spark, tmp_path, capsys):
    assert (
        main(
            [
                "decide",
                str(tmp_path),
                f"{tmp_path}/out",
                "--file",
                "order_items=lines.csv",
            ]
        )
        == 1
    )
    assert "has no lines.csv" in capsys.readouterr().err


def test_failed_audit_reports_counts_and_exits_nonzero(
    spark, awkward_dir, tmp_path, capsys
):
    Ledger.from_parquet(spark, awkward_dir).write_files(f"{tmp_path}/ledger")
    assert (
        main(
            [
                "audit",
                f"{tmp_path}/ledger",
                f"{tmp_path}/out",
                "--expect",
                "ledger_gaps=3",
            ]
        )
        == 1
    )
    report = json.loads(capsys.readouterr().out.splitlines()[0])
    assert report["status"] == "failed" and report["counts"]["ledger_gaps"] == 14


def test_stream_processes_available_input_files(spark, awkward_dir, tmp_path, capsys):
    (tmp_path / "order_items").mkdir()
    shutil.copy(f"{awkward_dir}/order_items.parquet", tmp_path / "order_items")
    assert (
        main(["stream", "band-matrix", awkward_dir, str(tmp_path), f"{tmp_path}/store"])
        == 0
    )
    assert "undersupplied" in capsys.readouterr().out


def test_release_requires_scorecard_to_reconcile_with_source_data(
    spark, awkward_dir, sample_dir, tmp_path
):
    previous_output_dir = f"{tmp_path}/earlier"
    assert (
        main(
            ["query", "sku_scorecard", awkward_dir, "--output-dir", previous_output_dir]
        )
        == 0
    )
    assert main(["release", previous_output_dir, sample_dir, f"{tmp_path}/out"]) == 1
    assert not (tmp_path / "out/sku_scorecard").exists()
    assert main(["release", previous_output_dir, awkward_dir, f"{tmp_path}/out"]) == 0
    assert (tmp_path / "out/sku_scorecard").exists()


@pytest.mark.parametrize(
    ("table", "folder"),
    [("fact", "fact_items"), ("prices", "history"), ("claims", "current")],
)
def test_merge_is_idempotent_for_same_load_id(
    spark, awkward_dir, tmp_path, table, folder
):
    command = ["merge", table, awkward_dir, str(tmp_path), "--load", "1"]
    assert main(command) == 0
    paths_before = sorted(tmp_path.rglob("*"))
    assert main(command) == 0
    assert (
        sorted(tmp_path.rglob("*")) == paths_before
        and not spark.read.parquet(f"{tmp_path}/{folder}").isEmpty()
    )

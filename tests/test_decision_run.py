"""End-to-end tests for the decision run, from raw files to published tables, and its reconciliation checks."""

import csv
import hashlib
import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.reconciliation import (
    ReconciliationError,
    get_output_amounts,
    reconcile,
    assert_reconciled,
    compute_sku_gmv,
)
from shelfspark.plans import decision_run, decisions, outputs
from shelfspark.plans.lineage import detect_lineage_changes
from shelfspark.plans.manifests import RUN_MANIFEST, read_manifest
from shelfspark.policy import DEFAULT_POLICY, Policy, PolicyError
from shelfspark.sources.csv_files import csv_sink
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import FACT_INPUT_SCHEMAS
from shelfspark.sources.tables import read_table
from tests.builders import create_df, rows, sales, stopped_at
from tests.comparison import SQL_QUERIES, assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def exports(spark, awkward_dir, tmp_path_factory):
    """Export the edge-case tables as CSV with their columns in reverse order and return the directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    for name in FACT_INPUT_SCHEMAS:
        df = read_table(spark, awkward_dir, name)
        csv_sink(df.select(df.columns[::-1]), f"{export_dir}/{name}.csv")
    return str(export_dir)


@pytest.fixture(scope="module")
def output_dir(spark, exports, tmp_path_factory):
    """Return the output directory of a completed decision run."""
    run_dir = str(tmp_path_factory.mktemp("decisions"))
    decision_run.run_decisions(spark, exports, DEFAULT_POLICY, run_dir)
    return run_dir


def read_published_rows(output_dir: str, name: str) -> list[dict]:
    contents = [
        path.read_text(encoding="utf-8")
        for path in sorted(Path(output_dir, name).glob("*.csv"))
    ]
    assert all(text.startswith("\N{BYTE ORDER MARK}") for text in contents)
    return [row for text in contents for row in csv.DictReader(text[1:].splitlines())]


def overstate_housewares_matrix(monkeypatch) -> None:
    original_fn = decisions.band_structure
    inflated_gmv = F.expr("if(cat = 'housewares', gmv + 1, gmv)")
    monkeypatch.setattr(
        decisions,
        "band_structure",
        lambda *args: original_fn(*args).withColumn("gmv", inflated_gmv),
    )


@pytest.mark.parametrize("name", outputs.OUTPUT_SCHEMAS)
def test_published_files_match_reference_sql(spark, output_dir, awkward_dir, name):
    published_df = outputs.to_output_schema(
        outputs.read_published(spark, output_dir, name), name
    )
    assert_tables_equal(published_df.toArrow(), run_sql(SQL_QUERIES[name], awkward_dir))


def test_published_rows_are_sorted(output_dir):
    for name, column in [
        ("sku_scorecard", "score"),
        ("delist_list", "score"),
        ("seller_shortlist", "gmv"),
    ]:
        values = [
            float(row[column] or "-inf")
            for row in read_published_rows(output_dir, name)
        ]
        assert values and values == sorted(values, reverse=True)
    bands = DEFAULT_POLICY.price_bands.names
    sort_keys = [
        (row["cat"], bands.index(row["price_band"]))
        for row in read_published_rows(output_dir, "price_band_matrix")
    ]
    assert sort_keys == sorted(sort_keys)


def test_manifest_records_inputs_policy_outputs_and_checks(output_dir, exports):
    (manifest_file,) = Path(output_dir, "run_manifest.json").glob("part-*")
    manifest = json.loads(manifest_file.read_text())
    inputs = {
        path.relative_to(exports).as_posix(): path.read_bytes()
        for path in Path(exports).glob("*/part-*")
    }
    assert manifest["inputs"] == [
        {
            "path": path,
            "sha256": hashlib.sha256(content).hexdigest(),
            "bytes": len(content),
        }
        for path, content in sorted(inputs.items())
    ]
    assert datetime.fromisoformat(manifest["generated_at"]).utcoffset() == timedelta(0)
    assert manifest["policy"] == DEFAULT_POLICY.fingerprint()
    assert manifest["outputs"] == {
        name: len(read_published_rows(output_dir, name))
        for name in outputs.OUTPUT_SCHEMAS
    }
    assert [check["passed"] for check in manifest["reconciliation"].values()] == [
        True
    ] * 4


def test_failed_reconciliation_leaves_published_files_unchanged(
    spark, exports, output_dir, monkeypatch
):
    def list_published_files() -> list[Path]:
        return sorted(Path(output_dir).rglob("*"))

    files_before = list_published_files()
    overstate_housewares_matrix(monkeypatch)
    with pytest.raises(ReconciliationError) as exc_info:
        decision_run.run_decisions(spark, exports, DEFAULT_POLICY, output_dir)
    assert [check["passed"] for check in exc_info.value.record] == [
        False,
        True,
        True,
        True,
    ]
    assert list_published_files() == files_before


def test_interrupted_publish_leaves_no_manifest_and_rerun_recovers(
    spark, exports, output_dir, monkeypatch
):
    summary_before = rows(outputs.summarize_published(spark, output_dir))
    other_policy = Policy(
        main_category="bed_bath_table", benchmark_categories=("housewares",)
    )
    with stopped_at(monkeypatch, outputs, "csv_sink", call=4):
        decision_run.run_decisions(spark, exports, other_policy, output_dir)
    assert read_manifest(spark, output_dir, RUN_MANIFEST).isEmpty()
    assert (
        rows(decision_run.run_decisions(spark, exports, DEFAULT_POLICY, output_dir))
        == summary_before
    )
    assert read_manifest(spark, output_dir, RUN_MANIFEST).count() == 1


def test_lineage_detects_changed_added_and_missing_files(spark, exports, tmp_path):
    input_dir = tmp_path / "exports"
    run_dir = str(tmp_path / "out")
    policy_file = tmp_path / "policy.json"
    shutil.copytree(exports, input_dir, ignore=shutil.ignore_patterns(".*"))
    policy_bytes = json.dumps(json.loads(DEFAULT_POLICY.to_json())).encode("utf-8-sig")
    policy_file.write_bytes(policy_bytes)
    (input_dir / "unused.csv").write_bytes(b"a\n1\n")
    with pytest.raises(FileNotFoundError, match="no finished run"):
        detect_lineage_changes(spark, run_dir, str(input_dir))
    decision_run.run_decisions(spark, str(input_dir), str(policy_file), run_dir)
    assert detect_lineage_changes(spark, run_dir, str(input_dir)).isEmpty()

    policy_file.write_bytes(policy_bytes + b"\n")
    (input_dir / "unused.csv").write_bytes(b"a\n2\n")
    (part_file,) = (input_dir / "products.csv").glob("part-*")
    content = part_file.read_bytes()
    part_file.rename(part_file.with_name("a.csv"))
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in [policy_bytes, policy_bytes + b"\n", content, b"a\n1\n", b"a\n2\n"]
    ]
    assert rows(detect_lineage_changes(spark, run_dir, str(input_dir))) == [
        ("../policy.json", "policy", "changed", digests[0], digests[1], 1),
        ("products.csv/a.csv", "input", "added", None, digests[2], None),
        (f"products.csv/{part_file.name}", "input", "missing", digests[2], None, None),
        ("unused.csv", "input", "changed", digests[3], digests[4], 0),
    ]


def test_invalid_policy_is_rejected_before_reading_inputs(spark, tmp_path):
    (tmp_path / "policy.json").write_text("{}")
    with pytest.raises(PolicyError):
        decision_run.run_decisions(
            spark, f"{tmp_path}/nowhere", f"{tmp_path}/policy.json", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_only_unreconciled_category_is_excluded_from_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    market = Marketplace.from_parquet(spark, awkward_dir)
    row_counts = dict(
        rows(
            decision_run.run_all_categories(market, DEFAULT_POLICY, str(tmp_path)),
            "cat",
            "scorecard_rows",
        )
    )
    overstate_housewares_matrix(monkeypatch)
    summary_df = decision_run.run_all_categories(market, DEFAULT_POLICY, str(tmp_path))
    assert rows(summary_df.filter("NOT reconciled"), "cat") == [("housewares",)]
    del row_counts["housewares"]
    assert (
        dict(
            rows(spark.read.parquet(f"{tmp_path}/sku_scorecard").groupBy("cat").count())
        )
        == row_counts
    )


@pytest.mark.parametrize(
    ("control", "passes"), [("100", True), ("100.01", True), ("100.02", False)]
)
def test_reconciliation_deduplicates_bands_and_allows_one_cent_tolerance(
    spark, control, passes
):
    def create_gmv_df(*values):
        return create_df(
            spark,
            "cat string, price_band string, gmv double",
            [("c", str(gmv), gmv) for gmv in values],
        )

    scenarios_df = create_gmv_df(40.0, 40.0, 60.0, 60.0).withColumnRenamed(
        "gmv", "base_gmv"
    )
    output_amounts = get_output_amounts(
        create_gmv_df(100.0),
        create_gmv_df(40.0, 60.0),
        scenarios_df,
        create_gmv_df(12.0, 8.0),
    )
    controls_df = create_df(
        spark,
        "cat string, full_gmv decimal(28,2), promo_gmv decimal(28,2)",
        [("c", control, 20)],
    )
    checks_df = reconcile(controls_df, output_amounts, 0.01)
    assert [passed for _, passed in rows(checks_df, "check_name", "passed")] == [
        passes,
        passes,
        True,
        passes,
    ]
    if not passes:
        with pytest.raises(ReconciliationError, match="control_gmv=100.02"):
            assert_reconciled(checks_df)


def test_release_blocks_stale_scorecard_with_breaks_and_publishes_current_one(
    spark, tmp_path, monkeypatch
):
    fact_df = sales(
        spark, {"price": 10}, {"price": 5}, {"price": 7, "product_id": "new"}
    )
    stale_df = compute_sku_gmv(fact_df.filter("order_id = 'o0'"))
    released, breaks_df = decision_run.release_scorecard(
        stale_df, fact_df, DEFAULT_POLICY, str(tmp_path)
    )
    assert rows(breaks_df, "product_id", "difference", "break_kind") == [
        ("new", 7, "missing"),
        ("p", 5, "amount"),
    ]
    assert not released and [path.name for path in tmp_path.iterdir()] == ["breaks"]

    released, breaks_df = decision_run.release_scorecard(
        compute_sku_gmv(fact_df), fact_df, DEFAULT_POLICY, str(tmp_path)
    )
    assert (
        released
        and breaks_df.isEmpty()
        and len(read_published_rows(str(tmp_path), "sku_scorecard")) == 2
    )

    with stopped_at(monkeypatch, decision_run, "csv_sink", call=2):
        decision_run.release_scorecard(
            compute_sku_gmv(fact_df), fact_df, DEFAULT_POLICY, str(tmp_path)
        )
    assert spark.read.text(f"{tmp_path}/release.json").isEmpty()

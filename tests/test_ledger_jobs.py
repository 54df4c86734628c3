"""Tests for auditing, publishing and merging the evidence ledger. All claims and sources are synthetic."""

import hashlib
import json

import pytest

from shelfspark.plans.ledger_jobs import ClaimStore, audit_ledger, publish_ledger
from shelfspark.plans.manifests import EVIDENCE_MANIFEST, read_manifest
from shelfspark.sources.ledger import Ledger
from shelfspark.sources.schemas import LEDGER_SCHEMAS
from tests.builders import create_df, rows

VALID_LEDGER = {
    "ledger_sources": [{"source_id": "S1", "url": " https://example.org "}],
    "ledger_claims": [
        {"claim_id": "C1", "source_ids": "S1; S1;", "statement": 'Two\nlines, "quoted"'}
    ],
    "ledger_contradictions": [{"contradiction_id": "X1"}],
    "ledger_gaps": [],
    "ledger_assumptions": [{"assumption_id": "H1"}, {"assumption_id": "H1"}],
}
INVALID_LEDGER = {
    "ledger_sources": [{"source_id": "S2", "url": "\t"}],
    "ledger_claims": [
        {"claim_id": "C2", "source_ids": " ; "},
        {"claim_id": "C3", "source_ids": "S2"},
        {"claim_id": "C4", "source_ids": "S1", "assumption_ids": "H9"},
        {"claim_id": "", "source_ids": "s1;S9;S1"},
        {"claim_id": "", "source_ids": "s1;S9;S1"},
    ],
    "ledger_gaps": [{"gap_id": "G1"}, {"gap_id": "G1"}],
}


def ledger(spark, *datasets: dict) -> Ledger:
    records = {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in LEDGER_SCHEMAS
    }
    return Ledger(
        *[
            create_df(spark, schema, records[name])
            for name, schema in LEDGER_SCHEMAS.items()
        ]
    )


def test_passing_audit_writes_manifest_and_failing_audit_clears_it(spark, tmp_path):
    ledger_dir = tmp_path / "ledger"
    output_dir = str(tmp_path / "audit")
    ledger(spark, VALID_LEDGER).write_files(str(ledger_dir))
    attachments = {
        "notes [1].txt": b"interview",
        "_draft": b"unfinished",
        ".keep": b"",
        "blank.txt": b"",
    }
    (ledger_dir / "old").mkdir()
    for name, content in {
        **attachments,
        "old/notes.txt": b"not part of the ledger",
    }.items():
        (ledger_dir / name).write_bytes(content)
    audit = audit_ledger(spark, str(ledger_dir), {"ledger_gaps": 0}, output_dir)
    assert (audit.status, audit.counts) == (
        "passed",
        {name: len(records) for name, records in VALID_LEDGER.items()},
    )
    (manifest,) = read_manifest(spark, output_dir, EVIDENCE_MANIFEST).collect()
    assert {file.path: file.sha256 for file in manifest.files} == {
        path.relative_to(ledger_dir)
        .as_posix(): hashlib.sha256(path.read_bytes())
        .hexdigest()
        for path in [
            *ledger_dir.glob("*/part-*"),
            *map(ledger_dir.joinpath, attachments),
        ]
    }

    assert not audit_ledger(
        spark, str(ledger_dir), {"ledger_gaps": 1}, output_dir
    ).passed
    assert read_manifest(spark, output_dir, EVIDENCE_MANIFEST).isEmpty()


def test_audit_of_invalid_ledger_reports_all_errors_and_writes_no_manifest(
    spark, tmp_path
):
    ledger_dir = tmp_path / "ledger"
    output_dir = str(tmp_path / "audit")
    ledger(spark, VALID_LEDGER, INVALID_LEDGER).write_files(str(ledger_dir))
    audit = audit_ledger(spark, str(ledger_dir), {"ledger_gaps": 0}, output_dir)
    assert (
        audit.status == "failed"
        and read_manifest(spark, output_dir, EVIDENCE_MANIFEST).isEmpty()
    )
    assert (
        spark.read.json(f"{output_dir}/audit_report.json", multiLine=True)
        .first()
        .counts.asDict()
        == audit.counts
    )
    assert rows(audit.errors) == [
        ("bad_key", "ledger_claims", None),
        ("bad_key", "ledger_gaps", None),
        ("blank_url", "ledger_sources", None),
        ("unknown_assumptions", "C4", "H9"),
        ("unknown_sources", None, "S9;s1"),
        ("unknown_sources", None, "S9;s1"),
        ("unsupported_claim", "C2", None),
        ("wrong_counts", None, None),
    ]


def test_publish_quarantines_invalid_rows_and_dependent_claims(spark, tmp_path):
    audit = publish_ledger(ledger(spark, VALID_LEDGER, INVALID_LEDGER), str(tmp_path))
    assert audit.counts == {
        name: len(records) for name, records in VALID_LEDGER.items()
    }
    quarantined = rows(spark.read.parquet(f"{tmp_path}/quarantine"), "defect", "row")
    assert [
        (defect, next(iter(json.loads(row).values()))) for defect, row in quarantined
    ] == [
        *[("bad_key", key) for key in ["", "", "G1", "G1"]],
        ("blank_url", "S2"),
        ("unknown_assumptions", "C4"),
        ("unknown_sources", "C3"),
        ("unsupported_claim", "C2"),
    ]


@pytest.mark.parametrize("order", ["abca", "cbac"])
def test_merge_keeps_latest_revision_regardless_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [
            ("C1", "2018-02-01", "new"),
            ("C2", None, "undated"),
            (None, "2018-01-01", "orphan"),
        ],
        "b": [("C1", "2018-01-01", "old"), ("C2", "2018-01-01", None)],
        "c": [("C1", "2018-02-01", "New")],
    }
    for batch_id in order:
        revisions = [
            dict(zip(["claim_id", "updated_at", "statement"], row))
            for row in batches[batch_id]
        ]
        store = ClaimStore(spark, str(tmp_path))
        store.merge(
            create_df(spark, LEDGER_SCHEMAS["ledger_claims"], revisions), batch_id
        )
    assert rows(store.current.read(), "claim_id", "statement") == [
        ("C1", "new"),
        ("C2", None),
    ]
    assert rows(store.quarantine.read(), "statement") == [("orphan",)]

"""Evidence ledger jobs: audit the ledger, publish its valid rows, and merge claim revisions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, map_concurrently, run_concurrently
from shelfspark.operators.evidence import (
    select_audited_columns,
    audit_evidence,
    get_latest_revisions,
    flag_defects,
)
from shelfspark.operators.quality import count_table_rows
from shelfspark.plans.manifests import (
    EVIDENCE_MANIFEST,
    audit_report,
    evidence_manifest,
    invalidate_manifest,
    write_manifest,
)
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.fingerprints import build_folder_inventory
from shelfspark.sources.json_files import write_json_record
from shelfspark.sources.ledger import LEDGER_FILES, Ledger
from shelfspark.sources.schemas import LEDGER_SCHEMAS
from shelfspark.sources.storage import literal_path
from shelfspark.sources.tables import replace_table, union_all


class LedgerAuditError(RuntimeError):
    """Raised when a ledger fails its audit during publishing."""


class LedgerAuditResult(NamedTuple):
    """Audit outcome, with the row counts of the five ledger tables and all errors found."""

    passed: bool
    counts: dict[str, int]
    errors: DataFrame

    @property
    def status(self) -> str:
        return "passed" if self.passed else "failed"


def _collect_row_counts(ledger: Ledger) -> dict[str, int]:
    return dict(count_table_rows(ledger.tables).collect())


def audit_ledger(
    spark: SparkSession,
    ledger_dir: str,
    expected_counts: Mapping[str, int],
    output_dir: str,
    files: Mapping[str, str] = LEDGER_FILES,
    set_aside: int = 0,
) -> LedgerAuditResult:
    """Run all audit checks on a ledger stored as CSV and JSON files.

    Errors are written to ``<output_dir>/audit_errors``, and the status and row counts to
    ``audit_report.json``. Any existing manifest is invalidated, and a new one is written only if the audit
    passes. The manifest covers the ledger tables and every other file directly under ``ledger_dir``, and
    records ``set_aside``, the number of rows quarantined before the audit.
    """
    invalidate_manifest(spark, output_dir, EVIDENCE_MANIFEST)
    # Several checks read each table and free text is slow to parse, so checkpoint the audited columns once.
    tables = [
        select_audited_columns(table)
        for table in Ledger.from_files(spark, ledger_dir, files)
    ]
    ledger = Ledger(*map_concurrently(spark, checkpointed, tables))
    errors_df, counts = run_concurrently(
        spark,
        lambda: replace_table(
            audit_evidence(ledger, expected_counts), f"{output_dir}/audit_errors"
        ),
        lambda: _collect_row_counts(ledger),
    )
    result = LedgerAuditResult(errors_df.isEmpty(), counts, errors_df)
    write_json_record(
        audit_report(spark, result.status, counts), f"{output_dir}/audit_report.json"
    )
    if result.passed:
        inventory_df = build_folder_inventory(
            spark, ledger_dir, *map(literal_path, files.values())
        )
        write_manifest(
            evidence_manifest(result.counts, set_aside, inventory_df),
            output_dir,
            EVIDENCE_MANIFEST,
        )
    return result


def publish_ledger(ledger: Ledger, output_dir: str) -> LedgerAuditResult:
    """Write valid rows to ``<output_dir>/ledger`` and invalid rows to ``<output_dir>/quarantine``.

    The output is then audited, which also writes the manifest. Raises ``LedgerAuditError`` if that audit fails.
    """
    spark = ledger.claims.sparkSession
    flagged_ledger = Ledger(
        *map_concurrently(spark, checkpointed, flag_defects(ledger))
    )
    valid_ledger = Ledger(
        *[table.filter("defect IS NULL").drop("defect") for table in flagged_ledger]
    )
    rejected_df = union_all(
        table.filter("defect IS NOT NULL").select(
            F.lit(name).alias("table_name"),
            "defect",
            F.to_json(F.struct(*table.drop("defect").columns)).alias("row"),
        )
        for name, table in flagged_ledger.tables.items()
    )

    invalidate_manifest(spark, output_dir, EVIDENCE_MANIFEST)
    _, counts, quarantined_count = run_concurrently(
        spark,
        lambda: valid_ledger.write_files(f"{output_dir}/ledger"),
        lambda: _collect_row_counts(valid_ledger),
        lambda: replace_table(rejected_df, f"{output_dir}/quarantine").count(),
    )
    result = audit_ledger(
        spark, f"{output_dir}/ledger", counts, output_dir, set_aside=quarantined_count
    )
    if not result.passed:
        raise LedgerAuditError(
            f"the written ledger fails its audit; see {output_dir}/audit_errors"
        )
    return result


class ClaimStore:
    """Stores the latest revision of each claim, updated incrementally from batches of revisions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = LEDGER_SCHEMAS["ledger_claims"]
        self.current = BatchTable(spark, f"{path}/current", schema, keys=["claim_id"])
        self.quarantine = BatchTable(spark, f"{path}/quarantine", schema)

    def merge(self, revisions_df: DataFrame, batch_id: str | int) -> None:
        """Upsert the latest revision of each claim in the batch. Rows with a null ``claim_id`` are quarantined."""
        self.quarantine.append(revisions_df.filter("claim_id IS NULL"), batch_id)
        incoming_df = get_latest_revisions(revisions_df)
        existing_df = self.current.read(only=revisions_df.select("claim_id"))
        self.current.upsert(
            get_latest_revisions(incoming_df.unionByName(existing_df)), batch_id
        )

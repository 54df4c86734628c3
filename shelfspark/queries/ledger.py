"""Queries on the evidence ledger of research claims, sources and assumptions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfspark.execution import new_output_path
from shelfspark.operators import evidence, quality
from shelfspark.plans.ledger_jobs import publish_ledger
from shelfspark.plans.manifests import EVIDENCE_MANIFEST, read_manifest
from shelfspark.sources.ledger import Ledger
from shelfspark.sources.tables import read_table


def _read_ledger_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"ledger_{name}") for name in names]


def evidence_manifest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish valid ledger rows, quarantine invalid ones, and return the manifest's row counts."""
    output_dir = output_dir or new_output_path(spark, "evidence")
    publish_ledger(Ledger.from_parquet(spark, data_dir), output_dir)
    count_exprs = [f"counts.ledger_{name} AS {name}" for name in Ledger._fields]
    manifest_df = read_manifest(spark, output_dir, EVIDENCE_MANIFEST)
    return manifest_df.selectExpr(
        "manifest_version", "status", *count_exprs, "set_aside"
    )


def ledger_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and duplicate primary keys that fail the audit."""
    return quality.find_key_violations(
        {name: read_table(spark, data_dir, name) for name in evidence.KEYED_TABLES}
    )


def ledger_count_check(
    spark: SparkSession,
    data_dir: str,
    *,
    expected: Mapping[str, int] = evidence.EXPECTED_COUNTS,
) -> DataFrame:
    """Compare each ledger table's row count with its expected count."""
    return quality.check_row_counts(
        Ledger.from_parquet(spark, data_dir).tables, expected
    )


def claim_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the claims' ID lists into a citation table and flag dangling references."""
    return evidence.claim_references(
        *_read_ledger_tables(spark, data_dir, "claims", "sources", "assumptions")
    )


def sources_without_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sources with a null or blank URL, along with the number of claims citing each."""
    return evidence.sources_without_url(
        *_read_ledger_tables(spark, data_dir, "sources", "claims")
    )


def contested_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that cite a source with an open contradiction."""
    return evidence.contested_claims(
        *_read_ledger_tables(spark, data_dir, "claims", "contradictions")
    )


def assumption_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims that depend on each assumption and report whether its data gap is still open."""
    return evidence.assumption_exposure(
        *_read_ledger_tables(spark, data_dir, "assumptions", "claims", "gaps")
    )


def source_conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into connected components of open contradictions that must be resolved together."""
    return evidence.find_conflict_clusters(
        *_read_ledger_tables(spark, data_dir, "contradictions", "sources")
    )

"""JSON manifests that record a job's inputs, outputs and checks.

A job writes its manifest last, so the manifest also serves as the output folder's success marker.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.literals import collection_literal
from shelfspark.policy import Policy
from shelfspark.sources.json_files import write_json_record, read_json
from shelfspark.sources.storage import Folder, SmallFile
from shelfspark.sources.tables import create_empty_df

RUN_MANIFEST = "run_manifest"
EVIDENCE_MANIFEST = "evidence_manifest"

_FILE_LIST_TYPE = "array<struct<path string, sha256 string, bytes bigint>>"
_MANIFEST_SCHEMAS = {
    RUN_MANIFEST: f"""
        manifest_version string, generated_at string, policy_version string, main_category string,
        benchmark_categories array<string>, scope struct<orders bigint, fact_rows bigint>,
        policy struct<sha256 string, bytes bigint>, policy_files {_FILE_LIST_TYPE}, input_patterns array<string>,
        inputs {_FILE_LIST_TYPE}, outputs map<string, bigint>,
        reconciliation map<string, struct<
            control_gmv decimal(28,2), output_gmv decimal(28,2), allowed_difference double, passed boolean>>""",
    EVIDENCE_MANIFEST: f"""
        manifest_version string, generated_at string, status string, counts map<string, bigint>,
        errors bigint, set_aside bigint, files {_FILE_LIST_TYPE}""",
}


class RunSources(NamedTuple):
    """A run's source files, with paths relative to its input folder.

    ``inputs`` holds the fingerprints of the files matching ``input_patterns``.
    """

    policy_files: Sequence[SmallFile]
    input_patterns: Sequence[str]
    inputs: DataFrame


def _record(spark: SparkSession, **fields: Column) -> DataFrame:
    columns = {"generated_at": F.lit(datetime.now(UTC).isoformat()), **fields}
    return spark.range(0, 1, 1, 1).select(
        *[value.alias(name) for name, value in columns.items()]
    )


def _to_map_column(values: dict[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))


def _to_array_column(df: DataFrame) -> Column:
    return df.agg(F.sort_array(F.collect_list(F.struct(*df.columns)))).scalar()


def compute_run_counts(fact_df: DataFrame) -> DataFrame:
    """Return a single row with the fact table's distinct order count and row count."""
    return fact_df.agg(
        F.count_distinct("order_id").alias("orders"), F.count("*").alias("fact_rows")
    )


def run_manifest(
    policy: Policy,
    fact_df: DataFrame,
    sources: RunSources,
    outputs_df: DataFrame,
    checks_df: DataFrame,
) -> DataFrame:
    """Build the manifest of a decision run from its sources, output row counts and reconciliation checks.

    The ``policy`` field fingerprints the applied rules; ``policy_files`` fingerprints the files they were loaded from.
    """
    policy_files = [
        dict(zip(["path", "sha256", "bytes"], file.fingerprint()))
        for file in sources.policy_files
    ]
    outcome = F.struct(
        "control_gmv", "output_gmv", "allowed_difference", "passed"
    ).alias("outcome")
    return _record(
        fact_df.sparkSession,
        manifest_version=F.lit("category-run-v1"),
        policy_version=F.lit(policy.policy_version),
        main_category=F.lit(policy.main_category),
        benchmark_categories=F.lit(list(policy.benchmark_categories)),
        scope=compute_run_counts(fact_df).select(F.struct("*")).scalar(),
        policy=F.struct(
            *[F.lit(value).alias(name) for name, value in policy.fingerprint().items()]
        ),
        policy_files=collection_literal(policy_files, _FILE_LIST_TYPE),
        input_patterns=collection_literal(
            list(sources.input_patterns), "array<string>"
        ),
        inputs=_to_array_column(sources.inputs),
        outputs=F.map_from_entries(
            _to_array_column(outputs_df.select("output_name", "row_count"))
        ),
        reconciliation=F.map_from_entries(
            _to_array_column(checks_df.select("check_name", outcome))
        ),
    )


def audit_report(spark: SparkSession, status: str, counts: dict[str, int]) -> DataFrame:
    """Build the report of a passed or failed ledger audit."""
    return _record(spark, status=F.lit(status), counts=_to_map_column(counts))


def evidence_manifest(
    counts: dict[str, int], quarantined_count: int, files_df: DataFrame
) -> DataFrame:
    """Build the manifest of a ledger that passed its audit, including the number of rows quarantined beforehand."""
    return _record(
        files_df.sparkSession,
        manifest_version=F.lit("research-evidence-v1"),
        status=F.lit("passed"),
        counts=_to_map_column(counts),
        errors=F.lit(0),
        set_aside=F.lit(quarantined_count),
        files=_to_array_column(files_df),
    )


def write_manifest(manifest_df: DataFrame, output_dir: str, kind: str) -> None:
    """Write a manifest to ``<output_dir>/<kind>.json``."""
    write_json_record(manifest_df, f"{output_dir}/{kind}.json")


def invalidate_manifest(spark: SparkSession, output_dir: str, kind: str) -> None:
    """Clear any existing manifest so the folder is not treated as complete while its files are overwritten."""
    if Folder(spark, output_dir).exists(f"{kind}.json"):
        write_manifest(
            create_empty_df(spark, _MANIFEST_SCHEMAS[kind]), output_dir, kind
        )


def read_manifest(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """Read a folder's manifest as a single nested row, or an empty DataFrame if no job has completed there."""
    if not Folder(spark, output_dir).exists(f"{kind}.json"):
        return create_empty_df(spark, _MANIFEST_SCHEMAS[kind])
    return read_json(spark, f"{output_dir}/{kind}.json", _MANIFEST_SCHEMAS[kind])

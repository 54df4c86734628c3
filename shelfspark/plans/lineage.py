"""Detect changes to the source files of a published run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans.manifests import RUN_MANIFEST, read_manifest
from shelfspark.sources.fingerprints import (
    FINGERPRINT_SCHEMA,
    compute_file_fingerprints,
)
from shelfspark.sources.storage import Folder, SmallFile
from shelfspark.sources.tables import create_local_df, union_all


def detect_lineage_changes(spark: SparkSession, run_dir: str, root: str) -> DataFrame:
    """Return the policy and input files under ``root`` that differ from the run manifest in ``run_dir``.

    Each file is labelled ``changed``, ``missing`` or ``added``. All files are rehashed, timestamps are ignored, and
    nothing is written. An empty result means the run can be reproduced byte for byte from these files.
    """
    manifest_df = read_manifest(spark, run_dir, RUN_MANIFEST)
    folder = Folder(spark, root)
    sources = manifest_df.select("policy_files.path", "input_patterns").first()
    if sources is None:
        raise FileNotFoundError(f"{run_dir} holds no finished run")
    policy_paths, input_patterns = sources
    policy_files = [
        SmallFile(path, folder.read_bytes(path))
        for path in policy_paths
        if folder.exists(path)
    ]
    fingerprints = {
        ("policy", "recorded"): manifest_df.select(F.inline("policy_files")),
        ("input", "recorded"): manifest_df.select(F.inline("inputs")),
        ("policy", "current"): create_local_df(
            spark, FINGERPRINT_SCHEMA, [file.fingerprint() for file in policy_files]
        ),
        ("input", "current"): compute_file_fingerprints(spark, root, *input_patterns),
    }
    labelled_dfs = [
        files_df.select(
            "path",
            F.lit(role).alias("file_role"),
            F.struct("sha256", "bytes").alias(snapshot),
        )
        for (role, snapshot), files_df in fingerprints.items()
    ]
    return (
        union_all(labelled_dfs, fill_missing=True)
        .groupBy("path")
        .agg(
            *[F.max(name).alias(name) for name in ["file_role", "recorded", "current"]]
        )
        .filter("recorded IS DISTINCT FROM current")
        .selectExpr(
            "path",
            "file_role",
            "if(recorded IS NULL, 'added', if(current IS NULL, 'missing', 'changed')) AS change_kind",
            "recorded.sha256 AS recorded_sha256",
            "current.sha256 AS current_sha256",
            "current.bytes - recorded.bytes AS size_change",
        )
    )

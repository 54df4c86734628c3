"""Compute file sizes and SHA-256 fingerprints. Spark lists the files, and the executors read them."""

import hashlib
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.arrow_storage import resolve_arrow_location
from shelfspark.sources.storage import Folder, is_hidden, literal_path
from shelfspark.sources.tables import create_empty_df, create_local_df, union_all

FINGERPRINT_SCHEMA = "path string, sha256 string, bytes bigint"
EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Spark's binaryFile reader loads each file fully into memory. Larger files are streamed instead.
MAX_WHOLE_FILE_BYTES = 64 << 20
CHUNK_BYTES = 8 << 20
MAX_HASHING_TASKS = 10_000


def _read_binary_files(
    spark: SparkSession, folder: Folder, patterns: Sequence[str]
) -> DataFrame:
    glob_paths = [
        f"{literal_path(folder.path)}/{pattern}"
        for pattern in patterns
        if folder.matches(pattern)
    ]
    if not glob_paths:
        return create_empty_df(spark, "path string, length bigint, content binary")
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": False,
        "ignoreMissingFiles": False,
    }
    return spark.read.load(glob_paths, "binaryFile", **options)


def _add_empty_files(
    stats_df: DataFrame, files_df: DataFrame, folder: Folder
) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists as inputs but returns no rows for."""
    default_rows = [
        (folder.relative(unquote(uri)), EMPTY_SHA256, 0)
        for uri in files_df.inputFiles()
    ]
    combined_df = stats_df.unionByName(
        create_local_df(files_df.sparkSession, FINGERPRINT_SCHEMA, default_rows),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("path").agg(
        F.max_by("sha256", "bytes").alias("sha256"), F.max("bytes").alias("bytes")
    )


def _relative_path(folder: Folder) -> Column:
    return F.substr("path", F.lit(len(folder.path) + 2)).alias("path")


def list_file_sizes(spark: SparkSession, root: str, *patterns: str) -> DataFrame:
    """Return ``path, bytes`` for the files that ``compute_file_fingerprints`` would hash, without opening them."""
    folder = Folder(spark, root)
    files_df = _read_binary_files(spark, folder, patterns)
    sizes_df = files_df.select(_relative_path(folder), F.col("length").alias("bytes"))
    return _add_empty_files(sizes_df, files_df, folder).drop("sha256")


def compute_file_fingerprints(
    spark: SparkSession,
    root: str,
    *patterns: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return ``path, sha256, bytes`` for each file that matches a glob pattern or is under a matching directory.

    Patterns and paths are relative to ``root``. Names that start with ``_`` or ``.`` are skipped.
    """
    folder = Folder(spark, root)
    files_df = _read_binary_files(spark, folder, patterns)
    hashes_df = files_df.filter(F.col("length") <= whole_file_bytes).select(
        _relative_path(folder),
        F.sha2("content", 256).alias("sha256"),
        F.col("length").alias("bytes"),
    )
    large_files_df = files_df.filter(F.col("length") > whole_file_bytes).select(
        _relative_path(folder)
    )
    if large_file_count := large_files_df.count():
        hashes_df = hashes_df.unionByName(
            _hash_files_in_chunks(folder, large_files_df, large_file_count)
        )
    return _add_empty_files(hashes_df, files_df, folder)


def build_folder_inventory(spark: SparkSession, root: str, *patterns: str) -> DataFrame:
    """Fingerprint the files matching ``patterns`` and every top-level file in ``root``, including hidden ones."""
    folder = Folder(spark, root)
    root_files = folder.own_files()
    dfs = [
        compute_file_fingerprints(
            spark,
            root,
            *patterns,
            *[literal_path(name) for name, _ in root_files if not is_hidden(name)],
        )
    ]
    hidden_files = [file for file in root_files if is_hidden(file.path)]
    dfs.append(
        create_local_df(
            spark,
            FINGERPRINT_SCHEMA,
            [(name, EMPTY_SHA256, 0) for name, size in hidden_files if not size],
        )
    )
    if non_empty_paths := [(name,) for name, size in hidden_files if size]:
        dfs.append(
            _hash_files_in_chunks(
                folder,
                create_local_df(spark, "path string", non_empty_paths),
                len(non_empty_paths),
            )
        )
    return union_all(dfs)


def _hash_files_in_chunks(
    folder: Folder, paths_df: DataFrame, file_count: int
) -> DataFrame:
    create_filesystem, directory = resolve_arrow_location(folder.path, folder.settings)

    # Nested functions are pickled by value, so the executors don't need this package installed.
    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = create_filesystem()
        for batch in batches:
            for path in batch.column("path").to_pylist():
                digest, size = hashlib.sha256(), 0
                with filesystem.open_input_stream(
                    f"{directory.rstrip('/')}/{path}", compression=None
                ) as stream:
                    while chunk := stream.read(CHUNK_BYTES):
                        digest.update(chunk)
                        size += len(chunk)
                yield pa.record_batch(
                    {"path": [path], "sha256": [digest.hexdigest()], "bytes": [size]}
                )

    return paths_df.repartitionByRange(
        min(file_count, MAX_HASHING_TASKS), "path"
    ).mapInArrow(hash_files, FINGERPRINT_SCHEMA)

"""Raw data ingestion: load CSV files into typed landing tables and validate order items before analysis."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched, islice
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import map_concurrently, stored
from shelfspark.operators.integrity import validate_items
from shelfspark.operators.ordering import replicate_rows
from shelfspark.sources.batch_table import BatchTable
from shelfspark.sources.csv_files import read_csv
from shelfspark.sources.csv_records import read_lines
from shelfspark.sources.fingerprints import list_file_sizes
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import MARKETPLACE_SCHEMAS
from shelfspark.sources.storage import Folder, literal_path
from shelfspark.sources.tables import (
    create_empty_df,
    create_local_df,
    get_table_path,
    union_all,
    write_table,
)

FILES_PER_BATCH = 10_000
_MAX_REPORTED_REJECTIONS = 20
_RECEIPT_SCHEMA = "path string, landed bigint"


class IncompleteFileError(RuntimeError):
    """Raised when files were not ingested because they are missing or have an unexpected size."""


def get_landing_table(spark: SparkSession, data_dir: str, name: str) -> BatchTable:
    """Return the named append-only table that ``land_files`` writes to."""
    return BatchTable(
        spark,
        get_table_path(data_dir, name),
        MARKETPLACE_SCHEMAS[name],
        append_only=True,
    )


def _get_receipt_path(table: BatchTable, batch_id: str | int) -> str:
    return f"{table.path}/_receipts/{batch_id}"


def _read_landed_files(table: BatchTable) -> DataFrame:
    """Return the path and size of each ingested file, ignoring receipts of uncommitted batches."""
    receipt_paths = [
        literal_path(_get_receipt_path(table, batch_id))
        for batch_id in table.batch_names()
    ]
    if not receipt_paths:
        return create_empty_df(table.spark, _RECEIPT_SCHEMA)
    return table.spark.read.schema(_RECEIPT_SCHEMA).parquet(*receipt_paths)


def land_files(
    spark: SparkSession,
    drop_dir: str,
    expected_sizes: Mapping[str, int],
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> list[str]:
    """Ingest each CSV file in ``<drop_dir>/<table>/`` exactly once and return the newly ingested paths.

    ``expected_sizes`` maps each file's relative path to its size in bytes. A file is rejected if it has no
    expected size, has a different size (e.g. a partial transfer), or has changed size since ingestion. Valid
    files are ingested first, then ``IncompleteFileError`` is raised for any rejected or missing files.

    Each batch's file list is committed together with its rows, so the job is safe to interrupt.
    ``max_batches`` limits the number of batches per table; the next run resumes with the remaining files.
    """
    drop_folder = Folder(spark, drop_dir)
    tables = {
        name: get_landing_table(spark, data_dir, name) for name in MARKETPLACE_SCHEMAS
    }
    size_dfs = [
        list_file_sizes(spark, drop_dir, *[f"{name}/*.csv" for name in tables]),
        create_local_df(spark, "path string, expected bigint", expected_sizes.items()),
        *map(_read_landed_files, tables.values()),
    ]
    size_aggs = [F.max(name).alias(name) for name in ["bytes", "expected", "landed"]]
    files_df = stored(
        union_all(size_dfs, fill_missing=True).groupBy("path").agg(*size_aggs)
    )

    def land_table(name: str) -> list[str]:
        table, landed_paths = tables[name], []
        pending_df = files_df.filter("landed IS NULL AND bytes = expected").filter(
            F.col("path").startswith(f"{name}/")
        )
        for batch in islice(
            _batch_files_by_header(
                drop_folder, pending_df, table.columns, files_per_batch
            ),
            max_batches,
        ):
            batch_id = len(table.batch_names()) + 1
            write_table(
                create_local_df(spark, _RECEIPT_SCHEMA, batch.items()).coalesce(1),
                _get_receipt_path(table, batch_id),
            )
            table.append(
                read_csv(
                    spark,
                    _resolve_file_paths(drop_folder, batch),
                    MARKETPLACE_SCHEMAS[name],
                ),
                batch_id,
            )
            landed_paths += batch
        return landed_paths

    results = map_concurrently(spark, land_table, tables)
    rejected_df = files_df.filter(
        "if(bytes IS NULL, landed IS NULL, bytes IS DISTINCT FROM coalesce(landed, expected))"
    )
    if sample_paths := [
        row.path for row in rejected_df.orderBy("path").take(_MAX_REPORTED_REJECTIONS)
    ]:
        raise IncompleteFileError(
            f"{rejected_df.count()} files are absent or not of the expected size: {', '.join(sample_paths)}"
        )
    return [path for paths in results for path in paths]


def _resolve_file_paths(
    drop_folder: Folder, file_sizes: Mapping[str, int]
) -> list[str]:
    return [literal_path(f"{drop_folder.path}/{path}") for path in file_sizes]


def _batch_files_by_header(
    drop_folder: Folder, files_df: DataFrame, columns: list[str], batch_size: int
) -> Iterator[dict[str, int]]:
    """Yield ``{path: size}`` batches of files that share the same CSV header.

    Files can only be read together if their headers match, and export headers drift over time. The header is
    detected on the executors as the first line containing every column name. Files without a header are
    batched separately, and that batch fails to load unless they are empty.
    """
    has_all_columns = reduce(and_, [F.col("value").contains(name) for name in columns])
    for chunk in batched(
        files_df.select("path", "bytes").orderBy("path").toLocalIterator(), batch_size
    ):
        file_sizes = dict(chunk)
        candidates_df = read_lines(
            files_df.sparkSession, _resolve_file_paths(drop_folder, file_sizes)
        ).filter(has_all_columns)
        indexed_df = candidates_df.select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("line"),
        )
        header_rows = (
            indexed_df.groupBy("file_path").agg(F.min_by("value", "line")).collect()
        )
        headers = {
            drop_folder.relative(unquote(uri)): header.removesuffix("\r")
            for uri, header in header_rows
        }
        batches = defaultdict(dict)
        for path, size in file_sizes.items():
            batches[headers.get(path)][path] = size
        yield from batches.values()


def quarantine_items(market: Marketplace, output_dir: str) -> DataFrame:
    """Split order items into ``accepted`` and ``quarantined`` tables and return the items that failed validation.

    The row counts of the two tables add up to the input row count.
    """
    columns = market.items.columns
    validated_df = stored(validate_items(market.items, market.orders, market.products))
    outputs = {
        "accepted": validated_df.filter("quarantined < copies").select(columns),
        "quarantined": replicate_rows(validated_df, "quarantined", "copy").select(
            *columns, "reasons"
        ),
    }
    map_concurrently(
        market.spark,
        lambda name: write_table(outputs[name], f"{output_dir}/{name}"),
        outputs,
    )
    return validated_df.filter("quarantined > 0")

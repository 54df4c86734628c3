"""Read and write JSON documents: arrays of records, and single nested records such as manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import new_scratch_path
from shelfspark.sources.storage import Folder

ARRAY_FILE = "part-00000.json"

_PRETTY_PRINT_OPTIONS = {"pretty": "true"}


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that each contain one object or one array of objects. Missing fields are read as null."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def to_json_array_fragments(df: DataFrame) -> DataFrame:
    """Serialize rows into a ``value`` column of fragments that concatenate into one pretty-printed JSON array.

    Null fields are omitted. Records are serialized and sorted in parallel, and the fragments are ordered
    within and across partitions.
    """
    records_df = df.select(
        F.to_json(F.struct("*"), _PRETTY_PRINT_OPTIONS).alias("record")
    )
    sentinel_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "CAST(NULL AS STRING) AS record"
    )
    sort_order = F.asc_nulls_last("record")
    sorted_df = (
        records_df.union(sentinel_df)
        .repartitionByRange(sort_order)
        .sortWithinPartitions(sort_order)
    )
    return sorted_df.withColumn(
        "first", F.monotonically_increasing_id() == 0
    ).selectExpr(
        "concat(CASE WHEN first THEN '[' WHEN record IS NULL THEN '' ELSE ',' END, coalesce(record, ']')) AS value"
    )


def json_array_sink(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as one JSON array to ``ARRAY_FILE`` in a directory with no other data files.

    Tasks write the sorted fragments in parallel, and the part files are then concatenated byte for byte.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    staging_path = new_scratch_path(spark, "array")
    if any(file.path != ARRAY_FILE for file in folder.files()):
        raise FileExistsError(
            f"{folder.path} holds other files, which would be read along with the array"
        )
    to_json_array_fragments(df).write.option("maxRecordsPerFile", 0).text(
        staging_path, compression="none"
    )
    folder.concatenate(ARRAY_FILE, Folder(spark, staging_path))


def write_json_record(record_df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as a pretty-printed JSON object."""
    json_df = record_df.select(
        F.to_json(F.struct("*"), {**_PRETTY_PRINT_OPTIONS, "ignoreNullFields": "false"})
    )
    json_df.coalesce(1).write.mode("overwrite").text(path)

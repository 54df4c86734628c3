"""Helpers for building DataFrames and for reading and writing plain Parquet tables with explicit schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.storage import literal_path


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path in a data directory. The path may be a single file or a directory of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables from a data directory."""
    # Landed tables are partitioned by ingestion batch, so drop that partition column.
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(get_table_path(folder, name))
        .drop("batch")
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table with ``df``, including all existing partitions."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table using ``write_table`` and read it back for downstream use."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows in driver memory, such as a file listing."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def build_parameter_grid(spark: SparkSession, **parameters: Sequence) -> DataFrame:
    """Return the Cartesian product of a few parameters' values, for results that must include every combination."""
    grid_df = spark.range(0, 1, 1, 1)
    for name, values in parameters.items():
        grid_df = grid_df.withColumn(
            name, F.explode(F.lit(list(dict.fromkeys(values))))
        )
    return grid_df.select(*parameters)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)

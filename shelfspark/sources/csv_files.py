"""Read and write spreadsheet-style CSV: UTF-8, a header row, fields quoted as needed and embedded quotes doubled."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfspark.sources.csv_records import (
    BYTE_ORDER_MARK,
    has_only_single_line_records,
    read_lines,
    assemble_large_file_records,
    read_small_file_records,
)
from shelfspark.sources.tables import create_empty_df

# Files above this size are split across multiple tasks. Splitting does not affect the result.
SPLIT_BYTES = 32 << 20

_CSV_OPTIONS = {"header": True, "escape": '"'}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the columns of ``schema`` by name from CSV files, with or without a byte-order mark.

    Files may have extra columns, in any order, but must all have the same header. Each record may end in
    LF or CRLF, and line breaks in quoted values are preserved. Empty strings become null. The read fails on a
    missing column, a header mismatch, an unclosed quote or a value that cannot be parsed as its declared type.
    """
    first_line = read_lines(spark, path).first()
    if first_line is None:
        return create_empty_df(spark, schema)
    expected = StructType.fromDDL(schema)
    header = next(csv.reader([first_line.value]))
    if missing_columns := [name for name in expected.names if name not in header]:
        raise ValueError(f"{path} has no column named {', '.join(missing_columns)}")

    # Spark applies a CSV schema by position, so reorder the fields to match the header.
    fields = [
        expected[name] if name in expected.names else StructField(name, StringType())
        for name in header
    ]
    return read_csv_strict(spark, path, StructType(fields), split_bytes).select(
        expected.names
    )


def read_csv_strict(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read CSV files like ``read_csv``, but require the header to list exactly the columns of ``schema``, in order."""
    lines_df = read_lines(spark, path)
    if lines_df.filter(F.col("_metadata.file_size") > split_bytes).isEmpty():
        return _parse_records(read_small_file_records(spark, path), schema)
    if has_only_single_line_records(lines_df):
        return spark.read.csv(
            path, schema, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
        )
    return _parse_records(assemble_large_file_records(lines_df), schema)


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    record = F.col("record")
    stripped_record = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    header_pattern = re.escape(",".join(schema.names).replace('"', ""))
    header_mismatch = ~F.replace(record, F.lit('"')).rlike(rf"(?i)^{header_pattern}\z")
    has_unclosed_quote = record.contains("\n") & ~record.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )

    def raise_parse_error(message: str) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"{message}: "), F.left(record, F.lit(200)))
        )

    is_data_row = (
        F.when(
            F.col("is_header"),
            F.when(
                header_mismatch, raise_parse_error("a CSV file has another header")
            ).otherwise(False),
        )
        .when(has_unclosed_quote, raise_parse_error("a CSV record has a stray quote"))
        .otherwise(F.trim(record) != "")
    )
    parsed_row = F.from_csv(record, schema.toDDL(), {"escape": '"', "mode": "FAILFAST"})
    return (
        records_df.withColumn("record", stripped_record)
        .filter(is_data_row)
        .select(F.inline(F.array(parsed_row)))
    )


def csv_sink(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    *,
    byte_order_mark: bool = True,
    mode: str = "overwrite",
) -> None:
    """Write a directory of CSV files. Rows are sorted by ``order`` when the files are read in filename order.

    The byte-order mark lets spreadsheet applications detect UTF-8. Spark has no option to write one, so it is
    prepended to the first column name.
    """
    output_df = df.orderBy(*order) if order else df
    if byte_order_mark:
        output_df = output_df.withColumnRenamed(
            df.columns[0], BYTE_ORDER_MARK + df.columns[0]
        )
    output_df.write.mode(mode).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)

"""Split CSV files into records. A record ends at an unquoted line feed, so it may span multiple lines.

Small files are parsed whole by a single task. Large files are read as byte-range splits in parallel, using the
preceding quote count to determine whether a split starts inside a quoted value. Both paths apply the same
quoting rule and produce the same records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup, stored

BYTE_ORDER_MARK = "\ufeff"

# An opening, closing or escaped quote is adjacent to a comma, another quote or a line boundary.
# Any other quote, as in 5" nail, is literal text.
_QUOTE_PATTERN = r'(?:"(?<![^,"\n]")|"(?![^,"\r\n]))'
_RECORD_PATTERN = (
    rf'(?:[^"\n]++|{_QUOTE_PATTERN}(?:[^"]++|(?!{_QUOTE_PATTERN})")*+"?|")++'
)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines into a ``value`` column, dropping the byte-order mark but preserving carriage returns."""
    return spark.read.text(path, lineSep="\n")


def _quote_parity() -> Column:
    return F.when(
        F.col("value").contains('"'), F.regexp_count("value", F.lit(_QUOTE_PATTERN)) % 2
    ).otherwise(0)


def has_only_single_line_records(lines_df: DataFrame) -> bool:
    """Return True if no field contains a line feed or carriage return. The scan stops at the first one found."""
    has_embedded_cr = F.col("value").contains("\r") & (
        F.instr("value", "\r") < F.length("value")
    )
    return lines_df.filter((_quote_parity() == 1) | has_embedded_cr).isEmpty()


def read_small_file_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return ``record, is_header`` rows for files that fit in a single task's memory."""
    content = F.regexp_replace("value", f"^{BYTE_ORDER_MARK}", "")
    records = F.posexplode(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0))
    return (
        spark.read.text(path, wholetext=True)
        .select(records)
        .selectExpr("col AS record", "pos = 0 AS is_header")
    )


def assemble_large_file_records(lines_df: DataFrame) -> DataFrame:
    """Return ``record, is_header`` rows for files of any size. A task holds at most one split or one record."""
    # Materialize to fix the split boundaries, which could otherwise differ between scans.
    numbered_df = stored(
        lines_df.select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            _quote_parity().alias("unpaired"),
            "value",
        )
    )
    prior_blocks_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_offsets_df = (
        numbered_df.groupBy("file", "block")
        .agg(F.sum("unpaired").alias("unpaired"))
        .select(
            "file",
            "block",
            F.zeroifnull(F.sum("unpaired").over(prior_blocks_window)).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy("file", "block")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quote_counts_df = join_skewed_lookup(
        numbered_df, quote_offsets_df, ["file", "block"]
    ).select(
        "file",
        F.struct("block", "line", "value").alias("piece"),
        "unpaired",
        (F.col("carried") + F.sum("unpaired").over(running_window)).alias("quotes"),
        ((F.col("block") == 0) & (F.count("*").over(running_window) == 1)).alias(
            "is_header"
        ),
    )
    is_single_line = F.expr("unpaired = 0 AND quotes % 2 = 0")
    # The n-th multiline record in a file spans unpaired quotes 2n - 1 through 2n.
    multiline_df = (
        quote_counts_df.filter(~is_single_line)
        .groupBy("file", F.expr("(quotes + 1) DIV 2"))
        .agg(
            F.array_join(F.sort_array(F.collect_list("piece"))["value"], "\n").alias(
                "record"
            ),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    single_line_df = quote_counts_df.filter(is_single_line).selectExpr(
        "piece.value AS record", "is_header"
    )
    return single_line_df.unionByName(multiline_df.select(single_line_df.columns))

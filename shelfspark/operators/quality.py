"""Generic data-quality checks, parameterised by table and column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup
from shelfspark.functions.text import empty_to_null, parse_id_list, is_blank
from shelfspark.sources.tables import build_parameter_grid, union_all


def explode_refs(
    df: DataFrame, key: str, id_list_col: str, output_col: str = "ref_id"
) -> DataFrame:
    """Explode the ``;``-separated ids in ``id_list_col`` into one row of ``key`` and ``output_col`` per id."""
    return df.select(key, F.explode(parse_id_list(id_list_col)).alias(output_col))


def flag_known_refs(
    df: DataFrame, ref_col: str, parent: DataFrame, key: str, flag_col: str = "is_known"
) -> DataFrame:
    """Add ``flag_col``: whether ``ref_col`` matches a ``key`` in ``parent``. Duplicate parent keys don't fan out."""
    parent_keys = (
        parent.select(F.col(key).alias(ref_col))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return join_skewed_lookup(df, parent_keys, ref_col, "left").select(
        *df.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, key_value, row_count`` for missing and duplicate keys in each table's first column."""
    keys = union_all(
        table.select(
            F.lit(name).alias("table_name"),
            empty_to_null(table.columns[0]).alias("key_value"),
        )
        for name, table in tables.items()
    )
    counts = keys.groupBy("table_name", "key_value").agg(
        F.count("*").alias("row_count")
    )
    return counts.filter("key_value IS NULL OR row_count > 1")


def find_dangling_refs(
    df: DataFrame, id_list_col: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the rows that reference ids missing from ``parent``, with those ids sorted in ``unknown_ids``.

    Rows don't need a primary key: results are grouped and joined on a hash of the id list. This also bounds
    each collected set by the number of ids in a single row.
    """
    hashed = df.withColumn("_list", F.sha2(id_list_col, 256))
    refs = flag_known_refs(
        explode_refs(hashed, "_list", id_list_col), "ref_id", parent, key
    )
    unknown_ids = F.sort_array(F.collect_set("ref_id")).alias("unknown_ids")
    dangling_refs = refs.filter("NOT is_known").groupBy("_list").agg(unknown_ids)
    return join_skewed_lookup(hashed, dangling_refs, "_list").select(
        *df.columns, "unknown_ids"
    )


def find_blank_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the rows where ``col_name`` is null, empty or only whitespace."""
    return df.filter(is_blank(col_name))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, actual_rows`` for each table, including empty tables."""
    names = build_parameter_grid(
        next(iter(tables.values())).sparkSession, table_name=list(tables)
    )
    rows = [
        table.select(F.lit(name).alias("table_name"), F.lit(1).alias("row"))
        for name, table in tables.items()
    ]
    return (
        union_all([names, *rows], fill_missing=True)
        .groupBy("table_name")
        .agg(F.count("row").alias("actual_rows"))
    )


def check_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Compare each table's row count with its expected count. Tables without an expected count pass."""
    expected_rows = F.coalesce(
        *[
            F.when(F.col("table_name") == name, expected.get(name)).cast("long")
            for name in tables
        ]
    )
    counts = count_table_rows(tables).select(
        "table_name", expected_rows.alias("expected_rows"), "actual_rows"
    )
    return counts.withColumn(
        "passed", F.expr("expected_rows IS NULL OR expected_rows = actual_rows")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, distinct values in its first column and nulls across all columns."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.columns[0]).alias("distinct_keys"),
            sum(F.count_if(F.isnull(column)) for column in table.columns).alias(
                "null_cells"
            ),
        )
        for name, table in tables.items()
    )

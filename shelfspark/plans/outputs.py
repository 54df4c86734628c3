"""Schemas, sort orders and CSV I/O for the six published decision tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from shelfspark.execution import map_concurrently
from shelfspark.functions.bands import band_rank
from shelfspark.functions.numbers import cast_to_double, total
from shelfspark.operators.reporting import score_sort_order
from shelfspark.operators.structure import MATRIX_SCHEMA
from shelfspark.policy import PriceBands
from shelfspark.sources.csv_files import read_csv_strict, csv_sink
from shelfspark.sources.tables import conform_to_schema, build_parameter_grid, union_all

_SCORECARD = """
    product_id string, seller_id string, price_band string, items bigint, gmv decimal(28,2),
    avg_price double, avg_review double, freight_ratio double, months_active bigint, velocity double,
    score double"""

OUTPUT_SCHEMAS = {
    "price_band_matrix": MATRIX_SCHEMA,
    "sku_scorecard": _SCORECARD,
    "delist_list": f"{_SCORECARD}, reason string",
    "seller_shortlist": """
        seller_id string, skus bigint, gmv decimal(28,2), avg_review double, band string, action string""",
    "pricing_scenarios": """
        price_band string, price_move string, elasticity double, base_gmv decimal(28,2),
        base_gp decimal(28,2), gmv_chg_pct double, gp_chg_pct double, verdict string""",
    "promo_review": """
        price_band string, items bigint, gmv decimal(28,2), orders bigint, items_wk double, gmv_wk double,
        orders_wk double, assumed_margin_rate double, gmv_lift_pct double, incr_gmv decimal(28,2),
        incr_gp decimal(28,2), promo_roi_total double""",
}

# These tables grow with the SKU count. The rest are bounded by the policy's bands or seller limit and fit in one file.
SKU_TABLES = ("sku_scorecard", "delist_list")


def _get_sort_order(name: str, bands: PriceBands) -> list[Column | str]:
    match name:
        case "sku_scorecard" | "delist_list":
            return score_sort_order(bands)
        case "seller_shortlist":
            return [F.desc("gmv"), "seller_id"]
        case "price_band_matrix":
            return ["cat", band_rank("price_band", bands)]
        case "pricing_scenarios":
            price_move_pct = F.expr("CAST(replace(price_move, '%') AS DOUBLE)")
            return [
                band_rank("price_band", bands),
                price_move_pct,
                F.desc("elasticity"),
            ]
        case _:
            return [band_rank("price_band", bands)]


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str, bands: PriceBands
) -> None:
    """Overwrite ``<output_dir>/<name>`` with each decision table as sorted, spreadsheet-friendly CSV."""

    def write_output(name: str) -> None:
        df = conform_to_schema(tables[name], OUTPUT_SCHEMAS[name])
        csv_sink(
            df if name in SKU_TABLES else df.coalesce(1),
            f"{output_dir}/{name}",
            _get_sort_order(name, bands),
        )

    map_concurrently(next(iter(tables.values())).sparkSession, write_output, tables)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a decision table written by ``publish_tables``."""
    return read_csv_strict(
        spark, f"{output_dir}/{name}", StructType.fromDDL(OUTPUT_SCHEMAS[name])
    )


def summarize_published(
    spark: SparkSession,
    output_dir: str,
    names: Collection[str] = tuple(OUTPUT_SCHEMAS),
    category: str | None = None,
) -> DataFrame:
    """Compute ``output_name, row_count, gmv`` from each table's published files, optionally for one category."""

    def read_counts_and_gmv(name: str) -> DataFrame:
        df = read_published(spark, output_dir, name).withColumn("count", F.lit(1))
        if category is not None and "cat" in df.columns:
            df = df.filter(F.col("cat") == category)
        if name == "pricing_scenarios":
            df = df.groupBy("price_band", F.col("base_gmv").alias("gmv")).count()
        return df.select(F.lit(name).alias("output_name"), "count", "gmv")

    dfs = [
        build_parameter_grid(spark, output_name=list(names)),
        *map_concurrently(spark, read_counts_and_gmv, names),
    ]
    row_count = F.zeroifnull(F.sum("count")).alias("row_count")
    return (
        union_all(dfs, fill_missing=True)
        .groupBy("output_name")
        .agg(row_count, total("gmv").alias("gmv"))
    )


def to_output_schema(table: DataFrame, name: str) -> DataFrame:
    """Conform a decision table to its output schema and cast decimal columns to double."""
    df = conform_to_schema(table, OUTPUT_SCHEMAS[name])
    return cast_to_double(
        df,
        *[field.name for field in df.schema if isinstance(field.dataType, DecimalType)],
    )

"""Schemas and a reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))

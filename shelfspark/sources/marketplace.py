"""Access to the raw marketplace tables, independent of storage format."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import map_concurrently, key_filter
from shelfspark.functions.dates import start_of_day
from shelfspark.sources.csv_files import read_csv
from shelfspark.sources.schemas import FACT_INPUT_SCHEMAS, MARKETPLACE_SCHEMAS
from shelfspark.sources.storage import Folder, literal_path
from shelfspark.sources.tables import create_empty_df, read_table


class Marketplace:
    """The six raw tables. Each is loaded lazily, so a job requires only the tables it reads."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Marketplace:
        """Load the tables from ``<folder>/<table>.parquet``."""
        return cls(spark, lambda name: read_table(spark, folder, name))

    @classmethod
    def from_exports(
        cls, spark: SparkSession, folder: str, files: Mapping[str, str]
    ) -> Marketplace:
        """Load the columns required by the fact table from the exports found by ``locate_exports``."""

        def read_export(name: str) -> DataFrame:
            path = literal_path(f"{folder}/{files[name]}")
            if path.endswith(".parquet"):
                return spark.read.schema(FACT_INPUT_SCHEMAS[name]).parquet(path)
            return read_csv(spark, path, FACT_INPUT_SCHEMAS[name])

        return cls(
            spark,
            dict(zip(files, map_concurrently(spark, read_export, files))).__getitem__,
        )

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def orders(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def customers(self) -> DataFrame:
        return self.table("order_customers")

    def replacing(self, **overrides: DataFrame) -> Marketplace:
        """Return a copy with the given tables overridden by name."""
        return Marketplace(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    def without_reviews(self) -> Marketplace:
        """Return a copy with an empty reviews table, so Spark prunes its scan and join from the plan."""
        return self.replacing(
            order_reviews=create_empty_df(
                self.spark, MARKETPLACE_SCHEMAS["order_reviews"]
            )
        )

    def around(self, items_df: DataFrame) -> Marketplace:
        """Return a copy restricted to the given order items and their related orders, reviews and products."""
        filter_by_order, filter_by_product = map_concurrently(
            self.spark, key_filter, map(items_df.select, ["order_id", "product_id"])
        )
        return self.replacing(
            order_items=items_df,
            order_headers=filter_by_order(self.orders),
            order_reviews=filter_by_order(self.reviews),
            products=filter_by_product(self.products),
        )

    def as_of(self, cutoff_date: date) -> Marketplace:
        """Return a copy with only the orders purchased and reviews answered before ``cutoff_date``.

        Order statuses are not rolled back to that date.
        """
        return self.replacing(
            order_headers=self.orders.filter(
                F.col("order_purchase_timestamp") < start_of_day(cutoff_date)
            ),
            order_reviews=self.reviews.filter(
                F.col("review_answer_timestamp") < start_of_day(cutoff_date)
            ),
        )


def locate_exports(
    spark: SparkSession, folder: str, path_overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Find the five fact table inputs in ``folder`` and return their relative paths, keyed by table name.

    Each table resolves to ``<table>.csv``, a ``<table>`` directory of CSV files or ``<table>.parquet``, unless
    ``path_overrides`` specifies another path.
    """
    root, export_paths = Folder(spark, folder), {}
    for table in FACT_INPUT_SCHEMAS:
        candidates = (
            [path_overrides[table]]
            if path_overrides and table in path_overrides
            else [f"{table}.csv", table, f"{table}.parquet"]
        )
        export_paths[table] = next(filter(root.exists, candidates), None)
        if export_paths[table] is None:
            raise FileNotFoundError(f"{folder} has no {' or '.join(candidates)}")
    return export_paths

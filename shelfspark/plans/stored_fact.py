"""The materialised fact table, partitioned by category and purchase month for reuse in downstream analyses."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import month_start, in_any_period
from shelfspark.operators.fact import FACT_SCHEMA, price_bands
from shelfspark.policy import Period, PolicyError, PriceBands
from shelfspark.sources.storage import Folder, literal_path
from shelfspark.sources.tables import conform_to_schema, write_table

# Lists the categories the table was built for. It is written last, so it also serves as the success marker.
_SCOPE_FILE = "_categories.json"


class StoredFact:
    """A partitioned Parquet fact table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._folder = Folder(spark, path)

    @classmethod
    def inside(cls, spark: SparkSession, base_dir: str) -> "StoredFact":
        """Return the table at its default location under a data or output folder."""
        return cls(spark, f"{base_dir}/fact_items")

    def exists(self) -> bool:
        """Return whether the table has been completely written."""
        return self._folder.exists(_SCOPE_FILE)

    def replace(self, fact: DataFrame, categories: Sequence[str] | None) -> None:
        """Overwrite the table with ``fact`` and record the categories it covers (``None`` for all)."""
        output_df = conform_to_schema(fact, FACT_SCHEMA).withColumn(
            "sale_month", month_start("ts")
        )
        # Rebalance so that small partitions are written as one file and large ones are split across several.
        write_table(
            output_df.hint("rebalance", "cat", "sale_month"),
            self.path,
            partition_by=["cat", "sale_month"],
        )
        self._folder.create_text(_SCOPE_FILE, json.dumps(categories))

    def read(
        self,
        bands: PriceBands,
        categories: Sequence[str] | None = None,
        periods: Sequence[Period] = (),
    ) -> DataFrame:
        """Read sales, optionally filtered by category and period using partition pruning.

        Price bands are recomputed on read, so any policy can be applied. Requesting a category the table wasn't
        built for raises ``PolicyError``, since it would otherwise look like a category with no sales.
        """
        if not self.exists():
            raise FileNotFoundError(f"{self.path} holds no complete fact table")
        stored_categories = json.loads(self._folder.read_text(_SCOPE_FILE))
        if stored_categories is not None and (
            categories is None or not set(categories) <= set(stored_categories)
        ):
            raise PolicyError(
                f"{self.path} holds only the sales of {', '.join(stored_categories)}"
            )

        df = self.spark.read.schema(f"{FACT_SCHEMA}, sale_month date").parquet(
            literal_path(self.path)
        )
        # Spark reads an empty-string partition value back as null.
        df = df.withColumn("cat", F.coalesce("cat", F.lit("")))
        if categories is not None:
            df = df.filter(F.col("cat").isin(*categories))
        if periods:
            month_filters = [
                F.col("sale_month").between(start.replace(day=1), end)
                for start, end in periods
            ]
            df = df.filter(reduce(or_, month_filters) & in_any_period("ts", periods))
        return conform_to_schema(price_bands(df, bands), FACT_SCHEMA)

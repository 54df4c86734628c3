"""Read and write the evidence ledger: research claims and their supporting sources and assumptions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfspark.execution import map_concurrently
from shelfspark.sources.csv_files import read_csv, csv_sink
from shelfspark.sources.json_files import json_array_sink, read_json
from shelfspark.sources.schemas import LEDGER_SCHEMAS
from shelfspark.sources.storage import literal_path
from shelfspark.sources.tables import read_table

# File layout of the analyst-maintained ledger: four CSV tables and a JSON array.
LEDGER_FILES = {
    "ledger_sources": "ledger_sources.csv",
    "ledger_claims": "ledger_claims.csv",
    "ledger_contradictions": "ledger_contradictions.csv",
    "ledger_gaps": "ledger_gaps.csv",
    "ledger_assumptions": "ledger_assumptions.json",
}


class Ledger(NamedTuple):
    """The five ledger tables. All columns are strings, and the first column of each table is its primary key."""

    sources: DataFrame
    claims: DataFrame
    contradictions: DataFrame
    gaps: DataFrame
    assumptions: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Ledger:
        """Load the tables from ``<folder>/<table>.parquet``."""
        return cls(*[read_table(spark, folder, name) for name in LEDGER_SCHEMAS])

    @classmethod
    def from_files(
        cls, spark: SparkSession, folder: str, files: Mapping[str, str] = LEDGER_FILES
    ) -> Ledger:
        """Load the tables from the CSV and JSON files at the relative paths in ``files``."""

        def read_ledger_table(name: str) -> DataFrame:
            path = literal_path(f"{folder}/{files[name]}")
            if path.endswith(".json"):
                return read_json(spark, path, LEDGER_SCHEMAS[name])
            return read_csv(spark, path, LEDGER_SCHEMAS[name])

        return cls(*map_concurrently(spark, read_ledger_table, LEDGER_SCHEMAS))

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The DataFrames keyed by table name."""
        return dict(zip(LEDGER_SCHEMAS, self))

    def write_files(self, folder: str) -> None:
        """Write the tables in the layout that ``from_files`` reads."""

        def write_ledger_table(name: str) -> None:
            sink = json_array_sink if LEDGER_FILES[name].endswith(".json") else csv_sink
            sink(self.tables[name], f"{folder}/{LEDGER_FILES[name]}")

        map_concurrently(self.claims.sparkSession, write_ledger_table, LEDGER_FILES)

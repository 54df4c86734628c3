"""Resumable backfill of the monthly band matrix history, with support for recomputing single months."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed
from shelfspark.functions.dates import month_start, in_period
from shelfspark.operators.structure import (
    MATRIX_SCHEMA,
    band_matrix,
    compute_band_metrics,
)
from shelfspark.policy import Period, Policy
from shelfspark.sources.storage import Folder
from shelfspark.sources.tables import conform_to_schema, create_empty_df

log = logging.getLogger(__name__)

HISTORY_SCHEMA = f"sale_month date, {MATRIX_SCHEMA}"


class MatrixHistory:
    """A Parquet table partitioned by ``sale_month``, with a completion marker per month under ``_finished/``."""

    def __init__(self, spark: SparkSession, path: str, policy: Policy) -> None:
        self.spark = spark
        self.path = str(path)
        self.policy = policy
        self._markers = Folder(spark, f"{path}/_finished")

    def finished_months(self) -> set[date]:
        """Return the months that have a completion marker, which a backfill skips."""
        return {date.fromisoformat(marker.path) for marker in self._markers.files()}

    def backfill(
        self, fact: DataFrame, months_per_step: int = 12, max_steps: int | None = None
    ) -> list[date]:
        """Process the fact table's unfinished months, oldest first, and return those processed.

        An interruption loses at most one step. ``max_steps`` ends the run early; the next run resumes from there.
        """
        sale_months = {
            month for (month,) in fact.select(month_start("ts")).distinct().collect()
        }
        month_batches = list(
            batched(sorted(sale_months - self.finished_months()), months_per_step)
        )[:max_steps]
        for months in month_batches:
            self._store(self._matrix(fact, months), months)
        return [month for months in month_batches for month in months]

    def redo(self, fact: DataFrame, month: date) -> None:
        """Recompute and overwrite one month's partition, finished or not, leaving the others unchanged."""
        month = month.replace(day=1)
        matrix = checkpointed(self._matrix(fact, [month]))
        if matrix.isEmpty():
            # Dynamic partition overwrite only replaces partitions that receive rows, so clear this one explicitly.
            matrix.drop("sale_month").write.mode("overwrite").parquet(
                f"{self.path}/sale_month={month}"
            )
        self._store(matrix, [month])

    def read(self) -> DataFrame:
        """Read the rows of the finished months."""
        finished = self.finished_months()
        if not finished:
            return create_empty_df(self.spark, HISTORY_SCHEMA)
        history = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)
        return conform_to_schema(
            history.filter(F.col("sale_month").isin(finished)), HISTORY_SCHEMA
        )

    def _matrix(self, fact: DataFrame, months: Sequence[date]) -> DataFrame:
        # Filter on the raw timestamp so that predicate pushdown can skip the rest of the fact table.
        period = Period(months[0], months[-1] + timedelta(days=30))
        sales = fact.filter(in_period("ts", period)).withColumn(
            "sale_month", month_start("ts")
        )
        metrics = compute_band_metrics(
            sales.filter(F.col("sale_month").isin(*months)),
            ["sale_month", "cat", "price_band"],
        )
        return conform_to_schema(
            band_matrix(
                metrics, self.policy.thresholds.gap_ratio, ["sale_month", "cat"]
            ),
            HISTORY_SCHEMA,
        )

    def _store(self, matrix: DataFrame, months: Sequence[date]) -> None:
        writer = matrix.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("sale_month").parquet(self.path)
        for month in sorted(set(months) - self.finished_months()):
            self._markers.create_text(month.isoformat())
        log.info(
            "%s: stored %d months from %s to %s",
            self.path,
            len(months),
            months[0],
            months[-1],
        )

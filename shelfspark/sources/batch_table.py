"""A Parquet table that incremental jobs update in named batches, with exactly-once semantics.

Each batch writes only its own rows to ``batch=N/``, then a commit marker under ``_batches/``. Readers see
only committed batches, so partial writes are invisible, and replayed batches are skipped.
Concurrent writers are not supported.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, key_filter
from shelfspark.sources.storage import Folder
from shelfspark.sources.tables import conform_to_schema, create_empty_df

log = logging.getLogger(__name__)

# Maximum number of live batches before they are compacted into a full snapshot of the table.
COMPACT_AFTER = 100


class _Batch(NamedTuple):
    number: int
    kind: str
    name: str

    @property
    def marker(self) -> str:
        return f"{self.number:09d}.{self.kind}.{quote(self.name, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> "_Batch":
        number, kind, name = marker.split(".", 2)
        return cls(int(number), kind, unquote(name))


class BatchTable:
    """A Parquet-backed table with a declared ``schema``. Upserts require ``keys``, which must be non-null.

    Rows are sorted by key within each file, so key lookups can skip most Parquet pages. An
    ``append_only`` table is never rewritten, so it can also be read as plain partitioned Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        append_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.append_only = append_only
        self._schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._markers = Folder(spark, f"{path}/_batches")
        self._batches = [
            _Batch.from_marker(file.path) for file in self._markers.files()
        ]

    def has(self, batch: str | int) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(committed.name == str(batch) for committed in self._batches)

    def batch_names(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [batch.name for batch in self._batches]

    def append(self, rows: DataFrame, batch: str | int) -> None:
        """Append ``rows`` to the table."""
        self._commit(conform_to_schema(rows, self._schema), "append", batch)

    def replace(self, rows: DataFrame, batch: str | int) -> None:
        """Overwrite the table with ``rows``. Readers see the previous data until the batch is committed."""
        self._commit(conform_to_schema(rows, self._schema), "replace", batch)

    def upsert(
        self, rows: DataFrame, batch: str | int, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key, and delete the keys in ``deletes``."""
        changes_df = conform_to_schema(rows, self._schema)
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, "upsert", batch)

    def compact(self) -> None:
        """Rewrite the table as a single batch so that readers no longer scan superseded row versions."""
        snapshot_df = (
            self.read().repartitionByRange(*self.keys)
            if self.keys
            else self.read().hint("rebalance")
        )
        self.replace(snapshot_df, f"compaction-{len(self._batches) + 1}")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to rows that match a row of ``only`` on all its columns.

        A filtered read shuffles only the matching rows, regardless of table size. A full read shuffles only the keys,
        unless there are too many updated keys to broadcast. Later commits don't affect the returned DataFrame.
        """
        live_batches = self._live()
        if not live_batches:
            return create_empty_df(self.spark, self._schema)
        apply_filter = (lambda df: df) if only is None else key_filter(only)
        rows = apply_filter(self._scan(live_batches).filter(F.col("_deleted").isNull()))
        if upsert_batches := [
            batch for batch in live_batches[1:] if batch.kind == "upsert"
        ]:
            if only is not None and not set(only.columns) <= set(self.keys):
                raise ValueError(
                    f"{self.path} can be read only by {', '.join(self.keys)}"
                )
            if only is None:
                latest_upserts_df = self._rewritten(live_batches, upsert_batches)
            else:
                latest_upserts_df = (
                    apply_filter(self._scan(upsert_batches))
                    .groupBy(*self.keys)
                    .agg(F.max("batch").alias("_newest"))
                )
            rows = join_skewed_lookup(
                rows, broadcast_if_small(latest_upserts_df), self.keys, "left"
            )
            rows = rows.filter(F.col("batch") >= F.zeroifnull("_newest"))
        return rows.select(self.columns)

    def read_batch(self, batch: str | int) -> DataFrame:
        """Return the rows written by one committed batch, excluding tombstones."""
        (committed,) = [
            committed for committed in self._batches if committed.name == str(batch)
        ]
        return (
            self._scan([committed])
            .filter(F.col("_deleted").isNull())
            .select(self.columns)
        )

    def superseded(self) -> list[str]:
        """Return the directories of superseded batches. Deleting them is left to the storage retention policy."""
        return [
            self._folder(batch)
            for batch in self._batches[: len(self._batches) - len(self._live())]
        ]

    def _live(self) -> list[_Batch]:
        last_replace_number = max(
            (batch.number for batch in self._batches if batch.kind == "replace"),
            default=0,
        )
        return [batch for batch in self._batches if batch.number >= last_replace_number]

    def _rewritten(
        self, live_batches: list[_Batch], upsert_batches: list[_Batch]
    ) -> DataFrame:
        """Return the keys that have rows older than their latest upsert, with its batch number as ``_newest``."""
        upsert_batch_col = F.when(
            F.col("batch").isin([batch.number for batch in upsert_batches]),
            F.col("batch"),
        )
        grouped_by_key = self._scan(live_batches).groupBy(*self.keys)
        versions_df = grouped_by_key.agg(
            F.min("batch").alias("_oldest"), F.max(upsert_batch_col).alias("_newest")
        )
        return versions_df.filter("_oldest < _newest").drop("_oldest")

    def _folder(self, batch: _Batch) -> str:
        return f"{self.path}/batch={batch.number}"

    def _scan(self, batches: list[_Batch]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._schema}, _deleted boolean, batch int"
        ).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))

    def _commit(self, rows: DataFrame, kind: str, name: str | int) -> None:
        if self.append_only and kind != "append":
            raise ValueError(f"{self.path} can only be appended to")
        if self.has(name):
            log.info("%s already has batch %s", self.path, name)
            return
        batch = _Batch(len(self._batches) + 1, kind, str(name))
        sorted_df = rows.sortWithinPartitions(*self.keys) if self.keys else rows
        sorted_df.write.mode("overwrite").parquet(self._folder(batch))
        self._markers.create_text(batch.marker)
        self._batches.append(batch)
        log.info("%s: %s of batch %s is stored", self.path, kind, name)
        if not self.append_only and len(self._live()) > COMPACT_AFTER:
            self.compact()


def any_table_has_batch(folder: Folder, batch: int) -> bool:
    """Return whether any table directly under ``folder`` has committed a batch whose name is ``batch``."""
    return bool(folder.files(f"*/_batches/*.{batch}"))

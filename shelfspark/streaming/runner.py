"""Read input directories as streams and run checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.session import apply_defaults
from shelfspark.sources.batch_table import BatchTable, any_table_has_batch
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.storage import Folder

MAX_BYTES_PER_BATCH = 256 << 30

# Streams have no watermark because late rows must never be dropped. State therefore grows with the number
# of keys, so it is stored on disk in RocksDB unless the session configures another provider.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    table_name: str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox_path``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return reader.parquet(str(inbox_path))


def commit_state_on_replay(
    batch_df: DataFrame, table: BatchTable, batch_id: int
) -> None:
    """Force evaluation of a replayed stateful micro-batch that ``table`` will skip.

    Spark commits the state store only when the micro-batch is executed.
    """
    if table.has(batch_id):
        batch_df.write.format("noop").mode("overwrite").save()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of new or updated ``rows`` to the ``store`` callback.

    ``result`` reads the job's output. The tables and the checkpoint are both stored under ``path``.
    """

    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    path: str
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Resume from the checkpoint and keep running, polling for new files every ``trigger_interval``."""
        return self._resume(processingTime=trigger_interval)

    def drain(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._resume(availableNow=True).awaitTermination()

    def _resume(self, **trigger_options: str | bool) -> StreamingQuery:
        spark = self.rows.sparkSession
        folder = Folder(spark, self.path)
        # A new checkpoint would restart batch IDs at 0, and the tables would skip those batches as replays.
        if not folder.exists("checkpoint") and any_table_has_batch(folder, batch=0):
            raise FileNotFoundError(
                f"{self.path} has tables but no checkpoint; restore it or start in a new folder"
            )
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger_options)
        )
        # A query copies the session config when it starts, so these defaults can be unset immediately afterwards.
        applied_keys = apply_defaults(spark, STATE_SETTINGS)
        try:
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

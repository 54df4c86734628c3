"""Fault-tolerant materialization of intermediate results, and skew-tolerant joins."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.storage import Folder

T = TypeVar("T")
R = TypeVar("R")

# Broadcast threshold: tens of megabytes, assuming each row holds a key and a few numeric columns.
BROADCAST_ROWS = 500_000
# Maximum number of keys to push down to the Parquet reader, which skips files and pages that can't contain them.
MAX_PUSHDOWN_KEYS = 200
MAX_CONCURRENT_ACTIONS = 8
OUTPUT_DIR_CONF = "spark.shelfspark.output.dir"


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfspark-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique default output path under ``OUTPUT_DIR_CONF``, or under the shared directory if it is unset."""
    return f"{spark.conf.get(OUTPUT_DIR_CONF, None) or get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for temporary data that is deleted when the application exits."""
    return f"{Folder(spark, get_shared_root(spark)).temporary_child()}/{label}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that later steps can reuse it without recomputing it."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpointed``, this gives column pruning and accurate size statistics.

    Required for iterative self-joins. A checkpoint retains its plan's size estimate, which is squared on
    every iteration until query planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    lookup_df = checkpointed(df)
    # Count in a single task, stopping as soon as the threshold is exceeded.
    is_small = lookup_df.coalesce(1).limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(lookup_df) if is_small else lookup_df


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Collect a lookup table and add a broadcast hint. It must be small by construction, such as one row per band."""
    return F.broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))


def as_literals(df: DataFrame) -> dict[str, Column]:
    """Collect a DataFrame of at most one row into literal columns, avoiding a join. Values are null if it is empty."""
    (row,) = df.collect() or [[None] * len(df.columns)]
    return {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(df.schema, row)
    }


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a
    shuffle, which is not the case for a lookup just aggregated by the join key. Wrapping its key in a
    no-op expression forces a separate shuffle. This adds no cost when the lookup is broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a large DataFrame to ``keys`` on all columns of ``keys``.

    Non-matching rows are filtered out before any shuffle. If there are too many keys to broadcast, a fixed-size
    Bloom filter is applied first, and only the rows that pass it are shuffled for the exact join.
    """
    keys_df = checkpointed(keys.dropna().distinct())
    key_cols = keys.columns
    key_count = keys_df.count()
    pushdown_values = (
        [row[0] for row in keys_df.collect()]
        if key_count <= MAX_PUSHDOWN_KEYS
        else None
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if pushdown_values is not None:
            df = df.filter(F.col(key_cols[0]).isin(pushdown_values))
        if key_count <= BROADCAST_ROWS:
            return df.join(F.broadcast(keys_df), key_cols, "left_semi").select(
                df.columns
            )
        digest = f"xxhash64({', '.join(key_cols)})"
        slot = F.expr(f"pmod({digest}, {max(BROADCAST_ROWS, 1)})")
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
                for shift in (40, 48, 56)
            )
        )
        bloom = F.broadcast(
            keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bits).alias("_bits"))
        )
        candidates = df.join(
            bloom,
            (slot == F.col("_slot")) & (bits.bitwiseAND(F.col("_bits")) == bits),
            "left_semi",
        )
        return join_skewed_lookup(candidates, keys_df, key_cols, "left_semi").select(
            df.columns
        )

    return filter_by_keys


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small jobs share the cluster, and return their results."""
    # Initialize the shared directory first, so that the threads don't race to set it.
    get_shared_root(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each input using ``run_concurrently``."""
    return run_concurrently(spark, *[partial(action, item) for item in inputs])

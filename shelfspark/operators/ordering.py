"""Ordering and numbering rows in groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add a column for each entry in ``totals`` with that expression's running sum, including the current row.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned evenly across
    group boundaries, summed within each partition, and offset by their group's total from preceding
    partitions. ``group_cols`` must not contain nulls, and ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so checkpoint to ensure both downstream reads see the same partitions.
    partitioned = checkpointed(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *group_cols,
            "_slice",
            *[
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in totals
            ],
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in totals])
    )

    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    # Safe to broadcast: at most one group spans each boundary, so there are fewer offset rows than partitions.
    return repartitioned.join(
        F.broadcast(offsets), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *[
            (
                F.sum(value).over(running_window) + F.zeroifnull(f"_carried_{name}")
            ).alias(name)
            for name, value in totals.items()
        ],
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Spark limits each group to ``n`` rows per task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, run_length: int = 100_000
) -> DataFrame:
    """Replicate each row by the count in ``count_col``, numbering the copies from 1 in ``index_col``.

    Large counts are split into chunks of ``run_length`` and repartitioned, so no single task explodes every copy.
    """
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_first", F.expr(f"explode(sequence(1, {count_col}, {run_length}))")
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least({count_col}, _first + {run_length - 1})))"
    )
    return (
        chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(index_col, copy_index)
        .drop("_first")
    )

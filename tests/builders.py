"""Test helpers for building small input DataFrames and inspecting results."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.operators.fact import price_bands
from shelfspark.policy import PriceBands
from tests.comparison import assert_tables_equal

_SALES_SCHEMA = """
    order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(18,2),
    freight_value decimal(18,2), ts timestamp_ntz, cat string, review_score double"""
_SALES_DEFAULTS = {
    "order_item_id": 1,
    "product_id": "p",
    "seller_id": "s",
    "price": 10,
    "freight_value": 1,
    "ts": "2017-06-01",
    "cat": "housewares",
    "review_score": 5.0,
}


def create_df(spark: SparkSession, schema: str, data: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, coercing numbers to decimals and ISO strings to timestamps as needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def coerce_value(value: object, dtype: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_timestamp(dtype)
            else value
        )

    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in data
    ]
    columns = {
        field.name: [
            coerce_value(record.get(field.name), field.type) for record in records
        ]
        for field in arrow_schema
    }
    return spark.createDataFrame(pa.table(columns, arrow_schema), schema)


def sales(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Create a fact DataFrame with one row per dict. Rows get a unique order ID and default values unless overridden."""
    records = [
        {"order_id": f"o{i}", **_SALES_DEFAULTS, **overrides}
        for i, overrides in enumerate(row_overrides)
    ]
    return price_bands(create_df(spark, _SALES_SCHEMA, records), PriceBands())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first and with decimals converted to floats."""
    collected = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns or df.columns).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_df_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_tables_equal(actual.toArrow(), expected.toArrow())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_shuffle_records(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the shuffle records written by all tasks while ``action`` runs, using an event log in ``log_dir``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir.mkdir(parents=True)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    task_metrics = [
        event["Task Metrics"]
        for event in map(json.loads, (log_dir / "events").open())
        if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(monkeypatch, owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a failure into ``owner.name`` from call number ``call`` (1-based) and assert that the block raises it."""
    original, calls = getattr(owner, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) >= call:
            raise SimulatedJobFailure("killed on purpose")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="killed on purpose"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield

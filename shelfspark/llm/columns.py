"""Column helpers for long texts, where evaluating an expression more than once is expensive."""

from collections.abc import Callable
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent the optimizer from inlining its expression into later filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python: null becomes an empty string, and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_elementwise(
    function: Callable[[Any], Any], values: Column, return_type: str
) -> Column:
    """Apply a Python function to a column with an Arrow UDF, converting one value of each batch at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in batch], arrow_type)

    return apply(values)

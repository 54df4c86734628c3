"""Literal columns built from Python collections."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(values: dict | list, data_type: str) -> Column:
    """Return a map or array that is constant-folded into a single literal, without building a Column per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)

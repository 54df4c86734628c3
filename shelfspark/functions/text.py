"""Column expressions for cleaning and parsing manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return F.coalesce(strip(text), F.lit("")) == ""


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since CSV files don't distinguish the two."""
    return F.nullif(text, F.lit(""))


def parse_id_list(text: Column | str) -> Column:
    """Split a ``;``-separated string into distinct, trimmed, non-empty IDs. Null yields an empty array."""
    raw_ids = F.split(F.coalesce(text, F.lit("")), ";")
    return F.array_except(F.transform(raw_ids, strip), F.lit([""]))


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, in order and separated by ``;``. Empty if none match."""
    return F.concat_ws(
        ";", *[F.when(condition, label) for label, condition in conditions.items()]
    )

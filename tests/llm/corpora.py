"""Synthetic text, edge-case DataFrames and query plan assertions for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tables import SCHEMAS
from tests.builders import create_df

SYLLABLES = "ka lo mi ren tu sha vel o ni dar pe qui".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    cell cell_0 count fingerprint identity identity_0 level part position prediction_0 profile_0 rate rate_0 redacted_0
    rendered_0 result rewritten_0 tokens weight notice passages directory id""".split()


def generate_text(
    seed: int, word_count: int = 60, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a string of random pseudo-words determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return create_df(
        spark,
        SCHEMAS["documents"],
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to the literal "mine"."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *extra_names]}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_native_plan(df: DataFrame, shuffles: int | None = None) -> None:
    """Assert that the plan has no Python UDFs, Cartesian or nested loop joins, and optionally check its shuffle count."""
    plan = get_physical_plan(df)
    assert not any(
        node in plan
        for node in ["Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"]
    )
    assert shuffles is None or plan.count("Exchange hashpartitioning") == shuffles, plan

"""Helper for publishing a single decision table from a query."""

from pyspark.sql import DataFrame

from shelfspark.execution import checkpointed, new_output_path
from shelfspark.plans.outputs import SKU_TABLES, to_output_schema, publish_tables
from shelfspark.policy import Policy


def published(
    df: DataFrame, table_name: str, policy: Policy, output_dir: str | None
) -> DataFrame:
    """Materialize a decision table once, write it to ``<output_dir>/<table_name>`` and return it."""
    # SKU tables are projections of the already checkpointed assortment, so they need no checkpoint of their own.
    output_df = df if table_name in SKU_TABLES else checkpointed(df)
    publish_tables(
        {table_name: output_df},
        output_dir or new_output_path(df.sparkSession, "decisions"),
        policy.price_bands,
    )
    return to_output_schema(output_df, table_name)

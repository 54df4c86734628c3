"""Training data pipeline: language identification, deduplication, decontamination, secret redaction and sampling.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema and pass extra columns through unchanged. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import stored
from shelfspark.llm.columns import with_column_no_inline, unique_column_name
from shelfspark.llm.decontamination import drop_contaminated
from shelfspark.llm.language import filter_by_language_score, train_language_model
from shelfspark.llm.mixing import (
    calibrate_sampling_rates,
    draw_sample,
    with_tokens_and_topic,
)
from shelfspark.llm.secret_scan import train_secret_scanner
from shelfspark.llm.simhash import drop_near_duplicates
from shelfspark.llm.tables import read_corpus_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, set ``lang`` to the prediction, and drop documents that match no language.

    Null texts and texts with no letters are always dropped. If no document is labelled, all other rows are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ``doc_id``. Also removes exact duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    redacted_col = unique_column_name(docs, "redacted")
    n_chars = F.when(
        F.col(redacted_col) != F.col("text"), F.length(redacted_col)
    ).otherwise(F.col("n_chars"))
    scanned_df = with_column_no_inline(
        docs, redacted_col, train_secret_scanner(docs).redact("text")
    )
    return scanned_df.withColumns(
        {"text": F.col(redacted_col), "n_chars": n_chars}
    ).drop(redacted_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions. Nulls form their own group.

    Adds or replaces ``n_tokens``, ``topic``, ``sampling_rate`` and ``epoch``. Texts with no words are never sampled.
    """
    return draw_sample(calibrate_sampling_rates(with_tokens_and_topic(docs)))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

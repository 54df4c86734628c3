"""Predefined reports over a corpus directory. Each applies one operator with default settings to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import stored
from shelfspark.llm.columns import with_column_no_inline
from shelfspark.llm.decontamination import find_leaks
from shelfspark.llm.html_text import extract_text
from shelfspark.llm.language import train_language_model
from shelfspark.llm.mixing import calibrate_sampling_rates, with_tokens_and_topic
from shelfspark.llm.pseudonyms import pseudonymize
from shelfspark.llm.secret_scan import LEARNT_FORMAT_KIND, RULES, train_secret_scanner
from shelfspark.llm.simhash import find_near_duplicate_groups
from shelfspark.llm.tables import read_corpus_table

# Spark redacts config keys containing "secret" when it logs its configuration.
PSEUDONYM_KEY_CONF = "spark.shelfspark.pseudonyms.secret"
DEMO_KEY = "a public key for trials only"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts per rule, a digest of the rule-based spans, and all spans.

    Each span covers the full match, so an assignment's span runs from the keyword to the end of the value.
    """
    kinds = F.lit([*(rule.kind for rule in RULES), LEARNT_FORMAT_KIND])

    def to_sortable_entry(span: Column, position: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["match_start"], span["end"]).alias(
            "text"
        )
        return F.struct(
            span["match_start"], F.array_position(kinds, span["kind"]), position, text
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    rule_spans = F.filter("found", lambda span: span["kind"] != LEARNT_FORMAT_KIND)
    return with_column_no_inline(
        docs, "found", train_secret_scanner(docs).spans("text")
    ).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in RULES],
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
        count_spans(LEARNT_FORMAT_KIND),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and list those items as ``item_id:distance``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    distinct_leaks = leaks.selectExpr(
        "doc_id AS leaking_id", "item_id", "distance"
    ).distinct()
    sorted_leaks = F.sort_array(F.collect_list(F.struct("item_id", "distance")))
    serialized_leaks = F.array_join(
        F.transform(
            sorted_leaks,
            lambda leak: F.concat_ws(":", leak["item_id"], leak["distance"]),
        ),
        ",",
    )
    leaks_per_doc = distinct_leaks.groupBy("leaking_id").agg(
        F.count("*").alias("n_items"), serialized_leaks.alias("leaks")
    )
    return docs.join(leaks_per_doc, F.expr("doc_id <=> leaking_id"), "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(leaks, '') AS leaks",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    extracted = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "title",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def is_held_out() -> Column:
    """Flag the 25% of documents that are held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Use the ``held_out`` rows to evaluate the model."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return with_column_no_inline(docs, "predicted", model.predict("text")).selectExpr(
        "doc_id",
        "held_out",
        "predicted.lang AS lang_pred",
        "predicted.score",
        "predicted.family",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability, balanced by source, language and topic, and a ``sampled`` flag."""
    profiles = with_tokens_and_topic(read_corpus_table(spark, data_dir, "documents"))
    projected = stored(profiles.select("doc_id", "source", "lang", "topic", "n_tokens"))
    return calibrate_sampling_rates(projected).selectExpr(
        *projected.columns, "sampling_rate AS probability", "copies > 0 AS sampled"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, and list the pseudonyms as ``kind:value``.

    The key is read from the session config ``spark.shelfspark.pseudonyms.secret``. If it is unset, a public demo
    key is used, so anyone can reverse the pseudonyms.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)
    return pseudonymize(docs, key).selectExpr(
        "doc_id",
        "text",
        "size(pseudonyms) > 0 AS has_pii",
        "CAST(size(pseudonyms) AS BIGINT) AS n_replaced",
        "array_join(transform(pseudonyms, entry -> concat(entry.kind, ':', entry.value)), ';') AS pseudonyms",
    )

"""Tests for language identification on held-out texts. The toy languages used here are synthetic."""

import zlib

import numpy as np
import pytest

from shelfspark.llm import language
from shelfspark.llm.language import filter_by_language_score, train_language_model
from shelfspark.llm.queries import language_predictions
from shelfspark.llm.tables import read_corpus_table
from tests.builders import create_df, rows
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

NORDIC = "en er det og ikke hva for til".split()
IBERIAN = "que de os as mente para com dad".split()
# Languages in the same family share all but one syllable.
SYLLABLES_BY_LANG = {
    "da": [*NORDIC, "øj"],
    "no": [*NORDIC, "øy"],
    "sv": [*NORDIC, "öj"],
    "es": [*IBERIAN, "ción"],
    "pt-BR": [*IBERIAN, "ção"],
    "zz": list("山川田中"),
}


def create_labelled_df(spark, seeds: range, langs=SYLLABLES_BY_LANG):
    return create_df(
        spark,
        "lang string, text string",
        [
            (lang, generate_text(seed, 40, SYLLABLES_BY_LANG[lang]))
            for lang in langs
            for seed in seeds
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_df(
        spark,
        "lang string, text string",
        [(None, "text"), ("xx", None), ("xx", "1 + 2")],
    )
    return train_language_model(
        with_conflicting_columns(create_labelled_df(spark, range(60)).union(invalid_df))
    )


def test_distinguishes_similar_languages_within_a_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es", "pt-BR"),
        "zz": ("zz",),
    }
    predictions = (
        create_labelled_df(spark, range(100, 150))
        .select("lang", model.predict("text")["lang"])
        .collect()
    )
    assert np.mean([label == predicted for label, predicted in predictions]) >= 0.97


def test_predict_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    long_text = generate_text(1, 2000, SYLLABLES_BY_LANG["es"]) + generate_text(
        2, 200_000, SYLLABLES_BY_LANG["sv"]
    )
    predictions = rows(
        documents(spark, long_text, None, "", "12 + 3 🙂").select(
            "doc_id", model.predict("text").alias("guess")
        )
    )
    assert predictions[0][1][:2] == ("sv", "germanic")
    assert [tuple(prediction) for _, prediction in predictions[1:]] == [
        ("und", None, 0.0)
    ] * 3


def test_training_is_invariant_to_duplicates_row_order_and_partitioning(spark):
    train_df = create_labelled_df(spark, range(20), ["da", "no"])
    baseline_model, duplicated_model = (
        train_language_model(df)
        for df in [train_df, train_df.union(train_df).repartition(5)]
    )
    assert np.array_equal(
        baseline_model.languages["germanic"].weights,
        duplicated_model.languages["germanic"].weights,
    )


def test_heavy_duplication_does_not_skew_the_training_sample(spark):
    distinct_df = create_labelled_df(spark, range(20), ["da", "no"])
    duplicates_df = create_df(
        spark,
        "lang string, text string",
        [("da", generate_text(0, 40, SYLLABLES_BY_LANG["da"]))] * 5000,
    )
    baseline_model, duplicated_model = (
        train_language_model(df, examples_per_class=20)
        for df in [distinct_df, distinct_df.union(duplicates_df)]
    )
    assert np.array_equal(
        baseline_model.languages["germanic"].weights,
        duplicated_model.languages["germanic"].weights,
    )


def test_filter_drops_rejected_documents_and_sets_predicted_language(spark, model):
    spanish_text = generate_text(7, 80, SYLLABLES_BY_LANG["es"])
    docs_df = with_conflicting_columns(
        documents(spark, spanish_text, spanish_text, "жук и ёж ушли", "42", None)
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(
        filtered_df, "doc_id", "lang"
    ) == [(0, "es"), (1, "es")]
    assert (
        get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
        and filter_by_language_score(documents(spark), model).isEmpty()
    )


@pytest.mark.parametrize(
    ("langs", "expected"), [([], ("und", None, 0.0)), (["sv"], ("sv", "germanic", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, langs, expected):
    small_model = train_language_model(create_labelled_df(spark, range(3), langs))
    docs_df = documents(spark, "any text", "7")
    assert (
        tuple(
            docs_df.filter("doc_id = 0").select(small_model.predict("text")).first()[0]
        )
        == expected
    )
    assert rows(filter_by_language_score(docs_df, small_model), "doc_id") == [(0,)]


def test_training_raises_on_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MACHINES", 3)
    with pytest.raises(ValueError, match="more than 3 machines"):
        train_language_model(create_labelled_df(spark, range(2)))


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_dir):
    lang_by_doc_id = dict(
        rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    report = language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in lang_by_doc_id
    }
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in report
                if row.held_out
            ]
        )
        >= 0.98
    )

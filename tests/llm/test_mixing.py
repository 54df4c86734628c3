"""Tests for raking (iterative proportional fitting) and for sampling at the calibrated rates."""

import random

import numpy as np
import pytest

from shelfspark.llm import mixing
from shelfspark.llm.mixing import (
    MixtureConfig,
    calibrate_sampling_rates,
    draw_sample,
    build_mixture_report,
    with_tokens_and_topic,
)
from shelfspark.llm.queries import source_mixture
from tests.builders import create_df, rows
from tests.llm.corpora import (
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"web": 5, "books": 3, "code": 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": 0.0,
}


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    """Generate records skewed towards one source, with language and topic correlated with the source."""
    rng, records = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = (
            "en"
            if rng.random() < {"web": 0.8, "books": 0.4, "code": 0.6}[source]
            else "de"
        )
        records.append(
            (
                doc_id,
                source,
                lang,
                int(rng.random() < (0.3 if lang == "en" else 0.6)),
                rng.randint(1, 200),
            )
        )
    return records


def test_rates_match_reference_raking_and_sample_meets_target_marginals(spark, table):
    cells = [
        (["web", "books", "code"].index(row[1]), int(row[2] == "de"), row[3])
        for row in table
    ]
    token_counts = np.zeros((3, 2, 2))
    np.add.at(token_counts, tuple(zip(*cells)), [row[4] for row in table])
    fitted_counts = token_counts.copy()
    for _ in range(100):
        for axis, shares in enumerate([[0.5, 0.3, 0.2], [0.6, 0.4], [0.5, 0.5]]):
            view = np.moveaxis(fitted_counts, axis, -1)
            view *= 0.2 * token_counts.sum() * np.array(shares) / view.sum(axis=(0, 1))

    config = MixtureConfig(TARGETS, token_fraction=0.2, tolerance=1e-7)
    calibrated_df = calibrate_sampling_rates(
        with_conflicting_columns(create_df(spark, SCHEMA, table), "copies"), config
    )
    rates = [rate for _, rate in rows(calibrated_df, "doc_id", "sampling_rate")]
    assert np.allclose(
        rates, [fitted_counts[cell] / token_counts[cell] for cell in cells], rtol=1e-5
    )
    for _, _, _, target, expected, sampled in rows(
        build_mixture_report(calibrated_df, config)
    ):
        assert expected == pytest.approx(target, rel=1e-5) and sampled == pytest.approx(
            target, rel=0.1
        )
    assert_native_plan(draw_sample(calibrated_df), shuffles=0)


def test_distributed_raking_matches_single_task_rates_and_copy_counts(
    spark, table, monkeypatch
):
    docs_df = create_df(spark, SCHEMA, table[:500])
    config = MixtureConfig({"source": 0.5, "lang": 0.5}, max_sweeps=5)
    single_task_rows = rows(
        calibrate_sampling_rates(docs_df, config), "doc_id", "copies", "sampling_rate"
    )
    monkeypatch.setattr(mixing, "SMALL_TABLE_CELLS", 0)
    assert np.allclose(
        rows(
            calibrate_sampling_rates(docs_df.repartition(7), config),
            "doc_id",
            "copies",
            "sampling_rate",
        ),
        single_task_rows,
    )


@pytest.mark.parametrize(("max_epochs", "small_rate"), [(1, 1.0), (4, 2.5)])
def test_upsampling_of_small_source_is_capped_at_max_epochs(
    spark, caplog, max_epochs, small_rate
):
    docs_df = create_df(
        spark,
        SCHEMA,
        [
            (doc_id, "small" if doc_id < 10 else "large", None, None, 1)
            for doc_id in range(100)
        ],
    )
    calibrated_df = calibrate_sampling_rates(
        docs_df, MixtureConfig({"source": 0.0}, max_epochs=max_epochs)
    )
    assert dict(rows(calibrated_df, "source", "sampling_rate")) == pytest.approx(
        {"small": small_rate, "large": 25 / 90}
    )
    assert ("can't meet" in caplog.text) == (max_epochs == 1)
    epochs = rows(
        draw_sample(calibrated_df).where("source = 'small'").groupBy("doc_id").count(),
        "count",
    )
    assert len(epochs) == 10 and set(epochs) == (
        {(1,)} if max_epochs == 1 else {(2,), (3,)}
    )


def test_handles_nulls_unlisted_values_duplicates_and_rows_without_tokens(spark):
    eligible_rows = [
        (1, "web", None, None, 10),
        (1, "web", None, None, 10),
        (None, "web", "en", 1, 20),
    ]
    ineligible_rows = [
        (2, None, "en", 1, 20),
        (3, "other", None, None, 20),
        (4, "web", "en", 1, None),
        (5, "web", "en", 1, 0),
    ]
    config = MixtureConfig(
        {"source": {"web": 1, "absent": 9}, "lang": 1.0, "topic": 1.0},
        token_fraction=0.25,
    )
    actual = rows(
        calibrate_sampling_rates(
            create_df(spark, SCHEMA, eligible_rows + ineligible_rows), config
        ),
        "doc_id",
        "sampling_rate",
        "copies",
    )
    assert [rate for _, rate, _ in actual] == pytest.approx([0.5, 0.5, 0.5, 0, 0, 0, 0])
    assert actual[1] == actual[2] and not any(copies for _, _, copies in actual[3:])


def test_token_counts_and_topics_for_edge_case_texts_and_empty_corpus(spark):
    words = generate_text(1, 100_000).split()
    docs_df = documents(
        spark, " ".join(words), "\n".join(words[::-1]), " a  b ", "", None
    )
    actual = rows(
        with_tokens_and_topic(with_conflicting_columns(docs_df, "topic")),
        "doc_id",
        "n_tokens",
        "topic",
    )
    assert [row[1:] for row in actual] == [(100_000, actual[0][2])] * 2 + [
        (2, 0),
        (0, 0),
        (0, 0),
    ]
    assert draw_sample(
        calibrate_sampling_rates(with_tokens_and_topic(documents(spark)))
    ).isEmpty()


def test_source_mixture_smooths_language_distribution_of_sample_corpus(
    spark, sample_dir
):
    report = source_mixture(spark, sample_dir).toPandas()
    smoothed_weights = report.groupby("lang").n_tokens.sum() ** 0.7
    expected_tokens = (report.n_tokens * report.probability).groupby(report.lang).sum()
    assert np.allclose(
        expected_tokens,
        smoothed_weights / smoothed_weights.sum() * report.n_tokens.sum() / 2,
        rtol=0.01,
    )
    assert report.probability.between(0, 1).all() and 0.4 < report.sampled.mean() < 0.6

"""Tests for fuzzy matching of benchmark items, checked against a reference edit distance. All items are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.execution import stored
from shelfspark.llm import decontamination
from shelfspark.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    normalize,
)
from shelfspark.llm.edit_search import PieceIndex, find_best_match
from shelfspark.llm.queries import benchmark_leaks
from shelfspark.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import create_df, rows
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "Which river is the longest one in all of Atlantis?"


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    rng: random.Random, text: str, edit_count: int, alphabet: str
) -> str:
    for _ in range(edit_count):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@given(st.text("ab🙂", min_size=1, max_size=90), st.text("ab🙂", max_size=90))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, start, end = find_best_match(pattern, text)
    assert (
        distance
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end])
    )
    assert (
        start == end
        or reference_edit_distance(pattern, text[start + 1 : end]) > distance
    )


@settings(max_examples=60, deadline=None)
@given(
    st.integers(),
    st.sampled_from([0, 0.02, 0.1, 0.3]),
    st.sampled_from(["ab", "abcdé 🙂"]),
)
def test_index_finds_exactly_the_patterns_within_max_distance(
    seed, error_rate, alphabet
):
    rng = random.Random(seed)

    def random_text(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    patterns = [random_text(130, 1) for _ in range(3)]
    texts = [
        random_text(9)
        + apply_random_edits(
            rng, p, rng.randint(0, 2 + int(len(p) * error_rate)), alphabet
        )
        + random_text(9)
        for p in patterns
    ]
    distances = [
        (t, p, reference_edit_distance(patterns[p], text))
        for t, text in enumerate([*texts, ""])
        for p in range(3)
    ]
    expected = [
        (t, p, distance)
        for t, p, distance in distances
        if distance <= int(len(patterns[p]) * error_rate)
    ]
    assert [
        (t, p, best_match.distance)
        for t, p, best_match in PieceIndex(patterns, error_rate).search([*texts, ""])
    ] == expected


def test_index_handles_highly_repetitive_text():
    assert list(
        PieceIndex(["a" * 50, "a" * 40 + "b" * 10], 0.1).search(["a" * 20_000])
    ) == [(0, 0, (0, 0, 50))]


@pytest.mark.parametrize(
    "shard_chars", [10_000, 60], ids=["one shard", "several shards"]
)
def test_finds_leaks_within_max_distance_and_drops_contaminated_documents(
    spark, shard_chars
):
    texts = [
        "WHICH  river, is the\nlongest one in all of Atlantis",
        BENCHMARK_ITEM.replace("river", "rxxxx"),
        BENCHMARK_ITEM.replace("river", "xxxxx"),
        f"{generate_text(1, 400_000)} {BENCHMARK_ITEM} {generate_text(2, 9)}",
        "yes",
        "",
        None,
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, generate_text(2, 9)),
        (3, "yes"),
        (4, ""),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, *texts), "item_id", "digest_0")
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], items)
    with_duplicates_df = docs_df.union(docs_df.filter("doc_id IN (0, 2)"))
    rule = LeakRule(shard_chars=shard_chars)
    leaks = rows(
        find_leaks(with_duplicates_df, benchmark_df, rule),
        "doc_id",
        "item_id",
        "distance",
    )
    assert leaks == [(0, 1, 0), (0, 1, 0), (1, 1, 4), (3, None, 0), (3, 1, 0)]
    assert rows(
        drop_contaminated(with_duplicates_df, benchmark_df, rule), "doc_id", "item_id"
    ) == [(n, "mine") for n in (2, 2, 4, 5, 6)]


def test_sharded_benchmark_does_not_materialize_corpus(spark, monkeypatch):
    stored_columns = []
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: stored_columns.extend(df.columns) or stored(df),
    )
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM), (2, BENCHMARK_ITEM[::-1])]
    )
    clean_df = drop_contaminated(
        documents(spark, BENCHMARK_ITEM, "clean", BENCHMARK_ITEM[::-1]),
        benchmark_df,
        LeakRule(shard_chars=60),
    )
    assert (
        rows(clean_df, "text") == [("clean",)]
        and stored_columns
        and "doc_id" not in stored_columns
    )


def test_leak_offsets_refer_to_original_text(spark):
    quoted = "«WHICH   river\nis the longest one in all of Atlantis?»"
    text = f"🙂 Straße -- ﬁne: {quoted} asked nobody."
    leaks_df = find_leaks(
        documents(spark, text),
        create_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]),
    )
    assert [text[start:end] for start, end in rows(leaks_df, "start", "end")] == [
        quoted
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark_df, benchmark_df = (
        create_df(spark, SCHEMAS["benchmark"], items)
        for items in ([], [(1, BENCHMARK_ITEM)])
    )
    assert (
        find_leaks(documents(spark, BENCHMARK_ITEM), empty_benchmark_df).isEmpty()
        and find_leaks(documents(spark), benchmark_df).isEmpty()
    )
    assert (
        drop_contaminated(documents(spark, BENCHMARK_ITEM), empty_benchmark_df).count()
        == 1
    )


def test_plan_has_single_udf_evaluation_and_no_shuffle(spark):
    plan = get_physical_plan(
        drop_contaminated(
            documents(spark, "text"),
            create_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]),
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_corpus_reports_all_exact_matches_without_false_positives(
    spark, sample_dir
):
    items = {
        n: normalize(text)
        for n, text in rows(read_corpus_table(spark, sample_dir, "benchmark"))
    }
    texts = {
        n: normalize(text)
        for n, text in rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    }
    report = rows(benchmark_leaks(spark, sample_dir))
    reported_matches = {
        (n, *map(int, leak.split(":")))
        for n, flagged, _, leaks in report
        if flagged
        for leak in leaks.split(",")
    }
    exact_matches = {
        (n, item_id, 0)
        for n, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert (
        len(report) == len(texts)
        and reported_matches >= exact_matches
        and exact_matches
    )
    assert all(
        reference_edit_distance(items[item_id], texts[n]) == distance
        for n, item_id, distance in reported_matches - exact_matches
    )

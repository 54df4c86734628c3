"""Tests for closed syncmers against a naive reference implementation."""

import random
from functools import reduce
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfspark.llm.syncmers import (
    CHAR_PATTERN,
    Syncmers,
    serialize_fingerprint,
    likeness,
    shared_passages,
    text_similarity,
)
from tests.builders import create_df
from tests.llm.corpora import (
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)


def chained_hash(tokens: list[str]) -> int:
    unsigned_hash = reduce(
        lambda seed, token: xxhash.xxh64(token, seed=seed).intdigest(), tokens, 42
    )
    return unsigned_hash - (unsigned_hash >> 63 << 64)


def reference_anchors(tokens: list[str], k: int, s: int) -> list[tuple]:
    smer_hashes = [
        chained_hash(tokens[start : start + s]) for start in range(len(tokens) - s + 1)
    ]
    windows = [
        (start, smer_hashes[start : start + k - s + 1])
        for start in range(len(tokens) - k + 1)
    ]
    return [
        (start, start + k, chained_hash(tokens[start : start + k]))
        for start, window in windows
        if min(window) in (window[0], window[-1])
    ]


def reference_passages(left: list[tuple], right: list[tuple]) -> list[tuple]:
    chains = []
    for offset, start, end in sorted(
        (b[0] - a[0], a[0], a[1]) for a in left for b in right if a[2] == b[2]
    ):
        if chains and chains[-1][0] == offset and chains[-1][2] >= start:
            chains[-1][2] = end
        else:
            chains.append([offset, start, end])
    return sorted((start, start + offset, end - start) for offset, start, end in chains)


def collect_anchors(spark, *texts, syncmers=Syncmers()) -> list[list[tuple]]:
    anchors_df = with_conflicting_columns(documents(spark, *texts)).select(
        "doc_id", syncmers.anchors(F.col("text"))
    )
    return [
        [tuple(anchor) for anchor in anchors]
        for _, anchors in sorted(anchors_df.collect())
    ]


def compare_text_pairs(spark, compare_fn, *pairs) -> list:
    left, right = (Syncmers().anchors(F.col(col_name)) for col_name in "ab")
    return [
        value
        for (value,) in create_df(spark, "a string, b string", list(pairs))
        .select(compare_fn(left, right))
        .collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 3), (2, 1)])
def test_anchors_match_reference_and_have_bounded_gaps(spark, k, s):
    texts = [generate_text(1, 50_000), "same " * 30, generate_text(2, 2 * k - s - 1)]
    actual = collect_anchors(spark, *texts, syncmers=Syncmers(k, s))
    assert actual == [reference_anchors(text.split(), k, s) for text in texts] and all(
        actual
    )
    assert (
        max(current[0] - previous[0] for previous, current in pairwise(actual[0]))
        <= k - s
    )
    assert len(actual[0]) / 50_000 == pytest.approx(2 / (k - s + 1), rel=0.03)


def test_character_tokenization_is_configurable_and_default_for_scripts_without_spaces(
    spark,
):
    cjk_text = "".join(chr(0x4E00 + i * 37 % 101) for i in range(60))
    assert collect_anchors(spark, cjk_text) == [reference_anchors(list(cjk_text), 8, 2)]
    latin_text = generate_text(3)
    actual = collect_anchors(spark, latin_text, syncmers=Syncmers(12, 4, CHAR_PATTERN))
    assert actual == [reference_anchors(list(latin_text.replace(" ", "")), 12, 4)]


def test_passage_anchors_are_independent_of_surrounding_text(spark):
    standalone, embedded = collect_anchors(
        spark,
        generate_text(1),
        f"{generate_text(2, 17)}\n{generate_text(1).upper()}  {generate_text(3)}",
    )
    assert [
        (start - 17, end - 17, anchor_hash)
        for start, end, anchor_hash in embedded
        if start >= 17 and end <= 77
    ] == standalone


def test_similarity_reflects_overlap_and_handles_short_and_null_texts(spark):
    a, b, c = (generate_text(seed, 1000) for seed in range(3))
    pairs = [
        (a, a),
        (f"{a} {b}", f"{a} {c}"),
        (a, b),
        (None, " "),
        ("", a),
        ("two words", "Two words"),
        ("x", "y"),
    ]
    assert compare_text_pairs(spark, likeness, *pairs) == pytest.approx(
        [1, 1 / 3, 0, 1, 0, 1, 0], abs=0.03
    )


def test_half_overlapping_short_texts_score_higher_than_unrelated_texts(spark):
    def compute_similarities(pairs):
        text_cols = F.col("a"), F.col("b")
        similarity_col = text_similarity(
            *text_cols, *map(Syncmers().anchors, text_cols)
        )
        return [
            value
            for (value,) in create_df(spark, "a string, b string", pairs)
            .select(similarity_col)
            .collect()
        ]

    halves = [
        [generate_text(4 * num_words + i, num_words) for i in range(4)]
        for num_words in range(2, 14)
    ]
    edited_scores = compute_similarities(
        [(f"{a} {b}", f"{a} {c}") for a, b, c, _ in halves]
    )
    unrelated_scores = compute_similarities(
        [(f"{a} {b}", f"{d} {c}") for a, b, c, d in halves]
    )
    assert all(
        unrelated < edited < 1
        for unrelated, edited in zip(unrelated_scores, edited_scores)
    )
    long_pair = (
        f"{generate_text(1)} {generate_text(2)}",
        f"{generate_text(1)} {generate_text(3)}",
    )
    assert compute_similarities([long_pair, (None, " "), ("x", "X"), ("x", "y")]) == [
        *compare_text_pairs(spark, likeness, long_pair),
        1,
        1,
        0,
    ]


def test_moved_passages_are_located_in_both_texts(spark):
    a = generate_text(1, 100)
    b = generate_text(2, 200)
    swapped, unrelated = compare_text_pairs(
        spark, shared_passages, (f"{a} {b}", f"{generate_text(3, 5)} {b} {a}"), (a, b)
    )
    assert [right - left for left, right, _ in swapped] == [
        205,
        -95,
    ] and unrelated == []
    assert all(
        full_length - 10 <= passage.tokens <= full_length
        for passage, full_length in zip(swapped, [100, 200])
    )


def test_shared_passages_with_repeated_lines_match_all_pairs_reference(spark):
    rng = random.Random(0)
    lines = [
        generate_text(1, 20),
        generate_text(2, 14),
        generate_text(3, 5),
        "same " * 12,
        "to and fro " * 6,
        "x",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 15))) for _ in range(60)]
    anchors_by_text = dict(zip(texts, collect_anchors(spark, *texts)))
    pairs = [*zip(texts, texts), *pairwise(texts)]
    actual = [
        [tuple(passage) for passage in passages]
        for passages in compare_text_pairs(spark, shared_passages, *pairs)
    ]
    assert actual == [
        reference_passages(anchors_by_text[a], anchors_by_text[b]) for a, b in pairs
    ]


def test_repeated_word_self_matches_in_full_and_once_per_offset(spark):
    text = "same " * 20_000
    (passages,) = compare_text_pairs(spark, shared_passages, (text, text))
    assert (
        tuple(passages[0]) == (0, 0, 20_000) and len(passages) == 2 * (20_000 - 8) + 1
    )


def test_serialized_fingerprints_distinguish_texts_without_python_udfs_or_shuffles(
    spark,
):
    def compute_fingerprints(docs_df):
        return docs_df.select(serialize_fingerprint(Syncmers().anchors(F.col("text"))))

    assert (
        compute_fingerprints(
            documents(
                spark,
                generate_text(1),
                generate_text(1),
                generate_text(2),
                "a",
                "b",
                "",
                None,
            )
        )
        .distinct()
        .count()
        == 5
    )
    assert compute_fingerprints(documents(spark)).isEmpty()
    assert_native_plan(
        compute_fingerprints(spark.range(1).selectExpr("string(id) AS text")),
        shuffles=0,
    )

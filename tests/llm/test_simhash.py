"""Tests for SimHash near-duplicate grouping against a brute-force reference implementation."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from shelfspark.llm.pigeonring import SegmentRing, find_spanning_edges
from shelfspark.llm.queries import simhash_groups
from shelfspark.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from shelfspark.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import create_df, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    normalized = "".join(
        " " if c in " \t\n\v\f\r" else c.lower() if c.isascii() else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@given(st.integers(0, 6), st.data())
def test_close_fingerprints_share_a_blocking_key_with_all_chains_within_budget(
    max_distance, data
):
    ring = SegmentRing(max_distance)
    diff_bits = sum(
        1 << bit
        for bit in data.draw(st.sets(st.integers(0, 63), max_size=max_distance))
    )
    assert any(
        not diff_bits & mask
        and all(
            (diff_bits & ring.chain(start, length)).bit_count() <= ring.budget(length)
            for length in range(1, ring.size + 1)
        )
        for start, mask in ring.probes(data.draw(st.integers(1, min(ring.size, 4))))
    )


def test_blocking_key_depth_increases_with_corpus_size():
    assert [SegmentRing(4).depth_for(10**power) for power in (3, 7, 9, 11)] == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_rows", "depth"),
    [(4, 1024, 1), (4, 16, 1), (4, 16, 3), (7, 40, 2)],
)
def test_spanning_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, block_rows, depth
):
    rng = random.Random(depth)
    cluster_centers = [rng.getrandbits(64) for _ in range(5)]
    unsigned_fingerprints = {
        rng.choice(cluster_centers)
        ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9)))
        for _ in range(600)
    }
    fingerprints = [value - (value >> 63 << 64) for value in unsigned_fingerprints]
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]
    assert components(
        fingerprints,
        rows(find_spanning_edges(fingerprints_df, max_distance, block_rows, depth)),
    ) == components(fingerprints, close_pairs)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in components(fingerprints, close_pairs).items()
    ]
    assert (
        rows(simhash_groups(spark, sample_dir), "doc_id", "fingerprint", "component_id")
        == expected
    )


def test_handles_blank_short_long_and_non_ascii_texts(spark):
    texts = [
        None,
        "",
        " \t\v",
        "One",
        "oNE\n",
        "É a\u00a0b \x1c 🙂",
        "a b c d e",
        generate_text(1, 40_000),
    ]
    actual = rows(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, *texts)))
    )
    assert [fingerprint & UINT64_MASK for _, fingerprint, _, _ in actual] == [
        reference_simhash(text) for text in texts
    ]
    assert [(group, size) for _, _, group, size in actual] == [
        *[(0, 3)] * 3,
        *[(3, 2)] * 2,
        (5, 1),
        (6, 1),
        (7, 1),
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    a, b, c, d = (generate_text(seed) for seed in range(4))
    records = [
        (None, a),
        (7, a),
        (3, a.upper()),
        (5, b),
        (5, b),
        (None, c),
        (None, c),
        (7, d),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            SCHEMAS["documents"],
            [{"doc_id": doc_id, "text": text} for doc_id, text in records],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (3, a.upper()),
        (5, b),
        (7, d),
    ]


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    sources = {1: "ab", 2: "ba"}
    records = [
        {"doc_id": doc_id, "text": generate_text(doc_id), "source": source}
        for doc_id in sources
        for source in sources[doc_id]
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, SCHEMAS["documents"], records).coalesce(1)
    )
    assert rows(deduplicated_df, "doc_id", "source") == [(1, "a"), (2, "a")]


def test_empty_corpus_has_no_groups(spark):
    assert (
        find_near_duplicate_groups(documents(spark)).isEmpty()
        and drop_near_duplicates(documents(spark)).isEmpty()
    )

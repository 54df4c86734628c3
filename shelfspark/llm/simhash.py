"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002). Grouping shuffles only ids and hashes."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, stored
from shelfspark.llm.columns import apply_elementwise, unique_column_name
from shelfspark.llm.pigeonring import find_spanning_edges
from shelfspark.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. Text
    shorter than a shingle is treated as one shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_elementwise(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        text.cast("binary"),
        "bigint",
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies rows and sorts them by id, nulls last, then by a hash of the text."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text"),
    )


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, with its group's ``leader`` and ``group_size``."""
    fingerprint = simhash(F.col(text_col), shingle_words)
    rows = stored(
        docs.select(
            _row_key(id_col, text_col).alias("identity"),
            fingerprint.alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that all copies of a text enter the similarity search as one row.
    distinct_fingerprints = stored(
        rows.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    with_component = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    groups = with_component.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("group_size")
    )
    group_lookup = join_skewed_lookup(
        with_component, groups.filter("group_size > 1"), "component"
    )
    return join_skewed_lookup(
        rows,
        group_lookup.select("fingerprint", "leader", "group_size"),
        "fingerprint",
        "left",
    ).selectExpr(
        "identity",
        "fingerprint",
        "coalesce(leader, identity) AS leader",
        "coalesce(group_size, 1) AS group_size",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates and return each row's id, ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component forms a group.
    ``component_id`` is the group's smallest id, or null if all its ids are null. Grouping depends only on the text:
    null and blank texts share a group, and duplicate rows are each returned and counted.
    """
    return _assign_groups(docs, id_col, text_col, shingle_words, max_distance).select(
        F.col("identity.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group: that with the smallest id, nulls last.

    Ties between rows with the same id and text are broken by their other columns.
    """
    key_col = unique_column_name(docs, "identity")
    duplicate_keys = stored(
        _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
        .filter("group_size > 1")
        .groupBy(F.col("identity").alias(key_col), F.expr("identity = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_docs = docs.withColumn(key_col, _row_key(id_col, text_col))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    tied_leader_keys = duplicate_keys.filter("leads").select(key_col)
    if not tied_leader_keys.isEmpty():
        tied_rows = keyed_docs.join(
            broadcast_if_small(tied_leader_keys), key_col, "left_semi"
        )
        row_struct = F.struct("*")
        first_rows = tied_rows.groupBy(key_col).agg(
            F.min_by(row_struct, F.to_json(row_struct)).alias("first")
        )
        deduplicated = deduplicated.unionByName(first_rows.select("first.*"))
    return deduplicated.drop(key_col)

"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints differ in at most
``max_distance`` bits, there is a start segment from which every chain of consecutive segments stays within its
proportional share of that distance. The first segments of the chain form the shuffle key, the rest prune the
candidate pairs that share a key, and only the remaining pairs get the full Hamming check. There are no false
negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup
from shelfspark.functions.literals import collection_literal

ALL_BITS_MASK = (1 << 64) - 1
# Keys are lengthened until a fingerprint is expected to collide with at most about this many unrelated ones.
MAX_RANDOM_COLLISIONS = 128
BLOCK_ROWS = 1024


def _split_mask(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of ``mask`` into ``num_parts`` masks of nearly equal size."""
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [
        sum(bits[len(bits) * part // num_parts : len(bits) * (part + 1) // num_parts])
        for part in range(num_parts)
    ]


@dataclass(frozen=True)
class SegmentRing:
    """A fingerprint's ring of bit segments, with the Hamming distance budget for each chain of segments."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 16:
            raise ValueError("max_distance must be between 0 and 15")

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at ``start``."""
        segments = _split_mask(ALL_BITS_MASK, self.size)
        return sum(segments[(start + offset) % self.size] for offset in range(length))

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def probes(self, depth: int) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs used to build shuffle keys.

        Two fingerprints whose chains from ``start`` are within budget agree on at least one of its masks. At each
        length up to ``depth``, the chain's bits outside the mask are split into ``budget + 1`` parts. At least one
        part must have no differing bits, so each part extends the mask into a separate probe.
        """
        probes = [(start, 0) for start in range(self.size)]
        for length in range(1, depth + 1):
            probes = [
                (start, mask | part)
                for start, mask in probes
                for part in _split_mask(
                    self.chain(start, length) & ~mask, self.budget(length) + 1
                )
            ]
        return probes

    def depth_for(self, num_fingerprints: int) -> int:
        """Return the smallest depth with selective enough keys for ``num_fingerprints``. Affects performance only."""
        for depth in range(1, self.size):
            if (
                num_fingerprints
                >> min(mask.bit_count() for _, mask in self.probes(depth))
                <= MAX_RANDOM_COLLISIONS
            ):
                return depth
        return self.size


class _UnionFind:
    """Vectorized union-find over row indices."""

    def __init__(self, rows: int) -> None:
        self._parents = np.arange(rows)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        ancestors = self._parents[rows]
        while not np.array_equal(next_ancestors := self._parents[ancestors], ancestors):
            self._parents[rows] = ancestors = next_ancestors
        return ancestors

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def _link_tiles(
    ring: SegmentRing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile, and emit an edge from each non-root member to its connected component's root."""
    chain_masks = {
        length: np.array(
            [ring.chain(start, length) for start in range(ring.size)], np.uint64
        )
        for length in range(2, ring.size)
    }
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bits = members.view(np.uint64)
        tile_sizes = batch["members"].value_lengths().to_numpy()
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        chain_starts = np.repeat(batch["start"].to_numpy(), tile_sizes)
        union_find = _UnionFind(len(members))
        all_rows = rows = np.arange(len(members))
        # Each pass compares every row with the one ``offset`` positions later, vectorized across all tiles.
        for offset in range(1, tile_sizes.max(initial=0)):
            rows = rows[rows + offset < tile_ends[rows]]
            candidates = rows
            diff_bits = bits[rows] ^ bits[rows + offset]
            for length, masks in chain_masks.items():
                within_budget = np.bitwise_count(
                    diff_bits & masks[chain_starts[candidates]]
                ) <= ring.budget(length)
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            union_find.unite(matches, matches + offset)
        roots = union_find.roots(all_rows)
        is_non_root = roots != all_rows
        yield pa.record_batch(
            {"a": members[is_non_root], "b": members[roots[is_non_root]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_rows: int = BLOCK_ROWS,
    depth: int | None = None,
) -> DataFrame:
    """Return edges ``a, b`` that connect distinct ``fingerprint`` values within ``max_distance``.

    The edges form the same connected components as the full set of pairs within that distance. To handle skew, a
    key shared by more than ``block_rows`` fingerprints is split into blocks, and each pair of blocks is compared
    in its own tile, which spreads a hot key across the cluster. A tile emits fewer edges than it has members.
    ``fingerprints`` is read three times, so it should be materialized.
    """
    ring = SegmentRing(max_distance)
    probes = [
        {"probe": probe_id, "start": start, "mask": int(np.uint64(mask).view(np.int64))}
        for probe_id, (start, mask) in enumerate(
            ring.probes(depth or ring.depth_for(fingerprints.count()))
        )
    ]
    keyed = fingerprints.select(
        "fingerprint",
        F.inline(
            collection_literal(
                probes, "array<struct<probe: int, start: int, mask: bigint>>"
            )
        ),
    ).selectExpr("probe", "start", "fingerprint & mask AS key", "fingerprint")

    block_counts = keyed.groupBy("probe", "key").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_id_sql = "pmod(xxhash64(fingerprint), blocks)"
    tile_ids_sql = f"""transform(array_remove(sequence(0, blocks - 1), {block_id_sql}),
                                 other -> least(other, {block_id_sql}) * blocks + greatest(other, {block_id_sql}))"""
    tiles = (
        join_skewed_lookup(
            keyed,
            broadcast_if_small(block_counts.filter("blocks > 1")),
            ["probe", "key"],
            "left",
        )
        .withColumn("tile", F.explode_outer(F.expr(tile_ids_sql)))
        .groupBy("probe", "start", "key", "tile")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter("size(members) > 1")
    )
    return tiles.select("start", "members").mapInArrow(
        partial(_link_tiles, ring), "a bigint, b bigint"
    )

"""Document fingerprints from closed syncmers (Edgar, 2021), as Spark SQL expressions that need no shuffle.

A k-mer (k consecutive tokens) is an anchor if its smallest s-mer is its first or last one. Selection depends only
on the k-mer itself, so a passage has the same anchors regardless of its position or any surrounding edits.
About 2 / (k - s + 1) of all k-mers are anchors, and any window of 2k - s - 1 tokens contains at least one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.llm.columns import let

# Whitespace-delimited words. In Thai, Japanese and Chinese, which have no spaces, each character is a token.
WORD_PATTERN = r"[^\s\u0e00-\u0e7f\u3000-\u9fff]+|\S"
CHAR_PATTERN = r"\S"


def _make_anchor(start: Column, end: Column, content_hash: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), content_hash.alias("hash"))


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer and s-mer lengths, measured in matches of the ``token`` regex."""

    k: int = 8
    s: int = 2
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1 and below k")

    def _closed_starts(self, smers: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            boundary_min = F.least(smers[start], smers[start + last_offset])
            inner_smers = [smers[start + offset] for offset in range(1, last_offset)]
            return (
                boundary_min <= F.least(*inner_smers, F.lit(2**63 - 1))
                if inner_smers
                else F.lit(True)
            )

        return F.filter(
            F.sequence(F.lit(0), F.size(smers) - 1 - last_offset), is_closed
        )

    def _of_tokens(self, tokens: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return F.xxhash64(
                tokens[start], *[tokens[start + offset] for offset in range(1, length)]
            )

        smers = F.transform(
            F.sequence(F.lit(0), F.size(tokens) - self.s),
            lambda start: hash_ngram(start, self.s),
        )
        starts = F.when(F.size(tokens) >= self.k, let(smers, self._closed_starts))
        kmer_anchors = F.transform(
            starts,
            lambda start: _make_anchor(
                start, start + self.k, hash_ngram(start, self.k)
            ),
        )
        fallback = F.array(_make_anchor(F.lit(0), F.size(tokens), F.xxhash64(tokens)))
        return let(
            kmer_anchors,
            lambda anchors: F.when(F.array_size(anchors) > 0, anchors).otherwise(
                fallback
            ),
        )

    def anchors(self, text: Column) -> Column:
        """Return a text's fingerprint: an ordered array of its anchors' ``start``, exclusive ``end`` and ``hash``.

        Positions are zero-based token offsets, and case is ignored. Ties for the smallest s-mer favour the first or
        last one. A text too short to contain an anchor becomes a single anchor, so null, empty and blank texts share
        one fingerprint.
        """
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(self.token), 0
        )
        return let(tokens, self._of_tokens)


def serialize_fingerprint(anchors: Column) -> Column:
    """Serialize a fingerprint as comma-separated ``start:hash`` entries, with hashes in hexadecimal."""
    entries = F.transform(
        anchors,
        lambda a: F.concat(a["start"].cast("string"), F.lit(":"), F.hex(a["hash"])),
    )
    return F.array_join(entries, ",")


def likeness(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity, from 0 to 1, of two fingerprints' distinct anchors, ignoring position."""
    return F.size(F.array_intersect(left["hash"], right["hash"])) / F.size(
        F.array_union(left["hash"], right["hash"])
    )


def text_similarity(
    left_text: Column,
    right_text: Column,
    left: Column,
    right: Column,
    syncmers: Syncmers = Syncmers(),
) -> Column:
    """Compute the ``likeness`` of two texts from their ``syncmers`` fingerprints, with a fallback for short texts.

    Half of a short text may contain no anchor, which would make an edited copy look unrelated. If either text is
    that short, both are compared by character-level syncmers, where any five consecutive characters contain an anchor.
    """
    char_syncmers = Syncmers(4, 2, CHAR_PATTERN)
    min_anchor_end = F.least(
        F.element_at(left, -1)["end"], F.element_at(right, -1)["end"]
    )
    is_short = min_anchor_end < 2 * (2 * syncmers.k - syncmers.s)
    char_similarity = let(
        char_syncmers.anchors(left_text),
        lambda a: let(char_syncmers.anchors(right_text), lambda b: likeness(a, b)),
    )
    return F.when(is_short, char_similarity).otherwise(likeness(left, right))


def _find_runs(items: Column, field: str) -> Column:
    """Return the ``first`` and ``last`` index of each run of consecutive items with the same ``field`` value."""

    def find_boundaries(values: Column, step: int) -> Column:
        indices = F.transform(
            values,
            lambda value, index: F.when(
                ~value.eqNullSafe(F.get(values, index + step)), index
            ),
        )
        return F.filter(indices, F.isnotnull)

    def make_run(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    return let(
        items[field],
        lambda values: F.zip_with(
            find_boundaries(values, -1), find_boundaries(values, 1), make_run
        ),
    )


def _flat_map_runs(
    items: Column, runs: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each run's items and flatten the resulting arrays."""
    return F.flatten(
        F.transform(
            runs,
            lambda run: let(
                F.slice(items, run["first"] + 1, run["last"] - run["first"] + 1), func
            ),
        )
    )


def _find_passage_boundaries(left: Column, right: Column, boundary: str) -> Column:
    """Return the sorted ``shift, place`` of every passage's ``start`` or ``end``, as selected by ``boundary``.

    Two matching anchors form a boundary unless both overlap or adjoin the same neighbouring anchor on that side, at
    the same distance. Occurrences are grouped by that neighbour and paired only across groups, so pairs in the
    interior of a passage are never generated.
    """
    step = -1 if boundary == "start" else 1

    def tag_anchors(anchors: Column, side: int) -> Column:
        def tag_anchor(anchor: Column, index: Column) -> Column:
            neighbour = F.get(anchors, index + step)
            distance = F.abs(neighbour["start"] - anchor["start"])
            is_contiguous = distance <= anchor["end"] - anchor["start"]
            return F.struct(
                anchor["hash"].alias("hash"),
                F.when(is_contiguous, F.xxhash64(neighbour["hash"], distance))
                .otherwise(side)
                .alias("neighbour"),
                F.lit(side).alias("side"),
                anchor[boundary].alias("place"),
            )

        return F.transform(anchors, tag_anchor)

    def cross_join(left_positions: Column, right_positions: Column) -> Column:
        def pair_with_right(left_pos: Column) -> Column:
            return F.transform(
                right_positions,
                lambda right_pos: F.struct(
                    (right_pos - left_pos).alias("shift"), left_pos.alias("place")
                ),
            )

        return F.flatten(F.transform(left_positions, pair_with_right))

    def pair_hash_group(hash_group: Column) -> Column:
        def pair_across_groups(left_anchors: Column, right_anchors: Column) -> Column:
            def pair_neighbour_group(group: Column) -> Column:
                others = F.filter(
                    right_anchors,
                    lambda other: other["neighbour"] != group[0]["neighbour"],
                )
                return let(
                    others["place"],
                    lambda positions: cross_join(group["place"], positions),
                )

            return _flat_map_runs(
                left_anchors,
                _find_runs(left_anchors, "neighbour"),
                pair_neighbour_group,
            )

        def filter_side(side: int) -> Column:
            return F.filter(hash_group, lambda anchor: anchor["side"] == side)

        return let(
            filter_side(0),
            lambda left_anchors: let(
                filter_side(1),
                lambda right_anchors: pair_across_groups(left_anchors, right_anchors),
            ),
        )

    def collect_boundaries(sorted_anchors: Column) -> Column:
        def has_distinct_neighbours(run: Column) -> Column:
            return (
                sorted_anchors[run["first"]]["neighbour"]
                != sorted_anchors[run["last"]]["neighbour"]
            )

        return F.sort_array(
            _flat_map_runs(
                sorted_anchors,
                F.filter(_find_runs(sorted_anchors, "hash"), has_distinct_neighbours),
                pair_hash_group,
            )
        )

    return let(
        F.sort_array(F.concat(tag_anchors(left, 0), tag_anchors(right, 1))),
        collect_boundaries,
    )


def shared_passages(left: Column, right: Column) -> Column:
    """Find the passages two fingerprinted texts share, as an array sorted by ``left_start, right_start, tokens``.

    Matching anchors that have the same shift and overlap or adjoin form a passage. The true match may extend up to
    k - s - 1 tokens further in either direction. Every occurrence of a repeated anchor counts, so a passage that occurs
    m times on the left and n times on the right is listed m * n times, unless longer passages contain it. Apart
    from sorting, the cost is linear in the text lengths and the number of passages found.
    """

    def make_passage(start: Column, end: Column) -> Column:
        return F.struct(
            start["place"].alias("left_start"),
            (start["place"] + start["shift"]).alias("right_start"),
            (end["place"] - start["place"]).alias("tokens"),
        )

    def find_passages(left_anchors: Column, right_anchors: Column) -> Column:
        starts, ends = (
            _find_passage_boundaries(left_anchors, right_anchors, boundary)
            for boundary in ("start", "end")
        )
        return F.sort_array(F.zip_with(starts, ends, make_passage))

    return let(
        left,
        lambda left_anchors: let(
            right, lambda right_anchors: find_passages(left_anchors, right_anchors)
        ),
    )

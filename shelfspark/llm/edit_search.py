"""Approximate string matching: exact piece matches generate candidates, and Myers' algorithm verifies them.

A pattern that allows k edits is split into k + 1 pieces, so by the pigeonhole principle every match contains at
least one piece unchanged. Short pieces also produce false positives. By the same argument, some run of g adjacent
pieces has fewer than g edits, so each hit is first verified against its run (Navarro and Baeza-Yates, 1999). A run
fits in a machine word, so the check is vectorized over thousands of hits. Neither filter causes false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

_PIECES_PER_RUN = 4
_WORD_BITS = 64
# Runs are compared by code point modulo this value. Collisions can only lower a distance, so no match is missed.
_CHARACTER_CLASSES = 61
_HIT_BATCH_SIZE = 1 << 13


def _myers_distances[Bits: (int, np.ndarray)](
    match_masks: Iterable[Bits], length: Bits
) -> Iterator[Bits]:
    """Yield a pattern's minimum edit distance to a substring ending at each text position (Myers, 1999).

    ``match_masks`` holds, for each text character, a bitmask of the pattern positions equal to it. Masks are
    arbitrary-width integers for a single pattern, or arrays of 64-bit words for multiple patterns.
    """
    high_bit = length - 1
    all_ones = (((1 << high_bit) - 1) << 1) | 1
    v_pos, v_neg, distance = all_ones, 0, length
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
        yield distance


def _build_position_masks(symbols: Iterable) -> dict:
    masks = defaultdict(int)
    for position, symbol in enumerate(symbols):
        masks[symbol] |= 1 << position
    return masks


class FuzzyMatch(NamedTuple):
    """A match at ``text[start:end]`` and its Levenshtein distance from the pattern."""

    distance: int
    start: int
    end: int


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    masks = _build_position_masks(pattern)
    distances = _myers_distances((masks[char] for char in text), len(pattern))
    return min(zip(chain([len(pattern)], distances), count()))


def find_best_match(
    pattern: str, text: str, start: int = 0, stop: int | None = None
) -> FuzzyMatch:
    """Return a non-empty pattern's best match in ``text[start:stop]``, breaking ties by earliest end, then shortest."""
    distance, end_offset = _find_best_match_end(pattern, text[start:stop])
    end = start + end_offset
    _, length = _find_best_match_end(
        pattern[::-1], text[max(start, end - len(pattern) - distance) : end][::-1]
    )
    return FuzzyMatch(distance, end - length, end)


def _split_offsets(length: int, num_parts: int) -> list[int]:
    return [length * i // num_parts for i in range(num_parts + 1)]


def _merge_windows(origins: Iterable[int], before: int, after: int) -> list[list[int]]:
    """Build a window around each offset in ``origins`` and merge those that overlap."""
    windows: list[list[int]] = []
    for origin in sorted(origins):
        if windows and origin - before <= windows[-1][1]:
            windows[-1][1] = origin + after
        else:
            windows.append([max(origin - before, 0), origin + after])
    return windows


class PieceIndex:
    """Fuzzy search index over non-empty patterns, each allowing up to ``error_rate`` times its length in edits."""

    def __init__(self, patterns: Sequence[str], error_rate: float) -> None:
        self._patterns = patterns
        self._budgets = [int(len(pattern) * error_rate) for pattern in patterns]
        runs, postings = [], defaultdict(list)
        for pattern_id, (pattern, max_edits) in enumerate(zip(patterns, self._budgets)):
            offsets = _split_offsets(len(pattern), max_edits + 1)
            for lo, hi in pairwise(
                _split_offsets(
                    max_edits + 1, math.ceil((max_edits + 1) / _PIECES_PER_RUN)
                )
            ):
                for start, end in pairwise(offsets[lo : hi + 1]):
                    postings[pattern[start:end]].append((len(runs), end))
                runs.append(
                    (
                        pattern_id,
                        offsets[lo],
                        min(offsets[hi] - offsets[lo], _WORD_BITS),
                        hi - lo - 1,
                    )
                )

        self._run_pattern, self._run_start, self._run_length, self._run_budget = (
            np.array(runs).T
        )
        self._run_bits = np.zeros((len(runs), _CHARACTER_CLASSES), np.uint64)
        for run_id, (pattern_id, start, length, _) in enumerate(runs):
            symbols = patterns[pattern_id][start : start + length]
            masks = _build_position_masks(
                ord(symbol) % _CHARACTER_CLASSES for symbol in symbols
            )
            self._run_bits[run_id, list(masks)] = np.array(
                list(masks.values()), np.uint64
            )

        self._place_run, self._place_end = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self._place_counts = np.array(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._place_limits = np.cumsum(self._place_counts)
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact piece matches, as end positions in ``text`` and posting indices."""
        matches = chain.from_iterable(self._pieces.iter(text))
        while len(batch := np.fromiter(islice(matches, 2 * _HIT_BATCH_SIZE), np.int64)):
            positions, piece_ids = batch[::2], batch[1::2]
            cum_counts = np.cumsum(self._place_counts[piece_ids])
            for start in range(0, cum_counts[-1], 2 * _HIT_BATCH_SIZE):
                indices = np.arange(
                    start, min(start + 2 * _HIT_BATCH_SIZE, cum_counts[-1])
                )
                hits = np.searchsorted(cum_counts, indices, side="right")
                yield positions[hits], self._place_limits[piece_ids[hits]] - (
                    cum_counts[hits] - indices
                )

    def _runs_match(
        self, char_classes: np.ndarray, run_ids: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return whether each run matches within its edit budget when its pattern starts at the given origin."""
        lengths = self._run_length[run_ids]
        max_edits = self._run_budget[run_ids]
        starts = origins + self._run_start[run_ids] - max_edits
        row_offsets = run_ids * _CHARACTER_CLASSES
        match_masks = (
            self._run_bits.take(
                row_offsets + char_classes.take(starts + step, mode="clip")
            )
            for step in range((lengths + 2 * max_edits).max())
        )
        return (
            reduce(np.minimum, _myers_distances(match_masks, lengths.astype(np.uint64)))
            <= max_edits
        )

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, FuzzyMatch]]:
        """Yield ``(text index, pattern index, best match)`` for each pair that matches within the edit budget."""
        joined_text = "\n".join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        char_classes = (
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4") % _CHARACTER_CLASSES
        ).astype(np.uint8)
        candidates = defaultdict(set)
        for positions, posting_ids in self._hits(joined_text):
            run_ids = self._place_run[posting_ids]
            origins = positions + 1 - self._place_end[posting_ids]
            matched = self._runs_match(char_classes, run_ids, origins)
            rows = np.searchsorted(text_starts, positions[matched], side="right") - 1
            hits = np.stack(
                [
                    rows,
                    self._run_pattern[run_ids[matched]],
                    origins[matched] - text_starts[rows],
                ],
                axis=1,
            )
            for row, pattern_id, origin in hits.tolist():
                candidates[row, pattern_id].add(origin)

        for (row, pattern_id), origins in sorted(candidates.items()):
            pattern, max_edits = self._patterns[pattern_id], self._budgets[pattern_id]
            windows = _merge_windows(origins, max_edits, len(pattern) + max_edits)
            best_match = min(
                find_best_match(pattern, texts[row], *window) for window in windows
            )
            if best_match.distance <= max_edits:
                yield row, pattern_id, best_match

"""Detect and remove documents that contain exact or fuzzy matches of a benchmark's test items.

Benchmark items are shipped to the executors, so document text is never shuffled. A benchmark that is too large for
this is split into shards of bounded size, and the corpus is scanned once per shard.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, stored
from shelfspark.llm.columns import sanitize_utf8, unique_column_name
from shelfspark.llm.edit_search import FuzzyMatch, PieceIndex
from shelfspark.operators.ordering import add_running_totals
from shelfspark.sources.tables import union_all

_WORD = re.compile(r"\w+")
_CHARACTERS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class LeakRule:
    """Settings for matching benchmark items. Lengths and edits are measured in characters after ``normalize``.

    The maximum edit distance is ``error_rate`` times the item's length, rounded down. Items shorter than
    ``min_item_chars``, such as "yes", are not evidence of a leak and are ignored. ``shard_chars`` limits how much
    of the benchmark is held in memory at once, to within one item, and doesn't affect the result.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    shard_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 0.5:
            raise ValueError("error_rate must be at least 0 and below 0.5")
        if min(self.min_item_chars, self.shard_chars) < 1:
            raise ValueError("min_item_chars and shard_chars must be positive")


def normalize(text: str) -> str:
    """Return the case-folded words joined by single spaces, so whitespace and punctuation don't count as edits."""
    return " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))


def _iter_normalized_blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, block_chars = [], 0
    for text in texts:
        block.append(normalize(text.as_py()))
        block_chars += len(block[-1])
        if block_chars >= _CHARACTERS_AT_ONCE:
            yield block
            block, block_chars = [], 0
    yield block


def _make_offset_mapper(text: str) -> Callable[[FuzzyMatch], tuple[int, int]]:
    """Return a function that maps a match in the normalised text to whole-word offsets in the original ``text``."""
    words = [
        (*match.span(), len(word) + 1)
        for match in re.finditer(r"\S+", text)
        if (word := normalize(match[0]))
    ]
    starts, ends, lengths = zip(*words)
    offsets = list(accumulate(lengths))
    return lambda match: (
        starts[bisect_left(offsets, match.start + 1)],
        ends[bisect_left(offsets, match.end)],
    )


def _make_leak_finder(
    shard_df: DataFrame, rule: LeakRule
) -> Callable[[Column], Column]:
    """Return a function that maps a text column to an array of its matches against the items in ``shard_df``."""
    unique_items = dict.fromkeys(
        (item_id, normalize(text)) for item_id, text in shard_df.collect()
    )
    items = [
        (item_id, text)
        for item_id, text in unique_items
        if len(text) >= rule.min_item_chars
    ]
    match_schema = DataType.fromDDL("distance int, item_chars int, start int, end int")
    leaks_type = ArrayType(
        StructType([*shard_df.select("item_id").schema.toNullable(), *match_schema])
    )
    arrow_type = to_arrow_type(leaks_type)
    error_rate = rule.error_rate
    if not items:
        return lambda _: F.array().cast(leaks_type)

    @F.arrow_udf(leaks_type)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex([text for _, text in items], error_rate)
        for batch in batches:
            leaks: list[list[tuple]] = []
            for block in _iter_normalized_blocks(batch):
                block_start = len(leaks)
                leaks.extend([] for _ in block)
                for row, hits in groupby(
                    index.search(block), key=lambda hit: block_start + hit[0]
                ):
                    to_span = _make_offset_mapper(batch[row].as_py())
                    leaks[row] = [
                        (items[i][0], best.distance, len(items[i][1]), *to_span(best))
                        for _, i, best in hits
                    ]
            yield pa.array(leaks, arrow_type)

    return find_leaks_udf


def _shard_benchmark(benchmark: DataFrame, rule: LeakRule) -> list[DataFrame]:
    """Split the benchmark's distinct ``item_id, text`` rows into one or more shards of bounded size."""
    items_df = benchmark.select(
        "item_id", sanitize_utf8("text").alias("text")
    ).distinct()
    item_chars = F.length("text") + 1
    total_chars = items_df.agg(F.sum(item_chars)).first()[0] or 0
    if total_chars <= rule.shard_chars:
        return [items_df]
    cumulative_df = stored(
        add_running_totals(items_df, [], ["text", "item_id"], {"reached": item_chars})
    )
    return [
        cumulative_df.where(
            F.col("reached").between(offset + 1, offset + rule.shard_chars)
        ).drop("reached")
        for offset in range(0, total_chars, rule.shard_chars)
    ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col`` and ``item_id, distance, item_chars, start, end`` for each matching document-item pair.

    ``start`` and ``end`` (exclusive) are the code point offsets of the best match in the document, expanded to
    whitespace boundaries. ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts on either
    side never match, and null ids are passed through. Benchmark items are deduplicated, but documents are not.
    """
    shards = _shard_benchmark(benchmark, rule)
    leak_dfs = (
        docs.select(
            id_col, F.inline(_make_leak_finder(shard, rule)(sanitize_utf8(text_col)))
        )
        for shard in shards
    )
    return union_all(map(stored, leak_dfs) if len(shards) > 1 else leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, unchanged. Null texts, empty texts and duplicates are kept.

    The last shard is applied as a direct filter. Earlier shards materialize only the digests of contaminated
    texts, so the corpus is never copied.
    """

    def has_leak(shard: DataFrame) -> Column:
        return F.size(_make_leak_finder(shard, rule)(sanitize_utf8(text_col))) > 0

    *earlier_shards, last_shard = _shard_benchmark(benchmark, rule)
    if earlier_shards:
        digest_col = unique_column_name(docs, "digest")
        hashed_df = docs.withColumn(
            digest_col, F.unhex(F.sha2(sanitize_utf8(text_col), 256))
        )
        leaks_df = union_all(
            stored(hashed_df.where(has_leak(shard)).select(digest_col))
            for shard in earlier_shards
        )
        docs = join_skewed_lookup(
            hashed_df, broadcast_if_small(leaks_df.distinct()), digest_col, "left_anti"
        ).drop(digest_col)
    return docs.where(~has_leak(last_shard))
